"""Fulfilment BI over ``order_headers``, ``order_lines``, ``product_catalog`` and ``shoppers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import orders as ops
from merchlens.operators import star_schema
from merchlens.session import materialize, output_dir
from merchlens.sources.sinks import export_csv, read_csv_folder, run_concurrently, write_csv, write_parquet
from merchlens.sources.tables import read_table


def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def delivered_monthly(spark, base_dir):
    """Delivered revenue with freight and distinct delivered orders per month."""
    return ops.delivered_monthly(*_t(spark, base_dir, "order_headers", "order_lines"))


def delivered_by_category(spark, base_dir):
    """Delivered revenue with and without freight per catalog category."""
    return ops.delivered_by_category(
        *_t(spark, base_dir, "order_headers", "order_lines", "product_catalog"))


def delivered_by_state(spark, base_dir):
    """Delivered revenue, orders and mean delivery days per customer state."""
    return ops.delivered_by_state(*_t(spark, base_dir, "order_headers", "order_lines", "shoppers"))


def retention(spark, base_dir):
    """Customers with a delivered order and how many of them ordered again."""
    return ops.retention(read_table(spark, base_dir, "order_headers"))


def repeat_customers(spark, base_dir):
    """Customers with more than one delivered order, most orders first."""
    return ops.repeat_customers(read_table(spark, base_dir, "order_headers"))


def cancellation_monthly(spark, base_dir):
    """Cancelled orders, all orders and the cancellation rate per month."""
    return ops.cancellation_monthly(read_table(spark, base_dir, "order_headers"))


def load_order_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item-level order detail joined from the four fulfilment tables."""
    return ops.order_detail(*_t(spark, base_dir, "order_headers", "order_lines",
                                "product_catalog", "shoppers"))


def order_detail(spark, base_dir):
    """Flat item-level order table with customer state and product category."""
    return load_order_detail(spark, base_dir)


def order_kpis(spark, base_dir):
    """Delivered revenue and orders, one-time-buyer share, cancelled item share."""
    return ops.order_kpis(load_order_detail(spark, base_dir))


def purchase_frequency(spark, base_dir):
    """How many customers placed each number of orders."""
    return ops.purchase_frequency(load_order_detail(spark, base_dir))


def _report_tables(spark, base_dir) -> dict[str, DataFrame]:
    headers, lines, catalog, customers = _t(spark, base_dir, "order_headers", "order_lines",
                                            "product_catalog", "shoppers")
    return {
        "monthly_revenue": ops.delivered_monthly(headers, lines),
        "category_sales": ops.delivered_by_category(headers, lines, catalog),
        "state_sales": ops.delivered_by_state(headers, lines, customers),
        "retention": ops.retention(headers),
        "cancellation": ops.cancellation_monthly(headers),
        "order_detail": ops.order_detail(headers, lines, catalog, customers),
    }


def bi_insights(spark, base_dir):
    """One row of headline BI insights from the reporting tables."""
    t = _report_tables(spark, base_dir)
    return ops.bi_insights(t["monthly_revenue"], t["state_sales"], t["retention"], t["cancellation"])


def peak_months(spark, base_dir):
    """The three months with the highest delivered revenue."""
    return ops.peak_months(delivered_monthly(spark, base_dir), n=3)


REPORT_SCHEMAS = {
    "monthly_revenue": "month STRING, revenue DOUBLE, orders BIGINT",
    "state_sales": "state STRING, revenue DOUBLE, orders BIGINT, avg_delivery_days DOUBLE",
    "retention": "total_customers BIGINT, repeat_customers BIGINT",
    "cancellation": "month STRING, canceled BIGINT, total BIGINT, cancel_rate DOUBLE",
}


def bi_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole fulfilment BI run: six CSV datasets under ``out_dir`` and the insights row.

    The insights are computed from the small report tables as written, rather than from
    the raw tables again, so each big join runs once.
    """
    out = out_dir or output_dir(spark, "bi_export")
    written = export_csv(_report_tables(spark, base_dir), out)
    back = {name: read_csv_folder(spark, written[name], schema)
            for name, schema in REPORT_SCHEMAS.items()}
    return ops.bi_insights(back["monthly_revenue"], back["state_sales"], back["retention"],
                           back["cancellation"])


def cohort_retention(spark, base_dir):
    """Monthly cohorts of first delivered orders and who comes back in later months."""
    return ops.cohort_retention(read_table(spark, base_dir, "order_headers"))


def bought_together(spark, base_dir):
    """Products bought in the same order, and how much more often than chance."""
    return ops.bought_together(read_table(spark, base_dir, "order_lines"))


def order_cleaning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning run of the fulfilment exports: one item table that can be trusted.

    Writes the clean items, the orders and items set aside with all their reasons, and the
    numbers of rows read, repeated, clean and quarantined; returns the clean items as written.
    """
    out = out_dir or output_dir(spark, "order_cleaning")
    headers, lines = _t(spark, base_dir, "order_headers", "order_lines")
    orders = materialize(ops.judged_orders(headers))
    items = materialize(ops.judged_items(lines, orders))
    bad = F.size("reasons") > 0
    run_concurrently([
        lambda: write_parquet(items.where(~bad).select(*ops.CLEAN_ITEM_COLUMNS), f"{out}/items"),
        lambda: write_parquet(orders.where(bad), f"{out}/bad_orders"),
        lambda: write_parquet(items.where(bad).select(*lines.columns, "reasons"), f"{out}/bad_items"),
        lambda: write_csv(ops.cleaning_report({"orders": (headers, orders), "items": (lines, items)}), f"{out}/report")])
    return spark.read.parquet(f"{out}/items")


def star_schema_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole load of the star schema: writes both dimensions and the item facts; returns the facts as written.

    Run again with the same ``out_dir``, it replaces them, and known members keep their keys.
    """
    out = out_dir or output_dir(spark, "star_schema")
    headers, lines, catalog, shoppers = _t(spark, base_dir, "order_headers", "order_lines", "product_catalog", "shoppers")
    dimensions = []
    for name, members in (("customer", shoppers), ("product", catalog)):
        keys = star_schema.kept_keys(members.select(f"{name}_id"), f"{out}/{name}_keys")
        write_parquet(star_schema.dimension(members, keys, f"{name}_id", f"{name}_key"), f"{out}/{name}s")
        dimensions.append(spark.read.parquet(f"{out}/{name}s"))
    write_parquet(star_schema.item_facts(lines, headers, *dimensions), f"{out}/items")
    return spark.read.parquet(f"{out}/items")
