"""Storefront sales report over ``web_orders`` and ``product_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import sales as ops
from merchlens.session import output_dir
from merchlens.sources.sinks import export_csv, write_parquet
from merchlens.sources.tables import read_table


def load_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The storefront orders joined to the catalog, with line revenue."""
    return ops.sales_lines(read_table(spark, base_dir, "web_orders"),
                           read_table(spark, base_dir, "product_catalog"))


def sales_lines(spark, base_dir):
    """Order rows with catalog name, category, list price and line revenue."""
    return load_sales_lines(spark, base_dir)


def sales_kpis(spark, base_dir):
    """Headline revenue, distinct orders and customers, revenue per order."""
    return ops.sales_kpis(load_sales_lines(spark, base_dir))


def sales_monthly(spark, base_dir):
    """Revenue and distinct orders per calendar month."""
    return ops.sales_monthly(load_sales_lines(spark, base_dir))


def sales_by_category(spark, base_dir):
    """Revenue per catalog category, largest first."""
    return ops.sales_by_category(load_sales_lines(spark, base_dir))


def sales_by_country(spark, base_dir):
    """Revenue and distinct customers per order country, largest first."""
    return ops.sales_by_country(load_sales_lines(spark, base_dir))


def top_products(spark, base_dir):
    """The ten product names with the highest revenue, with units sold."""
    return ops.top_products(load_sales_lines(spark, base_dir), n=10)


def top_countries(spark, base_dir):
    """The ten order countries with the highest revenue."""
    return ops.top_countries(load_sales_lines(spark, base_dir), n=10)


def top_customers(spark, base_dir):
    """The twenty customers with the highest spend, with their distinct orders."""
    return ops.top_customers(load_sales_lines(spark, base_dir), n=20)


def sales_kpis_by_selection(spark, base_dir):
    """Headline figures over the first six categories in alphabetical order."""
    return ops.sales_kpis_by_selection(load_sales_lines(spark, base_dir), n=6)


def sales_dashboard_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole storefront report.

    Writes the sales lines (Parquet) and the monthly, category, country, top-product and
    top-country tables (CSV) under ``out_dir``, then returns the headline row with the
    best-selling product name. The lines are written once and the side tables are
    computed from that written copy, so the join runs once and later stages start from
    a materialised table instead of re-deriving the join lineage.
    """
    out = out_dir or output_dir(spark, "sales_dashboard")
    write_parquet(load_sales_lines(spark, base_dir), f"{out}/sales_lines")
    lines = spark.read.parquet(f"{out}/sales_lines")
    export_csv({
        "monthly": ops.sales_monthly(lines),
        "by_category": ops.sales_by_category(lines),
        "by_country": ops.sales_by_country(lines),
        "top_products": ops.top_products(lines),
        "top_countries": ops.top_countries(lines),
    }, out)
    return ops.sales_kpis(lines).crossJoin(ops.best_seller(lines))
