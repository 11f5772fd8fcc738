"""RFM segmentation over ``invoices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import rfm as ops
from merchlens.session import output_dir
from merchlens.sources.sinks import run_concurrently, write_csv, write_parquet
from merchlens.sources.tables import read_table


def load_parsed_invoices(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Invoice lines with ``invoice_ts`` read from their date text."""
    return ops.parse_invoice_dates(read_table(spark, base_dir, "invoices"), strict=strict)


def load_features(spark, base_dir):
    """Per-customer RFM features."""
    return ops.rfm_features(load_parsed_invoices(spark, base_dir))


def load_segments(spark, base_dir):
    """Scored and labelled customers."""
    return ops.rfm_segments(ops.rfm_scores(load_features(spark, base_dir)))


def invoice_date_parse(spark, base_dir):
    """Invoice lines with their date text read as timestamps (unreadable text NULL)."""
    return load_parsed_invoices(spark, base_dir)


def rfm_features(spark, base_dir):
    """Per customer: days since last purchase, distinct invoices, total spend."""
    return load_features(spark, base_dir)


def rfm_scores(spark, base_dir):
    """Quintile scores for recency, frequency and spend, and the R-F cell."""
    return ops.rfm_scores(load_features(spark, base_dir)).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_cell")


def rfm_scores_approx(spark, base_dir):
    """RFM scores with approximate recency and spend edges, for very large inputs."""
    return ops.rfm_scores(load_features(spark, base_dir), approx_accuracy=10000).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_cell")


def rfm_segments(spark, base_dir):
    """Scored customers labelled with one of six value segments."""
    return load_segments(spark, base_dir)


def rfm_grid_segments(spark, base_dir):
    """Segment labels from the recency-frequency grid alone."""
    return ops.rfm_grid_segments(ops.rfm_scores(load_features(spark, base_dir)))


def segment_summary(spark, base_dir):
    """Customers, revenue and revenue share per RFM segment."""
    return ops.segment_summary(load_segments(spark, base_dir))


def segment_kpis(spark, base_dir):
    """Headline RFM figures from the segment summary."""
    return ops.segment_kpis(ops.segment_summary(load_segments(spark, base_dir)))


def segment_profile(spark, base_dir):
    """Mean recency, frequency and spend per RFM segment."""
    return ops.segment_profile(load_segments(spark, base_dir))


def segment_scatter(spark, base_dir):
    """Recency, spend and frequency points of the Champions segment."""
    return ops.segment_scatter(load_segments(spark, base_dir), "Champions")


def approx_monthly_buyers(spark, base_dir):
    """Approximate distinct buyers (exact when few) and exact lines per month."""
    return ops.approx_monthly_buyers(load_parsed_invoices(spark, base_dir))


def rfm_segmentation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole RFM run: parse dates, score, label, summarise.

    Writes the count of unreadable invoice dates (``date_quality``), the per-customer
    table (``customers``, Parquet) and the segment summary (``segment_summary``, CSV)
    under ``out_dir``, and returns the per-customer table as written. Repeated quantile
    edges fail the customer write, so nothing is published for an unscorable input.
    """
    out = out_dir or output_dir(spark, "rfm_segmentation")
    parsed = load_parsed_invoices(spark, base_dir)
    # The customer table is written first: repeated quantile edges fail that write, so an
    # unscorable input publishes nothing. The two small outputs then run together.
    write_parquet(ops.rfm_segments(ops.rfm_scores(ops.rfm_features(parsed))), f"{out}/customers")
    customers = spark.read.parquet(f"{out}/customers")
    run_concurrently([lambda: write_csv(ops.unparseable_dates(parsed), f"{out}/date_quality"),
                      lambda: write_csv(ops.segment_summary(customers), f"{out}/segment_summary")])
    return customers


def segment_migration_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole segment history: customers scored at every quarter's end, and how they moved between segments.

    Writes each customer's segment per quarter; returns the numbers of moves.
    """
    out = out_dir or output_dir(spark, "segment_migration")
    write_parquet(ops.quarterly_segments(load_parsed_invoices(spark, base_dir)), f"{out}/segments")
    return ops.segment_migration(spark.read.parquet(f"{out}/segments"))


def customer_revenue_curve(spark, base_dir):
    """The share of all spend that comes from the best 1 % to 100 % of customers."""
    return ops.revenue_curve(load_features(spark, base_dir))
