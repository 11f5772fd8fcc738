"""Competitor tracking over ``listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import competitors as ops
from merchlens.session import output_dir
from merchlens.sources.sinks import export_csv, read_csv_folder, write_parquet
from merchlens.sources.tables import read_table


def _l(spark, base_dir):
    return read_table(spark, base_dir, "listings")


def listing_endpoints(spark, base_dir):
    """First and last tracked row of every listing."""
    return ops.listing_endpoints(_l(spark, base_dir))


def listing_growth(spark, base_dir):
    """Price and review change from each listing's first to last day."""
    return ops.listing_growth(ops.listing_endpoints(_l(spark, base_dir)))


def market_share(spark, base_dir):
    """Inverse-rank share of each listing among listings on its last day."""
    return ops.market_share(_l(spark, base_dir), as_of="own").select("asin", "last_date", "share_pct")


def market_share_global(spark, base_dir):
    """Inverse-rank share of each listing against the table's last date."""
    return ops.market_share(_l(spark, base_dir), as_of="global").select("asin", "last_date", "share_pct")


def competitor_summary(spark, base_dir):
    """Latest position, growth, mean rating and share per listing, best rank first."""
    return ops.competitor_summary(_l(spark, base_dir))


def competitor_kpis(spark, base_dir):
    """Headline competitor figures: leader, best rating, mean share."""
    return ops.competitor_kpis(ops.competitor_summary(_l(spark, base_dir)))


def listing_trends(spark, base_dir):
    """Rank, price, rating and review history of the first five listings."""
    return ops.listing_trends(_l(spark, base_dir))


def price_war_signals(spark, base_dir):
    """Days on which a listing cut its price by more than 5%."""
    return ops.price_war_signals(_l(spark, base_dir))


def competitor_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole competitor run: writes the summary and the rank and price history of the
    default listing selection as CSV under ``out_dir``; returns the summary as written."""
    out = out_dir or output_dir(spark, "competitor_report")
    listings = _l(spark, base_dir)
    export_csv({"summary": ops.competitor_summary(listings),
                "trends": ops.listing_trends(listings).select("asin", "date", "bsr", "price")}, out)
    return read_csv_folder(spark, f"{out}/summary",
                           "asin STRING, name STRING, bsr BIGINT, price DOUBLE, price_change_pct DOUBLE, "
                           "reviews BIGINT, review_growth_pct DOUBLE, mean_rating DOUBLE, share_pct DOUBLE"
                           ).orderBy("bsr", "asin")


def price_benchmark_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole price comparison: catalog products matched by name to marketplace listings.

    Writes the matched pairs and the comparison; returns the comparison as written.
    """
    out = out_dir or output_dir(spark, "price_benchmark")
    catalog = read_table(spark, base_dir, "product_catalog")
    write_parquet(ops.matched_listings(catalog, ops.listing_endpoints(_l(spark, base_dir))), f"{out}/matches")
    write_parquet(ops.price_benchmark(catalog, spark.read.parquet(f"{out}/matches")), f"{out}/prices")
    return spark.read.parquet(f"{out}/prices")


def market_niches(spark, base_dir):
    """Demand and strength of the current listings by the words of their names."""
    return ops.market_niches(_l(spark, base_dir))
