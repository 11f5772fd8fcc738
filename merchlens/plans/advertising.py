"""Advertising runs over tables of ad clicks and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from merchlens.operators import advertising as ops
from merchlens.session import output_dir
from merchlens.sources.sinks import write_parquet


def ad_attribution_job(clicks: DataFrame, purchases: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Whole advertising report: writes each purchase with its campaign, if any; returns the figures per campaign.

    ``clicks`` has user_id, ts, event_id, campaign and cost; ``purchases`` user_id, ts and value.
    """
    spark = clicks.sparkSession
    out = out_dir or output_dir(spark, "ad_attribution")
    write_parquet(ops.credited_purchases(clicks, purchases), f"{out}/purchases")
    return ops.campaign_report(clicks, spark.read.parquet(f"{out}/purchases"))
