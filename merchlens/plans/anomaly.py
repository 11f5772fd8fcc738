"""KPI monitoring over ``kpi_daily``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import anomaly as ops
from merchlens.session import materialize, output_dir
from merchlens.sources.sinks import write_csv, write_parquet
from merchlens.sources.stored import read_stored, upsert_latest
from merchlens.sources.schemas import KPI_DAILY
from merchlens.sources.tables import read_table


def settle_restatements(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the KPI rows into the stored current table and return that table.

    A table named by ``store`` carries on from earlier runs: the newest ``loaded_at`` per
    shop and date wins, whichever run brought it. Without a name the table is a new one.
    """
    store = store or output_dir(spark, f"kpi_current/{uuid.uuid4().hex}")
    upsert_latest(spark, store, read_table(spark, base_dir, "kpi_daily"), list(ops.KPI_KEYS),
                  "loaded_at", KPI_DAILY)
    return read_stored(spark, store, KPI_DAILY)


def load_current(spark, base_dir):
    """The current KPI table (latest load per shop and day), computed without storing it."""
    return ops.kpi_restatement_merge(read_table(spark, base_dir, "kpi_daily"))


def kpi_restatement_merge(spark, base_dir):
    """The stored current KPI table after upserting the latest load of each shop-day."""
    return settle_restatements(spark, base_dir)


def rolling_stats(spark, base_dir):
    """Trailing 30-row mean and deviation of each shop's daily revenue."""
    return ops.rolling_stats(load_current(spark, base_dir))


def zscore_anomalies(spark, base_dir):
    """Rolling z-score of each shop's revenue and the days beyond three deviations."""
    return ops.zscore_anomalies(load_current(spark, base_dir))


def anomaly_days(spark, base_dir):
    """The flagged shop-days with revenue and signed z-score."""
    return ops.anomaly_days(ops.zscore_anomalies(load_current(spark, base_dir)))


def anomaly_kpis(spark, base_dir):
    """Per shop: days monitored, days flagged, mean and peak revenue."""
    return ops.anomaly_kpis(ops.zscore_anomalies(load_current(spark, base_dir)))


def iqr_anomalies(spark, base_dir):
    """Shop-days outside the 1.5 IQR fences of the shop's history."""
    return ops.iqr_anomalies(load_current(spark, base_dir))


def kpi_anomaly_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole KPI monitoring run.

    Upserts ``kpi_daily`` into the stored current table, scores every shop's revenue by
    rolling z-score (window 30, threshold 3), writes the scored table (Parquet) and the
    anomaly list (CSV) under ``out_dir`` and returns the scored table as written.
    """
    out = out_dir or output_dir(spark, "kpi_anomaly")
    current = settle_restatements(spark, base_dir)
    write_parquet(ops.zscore_anomalies(current), f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    write_csv(ops.anomaly_days(scored), f"{out}/anomalies")
    return scored


def anomaly_drivers(spark, base_dir):
    """What drove each flagged revenue day: visits, orders per visit or revenue per order."""
    current = materialize(load_current(spark, base_dir))
    return ops.anomaly_drivers(current, ops.anomaly_days(ops.zscore_anomalies(current)))
