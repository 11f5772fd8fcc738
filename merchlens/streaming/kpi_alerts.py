"""Continuous revenue alerting over KPI rows arriving as a stream.

State is the stored current KPI table (latest ``loaded_at`` per shop and day). Each
micro-batch upserts its rows, then re-scores only the shops it touched: a late or
restated day changes its own z-score and those of the following 29 days of its shop,
and re-scoring the shop's whole series (bounded by its number of days) covers that.
The alert table keeps the other shops' alerts and replaces the touched shops' alerts,
so alerts that no longer hold are retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from merchlens.operators.anomaly import KPI_KEYS, anomaly_days, zscore_anomalies
from merchlens.sources.schemas import KPI_DAILY
from merchlens.sources.stored import committed_versions, drop_superseded, read_stored, upsert_latest, version_path

ALERTS_SCHEMA = "shop_id BIGINT, date DATE, revenue DOUBLE, z_score DOUBLE"


def _process(spark: SparkSession, state_dir: str, window: int, threshold: float):
    current_path = f"{state_dir}/current"
    alerts_path = f"{state_dir}/alerts"
    written: dict[str, list[int]] = {current_path: [], alerts_path: []}

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in committed_versions(spark, alerts_path):
            return  # replay of a batch that already finished
        upsert_latest(spark, current_path, batch, list(KPI_KEYS), "loaded_at", KPI_DAILY, version=version)
        current = read_stored(spark, current_path, KPI_DAILY)
        touched = batch.select("shop_id").distinct()
        rescored = anomaly_days(zscore_anomalies(current.join(touched, "shop_id", "left_semi"),
                                                 window, threshold))
        kept = read_stored(spark, alerts_path, ALERTS_SCHEMA, before=version).join(
            touched, "shop_id", "left_anti")
        (kept.unionByName(rescored.select(*kept.columns))
         .write.mode("overwrite").parquet(version_path(alerts_path, version)))
        for path, versions in written.items():
            versions.append(version)
            drop_superseded(spark, path, versions)

    return process


def start_kpi_alerts(spark: SparkSession, source_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     window: int = 30, threshold: float = 3.0) -> StreamingQuery:
    """Start the alerting stream over Parquet KPI files arriving in ``source_dir``.

    ``state_dir`` (on the shared file system) holds the streaming checkpoint, the
    current KPI table and the alert table. With ``available_now`` the query processes
    what is there and stops; otherwise it runs until stopped.
    """
    reader = spark.readStream.schema(KPI_DAILY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(_process(spark, state_dir, window, threshold))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alert table as of the last committed batch, by shop and date."""
    return read_stored(spark, f"{state_dir}/alerts", ALERTS_SCHEMA).orderBy("shop_id", "date")


def read_current(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_stored(spark, f"{state_dir}/current", KPI_DAILY)


def alerts_from_stream(spark: SparkSession, source_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over everything available, then return the alert table."""
    query = start_kpi_alerts(spark, source_dir, state_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_alerts(spark, state_dir)

