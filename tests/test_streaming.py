"""Streaming jobs: results equal the batch computation across restarts and late data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from merchlens.operators import anomaly, rfm
from merchlens.sources.schemas import INVOICES, KPI_DAILY
from merchlens.sources.stored import committed_versions
from merchlens.streaming.kpi_alerts import alerts_from_stream, read_current
from merchlens.streaming.rfm_incremental import _process, features_from_stream, read_features


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rfm_features_survive_restart_and_match_batch(spark, scratch):
    # Made-up invoice lines: a repeated line, a return, a guest, an unreadable date.
    lines = [
        ("1", 10, "2024-01-01 10:00:00", 2, 1.5, "DE"),
        ("1", 10, "2024-01-01 10:00:00", 2, 1.5, "DE"),
        ("2", 11, "02/01/2024 09:30", 1, 3.25, "FR"),
        ("C2", 11, "2024-01-03 12:00:00", -1, 3.25, "FR"),
        ("3", None, "2024-02-01 08:00:00", 5, 1.0, "DE"),
        ("4", 12, "not recorded", 1, 2.0, "DE"),
        ("5", 10, "2024-01-20 18:00:00", 3, 0.1, "DE"),
        ("1", 10, "2024-01-01 10:00:00", 1, 1.5, "DE"),
    ]
    df = spark.createDataFrame(lines, INVOICES)
    source, state = f"{scratch}/source", f"{scratch}/state"
    df.limit(4).coalesce(1).write.mode("append").parquet(source)
    first = features_from_stream(spark, source, state)
    assert first.count() >= 1
    # Later lines land while the job is stopped; the restart picks up only those files.
    spark.createDataFrame(lines[4:], INVOICES).repartition(2).write.mode("append").parquet(source)
    got = features_from_stream(spark, source, state)
    want = rfm.rfm_features(rfm.parse_invoice_dates(spark.createDataFrame(lines[:4] + lines[4:], INVOICES)))
    assert _rows(got) == _rows(want)


def test_kpi_alerts_retract_when_a_day_is_restated(spark, scratch):
    start = dt.date(2024, 1, 1)
    base = [(1, start + dt.timedelta(days=i), 100.0 + (i % 3), 10, 5, dt.datetime(2024, 3, 1))
            for i in range(35)]
    spike = [(1, start + dt.timedelta(days=34), 400.0, 10, 5, dt.datetime(2024, 3, 2))]
    source, state = f"{scratch}/source", f"{scratch}/state"
    spark.createDataFrame(base + spike, KPI_DAILY).coalesce(1).write.mode("append").parquet(source)
    alerts = alerts_from_stream(spark, source, state)
    assert [(r.shop_id, r.date) for r in alerts.collect()] == [(1, start + dt.timedelta(days=34))]
    # A later restatement of the same day removes the spike; the alert must go.
    fix = [(1, start + dt.timedelta(days=34), 101.0, 10, 5, dt.datetime(2024, 3, 5))]
    spark.createDataFrame(fix, KPI_DAILY).coalesce(1).write.mode("append").parquet(source)
    alerts = alerts_from_stream(spark, source, state)
    everything = spark.createDataFrame(base + spike + fix, KPI_DAILY)
    want = anomaly.anomaly_days(anomaly.zscore_anomalies(anomaly.kpi_restatement_merge(everything)))
    assert _rows(alerts) == _rows(want) == []


def test_a_stream_keeps_two_versions_of_its_state(spark, scratch):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 100.0, 10, 5, dt.datetime(2024, 3, 1)) for i in range(4)]
    source, state = f"{scratch}/source", f"{scratch}/state"
    for row in rows:
        spark.createDataFrame([row], KPI_DAILY).coalesce(1).write.mode("append").parquet(source)
    alerts_from_stream(spark, source, state).collect()
    assert committed_versions(spark, f"{state}/current") == committed_versions(spark, f"{state}/alerts") == [3, 4]
    assert read_current(spark, state).count() == 4


def test_rfm_batches_are_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = [(str(i % 5), i % 3 or None, "2024-01-01 10:00:00", 1, 2.0, "DE") for i in range(30)]
    _process(spark, scratch)(spark.createDataFrame(lines, INVOICES).mapInPandas(counted, INVOICES), 0)
    assert read.value == 30
    assert [(r["customer_id"], r["frequency"], r["monetary"]) for r in read_features(spark, scratch).orderBy("customer_id").collect()] == [
        (1, 5, 20.0), (2, 5, 20.0)]


def test_latest_timestamp_is_taken_while_a_batch_is_stored(spark, scratch, monkeypatch):
    reads, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        reads.append((path.removeprefix(scratch).split("/")[1], sum(f"{scratch}/invoices/" in f for f in writer._df.inputFiles()) > 0))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # Made-up invoice lines; the second batch has no date that can be read.
    batches = [[("1", 10, "2024-01-01 10:00:00", 1, 2.0, "DE"), ("2", None, "2024-01-05 11:00:01", 1, 2.0, "DE")],
               [("3", 10, "soon", 1, 2.0, "DE"), ("4", 11, None, 1, 2.0, None)], []]
    process = _process(spark, scratch)
    for batch_id, lines in enumerate(batches):
        process(spark.createDataFrame(lines, INVOICES), batch_id)
    # Only the customers' sums read the stored lines.
    assert reads[:3] == [("invoices", False), ("snapshot", False), ("customers", True)]
    assert _rows(read_features(spark, scratch).select("customer_id", "recency", "frequency", "monetary")) == [(10, 5, 2, 4.0), (11, None, 1, 2.0)]
