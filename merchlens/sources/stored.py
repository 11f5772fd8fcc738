"""Versioned stored tables with upsert-by-key, on plain Parquet folders.

A stored table is a folder of versions ``v=0000000001``, ``v=0000000002`` ...; each
version is a complete Parquet table written by one Spark job, and it counts only once
Spark's commit protocol has written its ``_SUCCESS`` marker. A reader takes the highest
committed version, so a job that dies half-way (executor or driver loss) leaves a
version without a marker that is simply ignored, and a retry writes it again.

Versions are numbered by the caller (a streaming batch id, say), which makes a replayed
batch a no-op: its version is already committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the stored table at ``path``, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:010d}"


def read_stored(spark: SparkSession, path: str, schema: str,
                before: int | None = None) -> DataFrame:
    """The latest committed version (or the latest one below ``before``); empty if none."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``, all columns kept.

    ``max_by`` is a partial aggregate, so repeated keys are reduced map-side first.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(version_col)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def upsert_latest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                  version_col: str, schema: str, version: int | None = None) -> int:
    """Merge ``batch`` into the stored table, keeping per key the row with the newest ``version_col``.

    Writes a new committed version and returns its number. With an explicit ``version``
    that is already committed, nothing is written (idempotent replay).
    """
    versions = committed_versions(spark, path)
    if version is None:
        version = (versions[-1] + 1) if versions else 1
    elif version in versions:
        return version
    current = read_stored(spark, path, schema, before=version)
    merged = latest_by_key(current.unionByName(batch.select(*current.columns)), keys, version_col)
    merged.select(*current.columns).write.mode("overwrite").parquet(version_path(path, version))
    return version


def drop_superseded(spark: SparkSession, path: str, written: list[int], keep: int = 2) -> None:
    """Remove all but the last ``keep`` of the versions that the caller has ``written`` in this run.

    The version before the latest stays, as a reader may still be at it. Versions of earlier
    runs are left alone.
    """
    while len(written) > keep:
        fs, old = _fs(spark, version_path(path, written[0]))
        fs.delete(old, True)
        written.pop(0)
