"""Reading the retailer's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` (``<base_dir>/<name>.parquet``) read with its declared schema.

    Filters and projections applied later reach the Parquet scan as pushed filters and a
    pruned read schema.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
