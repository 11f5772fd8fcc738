"""Making tables queryable by name and running ad-hoc SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """``name`` as a quoted identifier, for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Register each frame as a temp view under its own name; returns the names.

    SQL text quotes names that are no plain words: ``SELECT * FROM `May sales.csv` ``. An
    earlier view of the same name is replaced. Spark ignores case in names, so two names of
    one call that differ only in case are an error, as is an empty name.
    """
    names = list(frames)
    if "" in names or len({n.lower() for n in names}) < len(names):
        raise ValueError(f"table names are empty or clash: {names}")
    for name, df in frames.items():
        df.createOrReplaceTempView(quoted(name))
    return names


def list_tables(spark: SparkSession) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables())


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """The user's SQL text in Spark's dialect; the result is a lazy DataFrame optimised as one plan."""
    return spark.sql(query)


def scan_table(spark: SparkSession, name: str, limit: int | None = None, order_by=None) -> DataFrame:
    """A registered table, optionally ordered and limited (order first for a repeatable preview)."""
    df = spark.table(quoted(name))
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit) if limit else df
