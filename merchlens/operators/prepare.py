"""Generic preparation steps shared by the analyses: line amounts, filters, selections.

These are the building blocks the dashboards apply to any uploaded table: compute a
line's value, keep one status or segment, keep a chosen set of categories, list the
values a user can choose from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_amounts(df: DataFrame, out_col: str = "amount") -> DataFrame:
    """A line's value: quantity x price when there is a quantity, else price + freight.

    An existing ``total`` column wins over price + freight, and an absent ``freight``
    column counts as 0 (a present one with NULL makes the amount NULL).
    """
    cols = df.columns
    if "quantity" in cols:
        amount = F.col("quantity") * F.col("price")
    elif "total" in cols:
        amount = F.col("total")
    else:
        freight = F.col("freight") if "freight" in cols else F.lit(0.0)
        amount = F.col("price") + freight
    return df.withColumn(out_col, amount.cast("double"))


def filter_equals(df: DataFrame, col: str, value=None) -> DataFrame:
    """Rows whose ``col`` equals ``value``; with no value, every row."""
    return df if value is None or value == "" else df.where(F.col(col) == F.lit(value))


def filter_members(df: DataFrame, col: str, values: Sequence | DataFrame) -> DataFrame:
    """Rows whose ``col`` (compared as text) is among ``values``; an empty list keeps all.

    A DataFrame of allowed values is applied as a left-semi join, so a long selection
    need not pass through the driver.
    """
    if isinstance(values, DataFrame):
        allowed = values.select(F.col(values.columns[0]).cast("string").alias("_v")).distinct()
        return df.join(allowed, F.col(col).cast("string") == F.col("_v"), "left_semi")
    if len(values) == 0:
        return df
    return df.where(F.col(col).cast("string").isin([str(v) for v in values]))


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Sorted distinct non-null values of ``col``; the first ``limit`` of them when given
    (a default selection such as the first six categories)."""
    out = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    return out.limit(limit) if limit else out
