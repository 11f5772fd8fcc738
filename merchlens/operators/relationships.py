"""Which columns of a set of tables can be joined, judged by their values alone.

All values of all columns are counted in one shuffle, each column under its number. What is
then joined are the distinct values, never the rows that hold them, so a value in a third of
all rows costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import percent
from merchlens.session import materialize

KINDS = ("bigint", "string")


def comparable_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """kind, table and column of every column that can be compared; its place in the list is its number."""
    return [(kind, name, column) for name, table in tables.items() for column, kind in table.dtypes if kind in KINDS]


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """number (of the column), value (as text) and n for every value, null too, of the distinct rows of ``tables``."""
    columns = comparable_columns(tables)
    if not columns:
        raise ValueError(f"no table has a column of type {' or '.join(KINDS)}")
    counted = None
    for name, table in tables.items():
        cells = [F.struct(F.lit(number).alias("number"), F.col(f"`{column}`").cast("string").alias("value"))
                 for number, (_, owner, column) in enumerate(columns) if owner == name]
        if cells:
            found = table.distinct().select(F.inline(F.array(*cells)))
            counted = found if counted is None else counted.unionByName(found)
    return counted.groupBy("number", "value").agg(F.count("*").alias("n"))


def relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column and key column of another table that share a value, and how many they share.

    A key column has no null and no value twice. Text is compared exactly; repeated rows count once.
    """
    counts = materialize(value_counts(tables))
    present = F.col("value").isNotNull()
    named = F.array(*[F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.lit(table).alias("table"), F.lit(column).alias("column"))
                      for kind, table, column in comparable_columns(tables)])
    columns = counts.groupBy("number").agg(
        F.count("value").alias("distinct_values"), F.sum(F.when(present, F.col("n"))).alias("filled_rows"),
        ((F.max("n") == 1) & (F.count_if(~present) == 0)).alias("is_key"))
    columns = materialize(columns.withColumn("name", named[F.col("number")]).select("*", "name.*"))  # one row a column
    keys = columns.where("is_key").select("kind", F.col("number").alias("to_number"), F.col("table").alias("to_table"), F.col("column").alias("to_column"))
    # Only the values of columns that have a key column to be compared with are joined.
    pairs = columns.join(F.broadcast(keys), "kind").where("table <> to_table")
    held = counts.where(present).join(F.broadcast(pairs.select("number", "kind").distinct()), "number")
    keyed = counts.join(F.broadcast(pairs.select(F.col("to_number").alias("number"), "kind").distinct()), "number")
    shared = (held.join(keyed.select("kind", "value", F.col("number").alias("to_number")), ["kind", "value"])
              .groupBy("number", "to_number").agg(F.count("*").alias("matched_values"), F.sum("n").alias("matched_rows")))
    return shared.join(F.broadcast(pairs), ["number", "to_number"]).select(
        F.col("table").alias("from_table"), F.col("column").alias("from_column"), "to_table", "to_column", "distinct_values",
        "matched_values", percent(F.col("matched_values"), F.col("distinct_values")).alias("match_pct"),
        (F.col("filled_rows") - F.col("matched_rows")).alias("unmatched_rows"))
