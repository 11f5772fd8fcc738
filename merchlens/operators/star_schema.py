"""A star schema for BI tools: item facts with keys into customer and product dimensions.

Keys are numbers that the load hands out itself. They are kept in a stored table, so a
member has the same key in every later run, also if it was gone in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.operators.windows import ordinal_rank
from merchlens.sources.stored import committed_versions, read_stored, version_path

KEYS = "id BIGINT, key BIGINT"
UNKNOWN_KEY = 0


def kept_keys(ids: DataFrame, path: str) -> DataFrame:
    """(id, key) for all ids ever given to the table stored at ``path``; new ones get the next numbers."""
    spark = ids.sparkSession
    known = read_stored(spark, path, KEYS)
    new = ids.toDF("id").where("id IS NOT NULL").distinct().join(known, "id", "left_anti")
    top = known.agg(F.coalesce(F.max("key"), F.lit(UNKNOWN_KEY)).alias("top"))
    numbered = ordinal_rank(new, ["id"], "rank").crossJoin(F.broadcast(top)).select("id", (F.col("rank") + F.col("top")).alias("key"))
    if not numbered.isEmpty():
        version = max(committed_versions(spark, path), default=0) + 1
        known.unionByName(numbered).write.mode("overwrite").parquet(version_path(path, version))
    return read_stored(spark, path, KEYS)


def dimension(members: DataFrame, keys: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """``members`` with their key in front, and one more, named 'unknown', for ids that are null or not among them.

    Repeated rows count once. Of different rows with one id, the greatest stays.
    """
    row = F.struct(*members.columns)
    single = members.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(row).alias("row"))
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias(key_col), F.lit("unknown").alias("name"))
    return single.join(keys, "id").select(F.col("key").alias(key_col), "row.*").unionByName(unknown, allowMissingColumns=True)


def item_facts(lines: DataFrame, headers: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct item with its order's customer, date and status, and its keys into both dimensions."""
    orders = headers.groupBy("order_id").agg(F.max(F.struct("customer_id", "order_date", "status")).alias("o"))
    items = lines.distinct().join(orders, "order_id", "left").select("*", "o.*")
    for members, member_id, key in ((customers, "customer_id", "customer_key"), (products, "product_id", "product_key")):
        items = items.join(members.where(F.col(member_id).isNotNull()).select(member_id, key), member_id, "left")
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    return items.select("item_id", "order_id", "customer_id", "product_id", F.coalesce("customer_key", unknown).alias("customer_key"),
                        F.coalesce("product_key", unknown).alias("product_key"), "order_date", "status", "price", "freight")
