"""Orders matched with their items as both arrive as streams, in any order and however far apart.

One streaming aggregation keeps, per order, its header and the set of its items, so repeated
rows change nothing. A batch touches only the orders it brings rows for: it adds their new
state to the stored table, and a reader takes each order's latest. Nothing expires, as an
item may come at any time; on large histories, set Spark's state store to RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchlens.sources.schemas import ORDER_HEADERS, ORDER_LINES
from merchlens.sources.stored import latest_by_key

MATCH_SCHEMA = ("order_id BIGINT, state STRING, customer_id BIGINT, order_date DATE, status STRING, items BIGINT, "
                "total DOUBLE, batch_id BIGINT")


def match_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order of either table: whether it is complete, its header, its items and their value with freight.

    Works on streams and on tables. An item without freight adds nothing to ``total``. Of
    different headers of one order, the greatest counts.
    """
    header = F.struct("customer_id", "order_date", "status")
    item = F.struct("item_id", "product_id", "price", "freight")
    rows = headers.select("order_id", header.alias("header")).unionByName(
        lines.select("order_id", item.alias("item")), allowMissingColumns=True)
    orders = rows.groupBy("order_id").agg(F.max("header").alias("header"), F.collect_set("item").alias("found"))
    # In a fixed order, so that the sum doesn't depend on how rows arrived.
    amounts = F.transform(F.array_sort("found"), lambda i: F.coalesce(i["price"] + i["freight"], F.lit(0.0)))
    state = F.when(F.col("header").isNull(), "no order").when(F.size("found") == 0, "no items").otherwise("complete")
    return orders.select("order_id", state.alias("state"), "header.*", F.size("found").cast("long").alias("items"),
                         F.aggregate(amounts, F.lit(0.0), lambda total, a: total + a).alias("total"))


def start_order_match(spark: SparkSession, headers_dir: str, lines_dir: str, state_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start matching the Parquet files that arrive in two folders; restarts go on where the last run stopped."""
    def arriving(folder: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    def store(changed: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces what it wrote before.
        changed.write.mode("overwrite").parquet(f"{state_dir}/orders/batch_id={batch_id}")

    writer = (match_orders(arriving(headers_dir, ORDER_HEADERS), arriving(lines_dir, ORDER_LINES)).writeStream
              .outputMode("update").foreachBatch(store).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored table: the latest state of every order seen so far."""
    changes = spark.read.schema(MATCH_SCHEMA).parquet(f"{state_dir}/orders")
    return latest_by_key(changes, ["order_id"], "batch_id").drop("batch_id")
