"""Products to recommend: what buyers of a customer's products order as well."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.session import materialize

ship_with_udfs(__name__)

COUNTED_PAIRS = 500_000  # pairs of products that a task counts
PART_PAIRS = 4_000_000  # pairs of products that a task holds at a time
BLOCK_ROWS = 500_000


def also_bought(bought: DataFrame, on_offer: DataFrame) -> DataFrame:
    """Per ordered pair of products with a common customer: the share of ``product_id``'s buyers who bought ``other``.

    ``bought`` has one row per customer and product. Only products in ``on_offer`` (one row
    per ``other``) are an ``other``. A product is paired with itself too, with share 1.

    A basket makes as many pairs as the square of its products. So whole baskets are shuffled,
    to each group of products that they hold, and a task makes and counts the pairs of its
    groups only. There are as many groups as it takes for their pairs to fit in memory.
    """
    products = (bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
                .join(on_offer.select(F.col("other").alias("product_id"), F.lit(True).alias("offered")), "product_id", "left"))
    baskets = materialize(bought.join(products, "product_id").groupBy("customer_id").agg(
        F.collect_list(F.struct("product_id", "buyers")).alias("products"),
        F.collect_list(F.when(F.col("offered"), F.col("product_id"))).alias("others")))
    pairs = baskets.agg(F.sum(F.size("products").cast("long") * F.size("others"))).first()[0] or 0
    groups = math.ceil(pairs / COUNTED_PAIRS) or 1

    def group(product):
        return F.pmod(F.xxhash64(product["product_id"]), F.lit(groups))

    dealt = (baskets.withColumn("group", F.explode(F.array_distinct(F.transform("products", group))))
             .select("group", F.filter("products", lambda p: group(p) == F.col("group")).alias("products"), "others")
             .repartition(groups, "group"))
    # Grouped by "group" too, so that the pairs are counted where they are made.
    return (dealt.select("group", F.inline("products"), "others").select("group", "product_id", "buyers", F.explode("others").alias("other"))
            .groupBy("group", "product_id", "buyers", "other").agg(F.count("*").alias("common"))
            .select("product_id", "other", (F.col("common") / F.col("buyers")).alias("share")))


def _best_of_part(most: int, columns: list[str]):
    """Scores the products of one part for one block of customers; gives each customer's ``most`` best."""
    def best(bought: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if bought.empty or rows.empty:
            return pd.DataFrame(columns=columns)
        others, places = np.unique(np.concatenate(rows["others"].to_list()), return_inverse=True)
        places = np.split(places, np.cumsum(rows["others"].map(len))[:-1])
        row_of = dict(zip(rows["product_id"], zip(places, rows["shares"])))
        place_of = {other: place for place, other in enumerate(others)}
        found = []
        for customer, products in bought.groupby("customer_id")["product_id"]:
            scores = np.zeros(len(others))
            for product in products:
                if product in row_of:
                    at, shares = row_of[product]
                    scores[at] += shares
            scores[[place_of[p] for p in products if p in place_of]] = 0
            scores = np.rint(scores * 1e9) / 1e9
            least = max(np.partition(scores, -most)[-most], 5e-10) if len(scores) > most else 5e-10
            able = np.nonzero(scores >= least)[0]
            # Places are in the order of product_id, and this sort keeps the order of ties.
            top = able[np.argsort(-scores[able], kind="stable")[:most]]
            found.append((np.full(len(top), customer), others[top], scores[top]))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))
    return best


def recommend(orders: DataFrame, catalog: DataFrame, most: int = 10) -> DataFrame:
    """Per customer, the ``most`` catalog products they haven't ordered with the highest score; ties by product_id.

    The score of a product adds up, over the customer's products, the share of their buyers
    who ordered it too, rounded to nine decimals. Repeated orders change nothing.

    A customer meets every product that shares a buyer with theirs, far too many to shuffle
    as rows. Customers are dealt into blocks and products into parts; a task adds up the
    shares for one block and one part, and the best of all parts are ranked.
    """
    bought = materialize(orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct())
    on_offer = catalog.select(F.col("product_id").alias("other")).distinct()
    shares = materialize(also_bought(bought, on_offer))
    parts = math.ceil(shares.count() / PART_PAIRS) or 1
    tasks = 2 * bought.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(bought.count() / BLOCK_ROWS), math.ceil(tasks / parts))
    dealt = bought.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
    rows = (shares.groupBy("product_id", F.pmod(F.xxhash64("other"), F.lit(parts)).cast("int").alias("part"))
            .agg(F.collect_list(F.struct("other", "share")).alias("pairs"))
            .select("product_id", "part", F.col("pairs.other").alias("others"), F.col("pairs.share").alias("shares")))
    wanted = dealt.select("product_id", F.col("block").alias("to_block")).distinct()
    asked = rows.join(wanted, "product_id")
    asking = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    kinds = dict(bought.dtypes)
    # A given number of partitions, as few bytes make much work here.
    count, group = blocks * parts, ["block", "part"]
    scores = (asking.repartition(count, *group).groupBy(*group).cogroup(asked.repartition(count, "to_block", "part").groupBy("to_block", "part"))
              .applyInPandas(_best_of_part(most, ["customer_id", "other", "score"]),
                             f"customer_id {kinds['customer_id']}, other {kinds['product_id']}, score double"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other")
    return scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).select(
        "customer_id", "position", F.col("other").alias("product_id"), "score")


RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM web_orders),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
s AS (SELECT x.product_id, y.product_id AS other, count(*) / any_value(n.buyers) AS share
      FROM b x JOIN b y USING (customer_id) JOIN n ON n.product_id = x.product_id GROUP BY x.product_id, y.product_id),
c AS (SELECT b.customer_id, s.other AS product_id, round(sum(s.share), 9) AS score FROM b JOIN s USING (product_id)
      WHERE s.other IN (SELECT product_id FROM product_catalog) GROUP BY b.customer_id, s.other),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position
      FROM c ANTI JOIN b USING (customer_id, product_id) WHERE score > 0)
SELECT customer_id, CAST(position AS INTEGER) AS position, product_id, score FROM r WHERE position <= 10
"""
