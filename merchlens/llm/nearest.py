"""Exact nearest vectors by inner product, with one KD-tree per shard.

Vectors are dealt into shards of a bounded size, each with a KD-tree: median splits down to
small leaves, and for every node the tight box around its points. A box bounds the score of
all points in it, so a query visits nodes best bound first and stops when no bound reaches
its k-th score. Queries come in blocks. A first pass searches one shard per block; the k-th
scores found there start the search of all shards. There each task gets one tree and one
lot of blocks at a time.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import stored

ship_with_udfs(__name__)

SHARD_ROWS = 8192
BLOCK_ROWS = 512
LEAF_ROWS = 256
LOT_BLOCKS = 16  # so many blocks are about as large as a tree
LEAST, MOST = -(2**63 - 1), 2**63 - 1  # the range of a score
EXACT = 2.0**53  # whole numbers up to here are exact as doubles
TREE = "dims int, shard int, ids binary, points binary, spans binary, lows binary, highs binary"
BLOCK = "dims int, block int, query_ids binary, queries binary"


def build_tree(ids: np.ndarray, points: np.ndarray):
    """Order the points so that every node is a slice; node i has the children 2i + 1 and 2i + 2.

    Each split halves the points at the median of the widest dimension. Returns ids and
    points in order, the slice, low and high corner of every node.
    """
    levels = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
    nodes = 2 ** (levels + 1) - 1
    order = np.arange(len(ids))
    spans = np.zeros((nodes, 2), np.int64)
    lows = np.zeros((nodes, points.shape[1]))
    highs = np.zeros_like(lows)
    spans[0] = 0, len(ids)
    for node in range(nodes):
        start, end = spans[node]
        if start == end:
            continue
        own = points[order[start:end]]
        lows[node], highs[node] = own.min(axis=0), own.max(axis=0)
        if 2 * node + 2 < nodes:
            half = (end - start) // 2
            widest = np.argmax(highs[node] - lows[node])
            order[start:end] = order[start:end][np.argpartition(own[:, widest], half)]
            spans[2 * node + 1], spans[2 * node + 2] = (start, start + half), (start + half, end)
    return ids[order], points[order], spans, lows, highs


def whole_scores(points: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """The inner products as exact longs, given that none exceeds ``largest``; what a long can't hold gets its nearest end."""
    if largest < EXACT:
        return (points @ query).astype("i8")
    exact = [sum(int(p) * int(q) for p, q in zip(point, query)) for point in points]
    return np.array([min(max(s, LEAST), MOST) for s in exact], "i8")


def search_tree(query_ids, queries, floors, tree, k: int):
    """For each query its k best (score, id) in the tree that reach the query's floor.

    Higher scores come first, then smaller ids. A query's own id is no candidate.
    """
    ids, points, spans, lows, highs = tree
    largest = np.abs(queries) @ np.maximum(np.abs(lows), np.abs(highs)).T
    # Rounding may make a bound too low, but never by this much.
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T + largest * 2.0**-40
    for query_id, query, floor, bound, most in zip(query_ids, queries, floors, bounds, largest):
        best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
        kth, heap = floor, [(-bound[0], 0)]
        while heap and -heap[0][0] >= kth:
            node = heapq.heappop(heap)[1]
            start, end = spans[node]
            if 2 * node + 2 < len(spans):
                for child in (2 * node + 1, 2 * node + 2):
                    if spans[child][0] < spans[child][1] and bound[child] >= kth:
                        heapq.heappush(heap, (-bound[child], child))
                continue
            scores = whole_scores(points[start:end], query, most[node])
            able = np.nonzero((scores >= kth) & (ids[start:end] != query_id))[0]
            if len(able):
                best_scores = np.concatenate([best_scores, scores[able]])
                best_ids = np.concatenate([best_ids, ids[start:end][able]])
                top = np.lexsort((best_ids, -best_scores))[:k]
                best_scores, best_ids = best_scores[top], best_ids[top]
                if len(top) == k:
                    kth = max(kth, best_scores[-1])
        yield query_id, best_ids, best_scores


def _trees(rows: pd.DataFrame) -> pd.DataFrame:
    ids, points, spans, lows, highs = build_tree(rows["vec_id"].to_numpy("i8"), np.stack(rows["point"]).astype("f8"))
    return pd.DataFrame([(rows["dims"].iloc[0], rows["shard"].iloc[0], ids.tobytes(), points.tobytes(),
                          spans.tobytes(), lows.tobytes(), highs.tobytes())])


def _blocks(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(rows["dims"].iloc[0], rows["block"].iloc[0], rows["vec_id"].to_numpy("i8").tobytes(),
                          np.stack(rows["point"]).astype("f8").tobytes())])


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """The best candidates for each pair of query block and tree."""
    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                def matrix(raw):
                    return np.frombuffer(raw, "f8").reshape(-1, row.dims)
                tree = (np.frombuffer(row.ids, "i8"), matrix(row.points), np.frombuffer(row.spans, "i8").reshape(-1, 2),
                        matrix(row.lows), matrix(row.highs))
                query_ids = np.frombuffer(row.query_ids, "i8")
                floors = np.full(len(query_ids), LEAST) if row.floors is None else np.frombuffer(row.floors, "i8")
                found = list(search_tree(query_ids, matrix(row.queries), floors, tree, k))
                yield pd.DataFrame({
                    "dims": row.dims, "block": row.block, "query_id": np.repeat(query_ids, [len(f[1]) for f in found]),
                    "place": np.repeat(np.arange(len(found)), [len(f[1]) for f in found]),
                    "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})
    return pairs.mapInPandas(search, "dims int, block int, query_id long, place int, vec_id long, score long")


def _floors(found: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``blocks`` with the k-th score that the first pass found for each query (none: the least of all)."""
    kth = (found.groupBy("dims", "block", "place").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
           .where(F.col("n") == k).groupBy("dims", "block")
           .agg(F.map_from_entries(F.collect_list(F.struct("place", "kth"))).alias("kths")))

    @F.pandas_udf("binary")
    def packed_floors(query_ids: pd.Series, kths: pd.Series) -> pd.Series:
        return pd.Series([np.array([dict(m or {}).get(i, LEAST) for i in range(len(q) // 8)], "i8").tobytes()
                          for q, m in zip(query_ids, kths)])
    return blocks.join(kth, ["dims", "block"], "left").withColumn("floors", packed_floors("query_ids", "kths")).drop("kths")


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id, the vector's components as floor(scale * x), and their number; unusable vectors are left out."""
    def floored(v: Column) -> Column:
        """Doubles from 2^53 on are whole already, and may exceed a long."""
        return F.when(F.abs(v) < EXACT, F.floor(v).cast("double")).otherwise(v)

    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    usable = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < 2.0**128, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    return rows.select("vec_id", F.transform(x, floored).alias("point"),
                       F.size("embedding").alias("dims"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best scores of every query against all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by vec_id. Ties go to
    the smaller vec_id. Null ids, and vectors that are null, empty or hold a null or
    non-finite component (or a double beyond the range of a float), take no part. Scores are
    exact; one that a long can't hold counts as its least or largest value. Only vectors of equal length are compared. A
    repeated row counts each time.
    """
    points = stored(quantized(vectors, scale), "quantized-vectors")
    total, asked = points.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = math.ceil(total / SHARD_ROWS) or 1, math.ceil(asked / BLOCK_ROWS) or 1
    spread = F.monotonically_increasing_id()
    trees = stored(points.withColumn("shard", F.pmod(F.xxhash64("vec_id", spread), F.lit(shards)).cast("int"))
                   .groupBy("dims", "shard").applyInPandas(_trees, TREE), "vector-trees")
    queries = stored(points.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", spread), F.lit(blocks)).cast("int"))
                     .groupBy("dims", "block").applyInPandas(_blocks, BLOCK), "query-blocks")
    home = queries.withColumn("shard", F.pmod("block", F.lit(shards))).withColumn("floors", F.lit(None).cast("binary"))
    # Merge joins, as the stored files are small for what they hold and each row is repeated: a broadcast would not fit the driver.
    first = _searched(home.hint("merge").join(trees, ["dims", "shard"]).repartition(blocks), k)
    started = stored(_floors(first, queries, k), "started-blocks")
    lots = math.ceil(blocks / LOT_BLOCKS)
    asking = started.select("*", F.pmod("block", F.lit(lots)).alias("lot"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    asked_trees = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot"))
    pair = ["dims", "shard", "lot"]
    # A given number of partitions, as few bytes make much work here.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _searched(asking.repartition(tasks, *pair).hint("merge").join(asked_trees, pair), k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("block", "place", "query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
