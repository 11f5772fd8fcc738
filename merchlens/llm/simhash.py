"""Near-duplicates by SimHash fingerprints, searched with multi-index hashing.

Equal fingerprints are merged first, so exact copies cost one row however many there are.
Distinct fingerprints are cut into segments. Two fingerprints within the allowed distance
must be close in at least one segment, so each looks up a small Hamming ball around its own
segment values in the table of all segment values; the full distance decides. Links become
components by an alternating star contraction, a few shuffles of the links per round.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import join_by_size, packed, stored
from merchlens.session import materialize

ship_with_udfs(__name__)

SEED = 42
_ROW_COST = 10  # shuffling a looked-up value costs about as much as comparing so many fingerprints
_CHUNK = 1 << 16
_BYTE_ROWS = 255  # so many 0/1 rows can be summed in a byte


def _bit_votes(hashes: bytes) -> np.ndarray:
    """For each of the 64 bits, highest first, how many of the 8-byte ``hashes`` have it."""
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    whole = len(bits) // _BYTE_ROWS * _BYTE_ROWS
    blocks = bits[:whole].reshape(-1, _BYTE_ROWS, 64).sum(axis=1, dtype=np.uint8)
    return blocks.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of ``text`` as a signed integer.

    Each run of ``shingle`` words (a shorter text: all its words) is hashed with XXH64; a
    bit is set if more than half of the hashes have it. Repeated runs count each time.
    Letters A-Z count as lower case. Without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(word_ends[:total - 1] + 1).tolist()]
    ends = word_ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        spans = zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])
        votes += _bit_votes(b"".join([xxhash.xxh64_digest(joined[i:j], SEED) for i, j in spans]))
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(text)


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, masks) of each segment to look up.

    If each segment i differed in more than r_i bits, the whole would differ in at least
    sum(r_i + 1) bits. Radii with sum(r_i + 1) = max_bits + 1 therefore miss no pair. A
    radius of -1 means that the segment needs no look-up.
    """
    share, extra = divmod(max_bits + 1, segments)
    balls, shift = [], 0
    for i in range(segments):
        width = 64 // segments + (i < 64 % segments)
        radius = share + (i < extra) - 1
        masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        if masks:
            balls.append((shift, width, masks))
        shift += width
    return balls


def candidates_each(max_bits: int, segments: int, count: int) -> float:
    """How many of ``count`` evenly spread fingerprints each one meets in its look-ups."""
    return sum(len(masks) * count / 2**width for _, width, masks in segment_balls(max_bits, segments))


def best_segments(max_bits: int, count: int) -> int:
    """The number of segments for ``count`` fingerprints: fewer and wider ones on larger tables.

    With 4 bits, up to 100,000 fingerprints get 5 segments and a billion 2. On the way
    each meets some thousand others at most.
    """
    def cost(segments: int) -> float:
        looked_up = sum(len(masks) for *_, masks in segment_balls(max_bits, segments))
        return _ROW_COST * looked_up + candidates_each(max_bits, segments, count)
    return min(range(max(2, (max_bits + 2) // 3), max(3, max_bits + 2)), key=cost)


def linked_fingerprints(distinct: DataFrame, max_bits: int, segments: int | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    balls = segment_balls(max_bits, segments or best_segments(max_bits, distinct.count()))

    def entry(i: int, shift: int, width: int, mask: Column) -> Column:
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        return F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(mask).alias("value"))

    def ball(i: int, shift: int, width: int, masks: list[int]) -> Column:
        return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda mask: entry(i, shift, width, mask))

    own = F.array(*[entry(i, shift, width, F.lit(0).cast("long")) for i, (shift, width, _) in enumerate(balls)])
    near = F.concat(*[ball(i, *b) for i, b in enumerate(balls)])
    table = distinct.select(F.col("fp").alias("b"), F.inline(own))
    probes = distinct.select(F.col("fp").alias("a"), F.inline(near))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``links`` (a, b); the root is the component's least node.

    Each round hangs the larger neighbours of every node on its least neighbour, then does
    the same with the smaller ones. Rounds grow with the logarithm of the component size.
    """
    def signature(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()

    edges = materialize(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo").distinct())
    before = signature(edges)
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("next")).union(edges.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("next > node").select(F.col("next").alias("hi"), F.col("least").alias("lo"))
                 .union(edges.join(least, F.col("hi") == F.col("node")).select("hi", "least"))).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .union(least)).distinct()
        edges = materialize(small)
        after = signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        edges.select("lo", "lo").distinct())


def _first_rows(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """fp, the number of its rows, and the least ``first`` in its component, for every fingerprint of ``prints``."""
    distinct = stored(prints.groupBy("fp").agg(F.count("*").alias("n"), F.min(first).alias("own")), "simhash-distinct")
    roots = stored(components(linked_fingerprints(distinct, max_bits)), "simhash-roots")
    # Components are named by way of their distinct fingerprints, so copies are no burden.
    linked = stored(distinct.join(roots, F.col("fp") == F.col("node")).select("fp", "n", "own", "root"), "simhash-linked")
    names = linked.groupBy("root").agg(F.min("own").alias("first"), F.count("*").alias("size"))
    alone = distinct.join(roots, F.col("fp") == F.col("node"), "left_anti")
    return join_by_size(linked, stored(names, "simhash-names"), ["root"], "size").select("fp", "n", "first").union(alone.select("fp", "n", "own"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint as 16 hex digits, component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    component_id is the least doc_id reachable over links. Null and blank texts share the
    fingerprint zero. Null ids take part, but never name a component with other ids.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "simhash-prints")
    named = stored(_first_rows(prints, F.col("doc_id"), max_bits), "simhash-components")
    return join_by_size(prints, named, ["fp"], "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` less all but one of each component: that with the least doc_id stays.

    Of rows that repeat this id, one stays; a null id comes last.
    """
    rows = stored(docs.select(packed(docs), "doc_id", F.monotonically_increasing_id().alias("at"),
                              fingerprints(F.col("text"), shingle).alias("fp")), "simhash-documents")
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at")
    kept = _first_rows(rows.select("doc_id", "at", "fp"), first, max_bits).select("first.at")
    # The texts meet the rows to drop, which are few, not those to keep.
    surplus = stored(rows.select("at").join(kept, "at", "left_anti"), "simhash-surplus")
    return rows.join(surplus, "at", "left_anti").select("row.*")
