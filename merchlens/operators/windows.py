"""Ranking, quantile binning and per-series window operators.

Global ranks are the one place where a naive plan collapses to a single task: an
unpartitioned ``row_number()`` window pulls every row into one partition. Here a global
rank is a range-partitioned sort plus per-partition offsets, so every step stays
distributed and only one count per partition reaches the broadcast side.

Series operators (rolling statistics, sliding samples, splits) partition by the series
key: each window partition is one series, bounded by its number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | position in partition


def _sorted_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted, with each row's partition ``_part`` and position ``_pos`` in it.

    The result is materialised: counts per partition and the rows themselves must come from
    one and the same sort, and Spark may split a sort it runs twice at different keys.
    """
    return materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
                       .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                       .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)).drop("_mid"))


def ordinal_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Attach a global 1..n rank in ``order`` (which should be a total order).

    Plan: a range-partitioned sort (Spark samples the sort keys to balance partitions,
    and a tie-break column in ``order`` splits a hot value across partitions), then the
    row position inside each partition from ``monotonically_increasing_id``, plus the
    number of rows in all earlier partitions. The per-partition counts are one row per
    partition, so broadcasting them is bounded by the partition count, not the data.
    """
    tagged = _sorted_positions(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation as NumPy computes it (exact at both ends)."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    bounded_domain: bool = False) -> DataFrame:
    """One row with ``edges``: the linearly interpolated quantiles of ``col`` at ``probs``.

    Same rule as pandas and NumPy: position h = (n - 1) p between the order statistics at
    floor(h) and floor(h) + 1. With ``bounded_domain`` (few distinct values, such as
    whole days) Spark's exact ``percentile`` is used, whose buffer holds one entry per
    distinct value. Otherwise the order statistics come from ``ordinal_rank`` and only
    the at most 2 x len(probs) rows at the needed ranks are kept, so no single task
    holds all values.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    if bounded_domain:
        return values.agg(F.percentile("v", F.array(*[F.lit(float(p)) for p in probs])).alias("edges"))
    n = values.agg(F.count(F.lit(1)).alias("n"))
    ranked = ordinal_rank(values, ["v"], "r").crossJoin(F.broadcast(n))
    pos = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    lo = [F.floor(h) + 1 for h in pos]                       # 1-based rank of the lower neighbour
    hi = [F.least(F.floor(h) + 2, F.col("n")) for h in pos]  # upper neighbour, clamped at n
    wanted = None
    for a, b in zip(lo, hi):
        cond = (F.col("r") == a) | (F.col("r") == b)
        wanted = cond if wanted is None else wanted | cond
    near = ranked.where(wanted)
    parts = []
    for i, (h, a, b) in enumerate(zip(pos, lo, hi)):
        parts += [F.max(F.when(F.col("r") == a, F.col("v"))).alias(f"a{i}"),
                  F.max(F.when(F.col("r") == b, F.col("v"))).alias(f"b{i}"),
                  F.first(h - F.floor(h)).alias(f"t{i}")]
    picked = near.agg(*parts)
    return picked.select(F.array(*[_lerp(F.col(f"a{i}"), F.col(f"b{i}"), F.col(f"t{i}"))
                                   for i in range(len(probs))]).alias("edges"))


def bin_by_edges(value: Column, edges: Column, n_edges: int) -> Column:
    """Bin 1..n_edges-1 of ``value`` for ascending ``edges``: right-closed, minimum in bin 1.

    Bin = 1 + the number of inner edges strictly below the value, so equal values always
    share a bin (unlike ``ntile``, which splits ties).
    """
    inner = [F.when(value > edges[i], 1).otherwise(0) for i in range(1, n_edges - 1)]
    total = inner[0]
    for term in inner[1:]:
        total = total + term
    return (total + 1).cast("int")


def edges_strictly_increasing(edges: Column, n_edges: int) -> Column:
    cond = None
    for i in range(n_edges - 1):
        c = edges[i] < edges[i + 1]
        cond = c if cond is None else cond & c
    return cond


def quantile_edges(df: DataFrame, col: str, q: int = 5, bounded_domain: bool = False,
                   approx_accuracy: int | None = None) -> DataFrame:
    """One row with ``edges``: the q-quantile edges of ``col`` (min, inner edges, max)."""
    probs = [i / q for i in range(q + 1)]
    if approx_accuracy:
        return df.agg(F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]),
                                          approx_accuracy).alias("edges"))
    return exact_quantiles(df, col, probs, bounded_domain=bounded_domain)


def bin_score(value: Column, edges: Column, q: int = 5, reverse: bool = False,
              duplicates: str = "raise", name: str = "value") -> Column:
    """The q-quantile bin of ``value`` for one row of ``edges``; ``reverse`` gives q + 1 - bin.

    ``duplicates="raise"`` fails the job when two edges are equal, as quantile cutting
    does; ``"allow"`` keeps going and some bins stay empty.
    """
    score = bin_by_edges(value.cast("double"), edges, q + 1)
    if reverse:
        score = (F.lit(q + 1) - score).cast("int")
    if duplicates == "raise":
        missing = F.exists(edges, lambda e: e.isNull()) | edges.isNull()
        score = F.when(missing, F.raise_error(F.lit(f"quantile edges of {name} are missing")).cast("int")).when(edges_strictly_increasing(edges, q + 1), score).otherwise(
            F.raise_error(F.lit(f"quantile edges of {name} repeat; bins are not unique")).cast("int"))
    return score


def quantile_bins(df: DataFrame, col: str, out_col: str, q: int = 5, reverse: bool = False,
                  duplicates: str = "raise", bounded_domain: bool = False,
                  approx_accuracy: int | None = None) -> DataFrame:
    """Attach the q-quantile bin (1..q) of ``col``; see ``quantile_edges`` and ``bin_score``.

    With ``approx_accuracy``, the edges come from ``percentile_approx`` (rank error about
    1/accuracy of n) instead of the exact order statistics.
    """
    edges = quantile_edges(df, col, q, bounded_domain, approx_accuracy)
    score = bin_score(F.col(col), F.col("_edges"), q, reverse, duplicates, col)
    return (df.crossJoin(F.broadcast(edges.select(F.col("edges").alias("_edges"))))
            .withColumn(out_col, score).drop("_edges"))


def rank_score(df: DataFrame, order: Sequence[Column | str], out_col: str, q: int = 5) -> DataFrame:
    """Quantile score of the ordinal rank: rank r of n scores max(1, ceil(q (r - 1) / (n - 1))).

    Equal values get different ranks (ties follow ``order``), so scores always spread
    evenly. A lone row scores 1. Integer arithmetic keeps the ceiling exact.
    """
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordinal_rank(df, order, "_r").crossJoin(F.broadcast(n))
    num = F.lit(q) * (F.col("_r") - 1)
    den = F.col("_n") - 1
    score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ((num + den - 1) / F.when(den > 0, den)).cast("long")))
    return ranked.withColumn(out_col, score.cast("int")).drop("_r", "_n")


def series_positions(df: DataFrame, keys: Sequence[str], order: str, pos_col: str = "t") -> DataFrame:
    """Zero-based row position within each series, by ``order``; gaps do not add positions."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(pos_col, (F.row_number().over(w) - 1).cast("long"))


def rolling_stats(df: DataFrame, value: str, order: str, keys: Sequence[str] = (),
                  window: int = 30, min_periods: int = 10) -> DataFrame:
    """Trailing mean and sample deviation over the current row and up to window - 1 before it.

    Both are NULL while the window holds fewer than ``min_periods`` non-null values. Rows
    frames, not ranges: missing dates are not filled.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(window - 1), 0)
    enough = F.count(value).over(w) >= min_periods
    return (df.withColumn("rolling_mean", F.when(enough, F.avg(value).over(w)))
            .withColumn("rolling_std", F.when(enough, F.stddev_samp(value).over(w))))


def sliding_samples(df: DataFrame, keys: Sequence[str], order: str, value: str,
                    window: int = 30, horizon: int = 7, extra: Sequence[str] = ()) -> DataFrame:
    """Every run of ``window`` values with the ``horizon`` values after it, stride 1.

    One sample per position i with window - 1 <= i <= n - 1 - horizon, so a series of n
    rows gives n - window - horizon + 1 samples. ``origin`` is the ``order`` value at i.
    Columns in ``extra`` get the same ``_targets`` arrays (for instance the target dates).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    past = w.rowsBetween(-(window - 1), 0)
    ahead = w.rowsBetween(1, horizon)
    out = (df.withColumn("inputs", F.collect_list(value).over(past))
           .withColumn("targets", F.collect_list(value).over(ahead)))
    for c in extra:
        out = out.withColumn(f"{c}_targets", F.collect_list(c).over(ahead))
    return out.where((F.size("inputs") == window) & (F.size("targets") == horizon))


def time_split(df: DataFrame, keys: Sequence[str], order: str, train_fraction: float = 0.85,
               index_col: str = "sample_index") -> DataFrame:
    """Chronological split per series: the first floor(fraction x m) rows train, the rest test."""
    w = Window.partitionBy(*keys).orderBy(order)
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    idx = (F.row_number().over(w) - 1).cast("long")
    return (df.withColumn(index_col, idx)
            .withColumn("split", F.when(F.col(index_col) < F.floor(m * F.lit(train_fraction)), "train")
                        .otherwise("test")))


def series_endpoints(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The whole first and last row of each series (``first`` and ``last`` structs), NULLs kept.

    An aggregate of ``min_by``/``max_by`` over a struct of the row, reduced map-side; no
    sorted window over the series is needed.
    """
    row = F.struct(*[c for c in df.columns if c not in keys])
    return df.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("first"),
                                 F.max_by(row, F.col(order)).alias("last"))


def share_of_total(df: DataFrame, group: str | Sequence[str], value: str, digits: int | None = 1,
                   out_col: str = "share_pct") -> DataFrame:
    """Sum of ``value`` per group and its percentage of the grand total (the data of a pie).

    The grand total is a one-row aggregate, attached by broadcast. NULL when the total is 0.
    """
    groups = [group] if isinstance(group, str) else list(group)
    per = df.groupBy(*groups).agg(F.sum(value).alias(value))
    total = per.agg(F.sum(value).alias("_total"))
    share = F.try_divide(F.lit(100.0) * F.col(value), F.when(F.col("_total") != 0, F.col("_total")))
    if digits is not None:
        share = F.bround(share, digits)
    return per.crossJoin(F.broadcast(total)).withColumn(out_col, share).drop("_total")


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      approx_accuracy: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group: keys, ``n`` and ``quantiles``.

    No group is ever held in one task, however large, and repeated values are not
    shuffled one by one:

    1. identical (group, value) pairs collapse into counts map-side (partial aggregation);
    2. the distinct pairs are range-sorted by (group, value), so a hot group spans many
       tasks, and each pair gets the global interval of ranks it covers from a running
       count inside its sorted partition plus the counts of all earlier partitions (one
       row per partition, broadcast);
    3. per group, the two order statistics around each quantile are the values whose
       intervals cover the needed ranks.

    NULL values are ignored. With ``approx_accuracy`` the quantiles come instead from
    ``percentile_approx`` sketches (rank error about 1/accuracy of a group's size), whose
    size per group is bounded and which merge map-side: one pass, no sort.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if approx_accuracy:
        return values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_v", F.array(*[F.lit(float(p)) for p in probs]), approx_accuracy)
            .alias("quantiles"))
    pairs = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w"))
    tagged = _sorted_positions(pairs, [*keys, "_v"])
    totals = tagged.groupBy("_part").agg(F.sum("_w").alias("_pw"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_pw").over(before), F.lit(0)).alias("_off"))
    running = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    cum = (tagged.join(F.broadcast(offsets), "_part")
           .withColumn("_hi", F.col("_off") + F.sum("_w").over(running))    # last rank covered
           .withColumn("_lo", F.col("_hi") - F.col("_w") + 1))               # first rank covered
    groups = cum.groupBy(*keys).agg(F.min("_lo").alias("_start"), F.sum("_w").alias("n"))
    def covers(rank: Column) -> Column:
        return (F.col("_lo") <= rank) & (rank <= F.col("_hi"))

    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.col("_start") + F.floor(h)
        hi = F.least(lo + 1, F.col("_start") + F.col("n") - 1)
        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"a{i}"),
                 F.max(F.when(covers(hi), F.col("_v"))).alias(f"b{i}"),
                 F.first(h - F.floor(h)).alias(f"t{i}")]
    picked = cum.join(groups, keys).groupBy(*keys, "n").agg(*aggs)
    return picked.select(*keys, "n", F.array(*[_lerp(F.col(f"a{i}"), F.col(f"b{i}"), F.col(f"t{i}"))
                                               for i in range(len(probs))]).alias("quantiles"))
