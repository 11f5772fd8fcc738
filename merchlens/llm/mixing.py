"""Mix sources to target weights: rake token weights to marginals, then sample documents.

Documents are added up to cells (source, language, topic). Iterative proportional fitting
scales the tokens to take from each cell until every marginal meets its target. A cell that
would have to give more than it has is taken whole, and the others make up for it. The
tokens to take over those there are is the probability with which the cell's documents
are drawn, so the expected tokens of the sample have the wanted shares.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import packed, stored, unpacked

ship_with_udfs(__name__)

CELL = ["source", "lang", "topic"]
# Target share of each value = its present share to this power, scaled to 1: 1 changes nothing, 0 evens out.
FLATTEN = {"source": 0.7, "lang": 0.7, "topic": 0.5}
TOPICS = 8
_ROUNDS_PER_PLAN = 4
TOLERANCE = 1e-3  # marginals this close to their targets will do for a sample


def topic_and_words(text: Column, topics: int, least_chars: int = 6) -> Column:
    """The number of words, and a topic: the bucket of the most frequent long word (ties: the first in order).

    A text without long words goes by all its words; one without words has no topic.
    """
    @F.pandas_udf("n_words long, topic int")
    def of(texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for text in texts:
            words = (text or "").lower().split()
            frequent = Counter([w for w in words if len(w) >= least_chars] or words)
            most = max(frequent.values(), default=0)
            top = min((w for w, n in frequent.items() if n == most), default=None)
            counts.append(len(words))
            found.append(None if top is None else zlib.crc32(top.encode("utf-8", "replace")) % topics)
        return pd.DataFrame({"n_words": counts, "topic": pd.array(found, dtype="Int32")})
    return of(text)


def _wanted(cells: DataFrame, name: str, power: float, given: dict, size: float, bounded: bool) -> DataFrame:
    """value and target (in tokens) of every value of the marginal ``name``; they add up to ``size``.

    Values in ``given`` get that share. The others divide the rest by their tempered shares.
    With ``bounded``, values get no more than they have, and the others more.
    """
    values = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").alias("tokens"))
    share = F.lit(None).cast("double")
    for value, part in given.items():
        share = F.when(F.col("value").eqNullSafe(F.lit(value)), F.lit(float(part))).otherwise(share)
    values = stored(values.select("value", "tokens", share.alias("share"), F.pow(F.col("tokens").cast("double"), F.lit(power)).alias("tempered")), "mixing-values")
    named, free = values.agg(F.sum("share"), F.sum(F.when(F.col("share").isNull(), F.col("tempered")))).first()
    named, free = named or 0.0, free or 0.0
    left = max(0.0, 1 - named) if free else 0.0
    shares = values.withColumn("share", F.coalesce("share", F.col("tempered") * (left / (free or 1.0))) / ((named + left) or 1.0))
    if not bounded:
        return shares.select("value", (F.col("share") * size).alias("target"))
    total = shares.agg(F.sum("tokens")).first()[0]
    factor = calibration(shares.where("share > 0").select("tokens", (F.col("share") * total / F.col("tokens")).alias("ratio")), size / total)
    return shares.select("value", F.least("tokens", F.col("share") * total * factor).alias("target"))


def _raked(name: str) -> Column:
    """``weight`` after one step for the marginal ``name``: full cells stay full if the others can make up the target."""
    def total(of: Column) -> Column:
        return F.coalesce(F.sum(of).over(Window.partitionBy(name)), F.lit(0.0))
    full = F.col("weight") >= F.col("most")
    held, free = total(F.when(full, F.col("weight"))), total(F.when(~full, F.col("weight")))
    target = F.col(f"target_{name}")
    shrunk = F.when(held + free > 0, F.col("weight") * target / (held + free)).otherwise(0.0)
    grown = F.when(full | (free == 0), F.col("weight")).otherwise(F.least("most", F.col("weight") * (target - held) / free))
    return F.when(held >= target, shrunk).otherwise(grown)


def rake(cells: DataFrame, flatten: dict[str, float], tolerance: float = 1e-6, max_rounds: int = 100,
         targets: dict[str, dict] | None = None, keep_share: float | None = None) -> DataFrame:
    """``cells`` (the columns of ``flatten``, tokens > 0) with ``weight`` and, for each marginal, its target.

    The targets are the shares in ``targets`` (marginal -> value -> share), and tempered
    present shares for the rest. The weights add up to the cells' tokens or, with
    ``keep_share``, to that part of them, and then none exceeds its cell's tokens. Rounds end
    once no marginal is off by more than ``tolerance`` of its target or they bring no more;
    ``mixing_shares`` tells what was met.
    """
    names = list(flatten)
    total = cells.agg(F.sum("tokens")).first()[0]
    bounded = keep_share is not None
    fitted = cells.withColumn("weight", F.col("tokens") * (keep_share if bounded else 1.0)).withColumn(
        "most", F.col("tokens").cast("double") if bounded else F.lit(float("inf")))
    if not total:
        return fitted.select(*cells.columns, "weight", *[F.lit(0.0).alias(f"target_{n}") for n in names])
    for name in names:
        wanted = _wanted(cells, name, flatten[name], (targets or {}).get(name, {}), total * (keep_share if bounded else 1.0), bounded)
        wanted = wanted.select(F.col("value").alias("_value"), F.col("target").alias(f"target_{name}"))
        fitted = fitted.join(wanted, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    before = float("inf")
    for _ in range(0, max_rounds, _ROUNDS_PER_PLAN):
        for _ in range(_ROUNDS_PER_PLAN):
            for name in names:
                fitted = fitted.withColumn("weight", _raked(name))
        fitted = stored(fitted, "raked-cells")
        off = [fitted.groupBy(name).agg(F.sum("weight").alias("weight"), F.first(f"target_{name}").alias("target")).select("weight", "target") for name in names]
        worst = off[0]
        for other in off[1:]:
            worst = worst.union(other)
        now = worst.where("target > 0").agg(F.max(F.abs(F.col("weight") / F.col("target") - 1))).first()[0] or 0.0
        if now <= tolerance or now > 0.99 * before:
            break
        before = now
    return fitted.drop("most")


def calibration(ratios: DataFrame, keep_share: float, steps: int = 50, passes: int = 4) -> float:
    """The factor s for which sum(tokens * min(1, s * ratio)) is ``keep_share`` of all tokens.

    Each pass sums the cells for ``steps`` factors at once and narrows the range to one step.
    """
    total, least = ratios.agg(F.sum("tokens"), F.min("ratio")).first()
    if not total:
        return 1.0
    low, high = 0.0, 1.0 / least
    for _ in range(passes):
        factors = [low + (high - low) * i / steps for i in range(1, steps)]
        tried = ratios.select("tokens", "ratio", F.explode(F.lit(factors)).alias("factor"))
        kept = tried.groupBy("factor").agg(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("ratio") * F.col("factor"))).alias("kept"))
        below = kept.where(F.col("kept") <= keep_share * total).count()
        low, high = [low, *factors][below], [*factors, high][below]
    return high


def _measured(docs: DataFrame, keep: Column, topic: Column | None, topics: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(``keep`` as ``row`` with its cell, n_words and draw for every document, the tokens of every cell)."""
    rows = docs.select(keep.alias("row"), F.col("source").alias("source"), F.col("lang").alias("lang"), *([] if topic is None else [topic.alias("named")]),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), topic_and_words(F.col("text"), topics).alias("measures"))
    own = F.col("measures.topic") if topic is None else F.col("named")
    rows = stored(rows.select("row", "source", "lang", "draw", "measures.n_words", own.alias("topic")), "mixing-documents")
    return rows, stored(rows.where("n_words > 0").groupBy(*CELL).agg(F.sum("n_words").alias("tokens")), "mixing-cells")


def _drawn(docs: DataFrame, keep: Column, keep_share: float, targets: dict[str, dict] | None, flatten: dict[str, float], topic: Column | None,
           topics: int, seed: int) -> DataFrame:
    """``keep`` as ``row`` with topic, n_words, probability and sampled, for every document."""
    rows, cells = _measured(docs, keep, topic, topics, seed)
    fitted = rake(cells, flatten, TOLERANCE, targets=targets, keep_share=keep_share)
    chances = fitted.select(*[F.col(c).alias(f"cell_{c}") for c in CELL], (F.col("weight") / F.col("tokens")).alias("chance"))
    same = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in CELL]
    joined = rows.join(chances, same[0] & same[1] & same[2], "left")
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    chance = F.when(F.col("n_words") > 0, F.col("chance")).otherwise(1.0)
    return joined.withColumn("probability", chance).withColumn("sampled", uniform < F.col("probability"))


def mixing_probabilities(docs: DataFrame, keep_share: float = 0.5, targets: dict[str, dict] | None = None, flatten: dict[str, float] = FLATTEN,
                         topic: Column | None = None, topics: int = TOPICS, seed: int = 7) -> DataFrame:
    """The columns of ``docs`` but its text, plus topic, n_words, probability and sampled.

    ``docs`` has doc_id, text, source and lang. ``targets`` gives shares of the sample's
    words, such as ``{"lang": {"en": 0.5, "de": 0.2}}``; what it leaves open follows
    ``flatten``. The sample has ``keep_share`` of all words, in expectation. ``topic`` names
    the topic of a row; by default it is a bucket of the text's most frequent long word.

    One row for each input row. Null sources and languages are values of their own. Texts
    without words weigh nothing and are always drawn. The draw depends on id, text and
    ``seed`` alone, so repeated rows share it.
    """
    columns = [c for c in docs.columns if c.lower() != "text"]
    drawn = _drawn(docs, packed(docs.select(*[F.col(f"`{c}`") for c in columns])), keep_share, targets, flatten, topic, topics, seed)
    return unpacked(drawn, columns, ["topic", "n_words", "probability", "sampled"])


def sample_to_weights(docs: DataFrame, keep_share: float = 0.5, targets: dict[str, dict] | None = None, flatten: dict[str, float] = FLATTEN,
                      topic: Column | None = None, topics: int = TOPICS, seed: int = 7) -> DataFrame:
    """The sampled rows of ``docs`` with their own columns; the options are those of ``mixing_probabilities``."""
    return _drawn(docs, packed(docs), keep_share, targets, flatten, topic, topics, seed).where("sampled").select("row.*")


def mixing_shares(docs: DataFrame, keep_share: float = 0.5, targets: dict[str, dict] | None = None, flatten: dict[str, float] = FLATTEN,
                  topic: Column | None = None, topics: int = TOPICS) -> DataFrame:
    """What a sample with these options will hold: marginal, value, present_share, wanted_share and expected_share of the words.

    wanted_share is what the data allows: a value with too few words is wanted whole.
    """
    _, cells = _measured(docs, F.lit(0), topic, topics, 0)
    fitted = stored(rake(cells, flatten, TOLERANCE, targets=targets, keep_share=keep_share), "mixing-shares")
    words, taken = fitted.agg(F.sum("tokens"), F.sum("weight")).first()
    reports = [fitted.groupBy(F.col(name).cast("string").alias("value")).agg(
        (F.sum("tokens") / (words or 1)).alias("present_share"), (F.first(f"target_{name}") / ((words or 1) * keep_share)).alias("wanted_share"),
        (F.sum("weight") / (taken or 1)).alias("expected_share")).select(F.lit(name).alias("marginal"), "*") for name in flatten]
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report
