"""Quality rules whose cutoffs come with a guarantee on good documents.

Every document gets measures of its whole text. A rule rejects documents whose measure
exceeds a cutoff. For each stratum (the language, say) the cutoffs are chosen on labelled
documents. The rules are tightened along a fixed sequence, and the last step is taken for
which an exact binomial test shows that at most ``max_loss`` of the good documents are
rejected by all rules together. Each step rejects what the one before does and more, so the
steps need no correction for their number. Where good documents stop one rule early, the
rules behind it would never be tried; further sequences that start with another rule share a
small part of the error, and the one that catches most labelled junk counts. Steps that catch no
more of it are not taken, as they could only cost good documents. With probability
``1 - error`` every stratum keeps the promise. A stratum with too few good labels to prove
anything (under 154 at the default loss and error, 223 with four strata) gets no cutoff and
loses nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import packed, stored, unpacked, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Measure and candidate cutoffs of each rule, loosest first. They are tried in this order, which is fixed before
# any label is seen: first the measures that vary least among good documents.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbol_share": ("n_symbols / word_chars", (0.5, 0.3, 0.2, 0.1, 0.05, 0.02)),
    "mean_word_chars": ("word_chars / n_words", (20.0, 15.0, 12.0, 10.0, 8.0, 7.0)),
    "dup_line_share": ("n_dup_lines / n_lines", (0.9, 0.75, 0.6, 0.5, 0.4, 0.3)),
    "repeat_share": ("n_repeat_words / n_words", (0.25, 0.2, 0.15, 0.1, 0.05)),
}
# The part of the error that the sequence in the order of RULES gets; those starting with another rule share the rest.
FIRST_SHARE = 0.9


def measured(df: DataFrame, text_col: str = "row.text") -> DataFrame:
    """Add the measures of ``text_col``; null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a window of eight words found at least
    twice in the text. Window hashes are built by doubling (1, 2, 4, 8 words). Only texts
    with a repeated hash sort theirs to find the places.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = [c for c in df.columns]

    def paired(name: str, step: int) -> Column:
        return F.transform(name, lambda h, i: F.xxhash64(h, F.get(F.col(name), i + step)))

    df = df.select(*base, words(F.col(text_col)).alias("_words"), lines.alias("_lines"),
                   (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    df = df.select(
        *base, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h1"))
    df = df.select(*base, *counts, paired("_h1", 1).alias("_h2"))
    df = df.select(*base, *counts, paired("_h2", 2).alias("_h4"))
    df = df.select(*base, *counts, paired("_h4", 4).alias("_h8"))
    df = df.select(*base, *counts, F.slice("_h8", F.lit(1), F.greatest(F.size("_h8") - (WINDOW - 1), F.lit(0)))
                   .alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    df = df.select(*base, *counts, F.when(repeats, F.sort_array(placed)).alias("_sorted"))
    again = F.filter("_sorted", lambda w, i: w["h"].eqNullSafe(F.get(F.col("_sorted"), i - 1)["h"])
                     | w["h"].eqNullSafe(F.get(F.col("_sorted"), i + 1)["h"]))
    df = df.select(*base, *counts, F.sort_array(F.transform(again, lambda w: w["at"])).alias("_at"))
    covered = F.transform("_at", lambda at, i: F.least(F.coalesce(F.get(F.col("_at"), i + 1) - at, F.lit(WINDOW)),
                                                       F.lit(WINDOW)))
    return df.select(*base, *counts, F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c), F.lit(0)).cast("long").alias("n_repeat_words"))


def most_rejected(n: Column, share: float, error: Column) -> Column:
    """The largest k for which k or fewer of ``n`` good documents rejected proves a rate below ``share``.

    Exact: P(Binomial(n, share) <= k) <= error, which is the Clopper-Pearson upper bound
    being at most ``share``. Null where not even k = 0 proves it.
    """
    odds = math.log(share) - math.log1p(-share)
    start = F.struct((n * math.log1p(-share)).alias("log_p"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def step(state, i):
        log_p = F.when(i == 0, state.log_p).otherwise(state.log_p + F.log((n - i + 1) / F.greatest(i, F.lit(1))) + odds)
        below = state.below + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), F.when(below <= error, i).otherwise(state.k).alias("k"))

    found = F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * share)), start, step, lambda s: s.k)
    return F.when(found >= 0, found)


def proven_cutoffs(scored: DataFrame, labels: DataFrame, max_loss: float, error: float) -> DataFrame:
    """One row per stratum with the chosen cutoff of every rule (null: none is proven)."""
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg((F.min("quality") == 1).alias("good")))
    holdout = scored.where("NOT base_failed").select("doc_id", "stratum", *RULES).join(known, "doc_id")
    rules = list(RULES)
    sequences = [[(rule, cutoff) for rule in rules[k:] + rules[:k] for cutoff in RULES[rule][1]] for k in range(len(rules))]
    # The step of each sequence that first rejects a document; all later ones do too.
    first = [F.coalesce(*[F.when(F.col(rule) > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(steps)], F.lit(len(steps)))
             .alias(f"first_{k}") for k, steps in enumerate(sequences)]
    counts = holdout.select("stratum", "good", *first).groupBy("stratum").agg(F.count_if("good").alias("n"), *[
        F.count_if((F.col("good") == good) & (F.col(f"first_{k}") <= i)).alias(f"{name}_{k}_{i}")
        for name, good in (("rejected", True), ("caught", False)) for k, steps in enumerate(sequences) for i in range(len(steps))])
    # Strata that could prove nothing even alone are not tested and take no share of the error.
    tested = F.col("n") * math.log1p(-max_loss) <= math.log(FIRST_SHARE * error)
    strata = counts.agg(F.greatest(F.count_if(tested), F.lit(1)).alias("strata"))
    shares = {"allowed_first": FIRST_SHARE, "allowed_other": (1 - FIRST_SHARE) / (len(rules) - 1)}
    allowed = counts.crossJoin(F.broadcast(strata)).select("*", *[
        most_rejected(F.col("n"), max_loss, share * error / F.col("strata")).alias(name) for name, share in shares.items()])

    def reached(k: int) -> Column:
        """How much junk sequence ``k`` catches with what it proves, and the cutoffs up to there."""
        proven = [F.coalesce(F.col(f"rejected_{k}_{i}") <= F.col("allowed_other" if k else "allowed_first"), F.lit(False))
                  for i in range(len(sequences[k]))]
        caught = [F.col(f"caught_{k}_{i}") for i in range(len(sequences[k]))]
        most = F.greatest(F.lit(0), F.lit(0), *[F.when(p, c) for p, c in zip(proven, caught)])
        taken = [p & (before < most) for p, before in zip(proven, [F.lit(0), *caught])]
        return F.struct(most.alias("caught"), F.lit(-k).alias("order"), *[
            F.least(F.lit(None).cast("double"), *[F.when(t, F.lit(cutoff)) for t, (r, cutoff) in zip(taken, sequences[k]) if r == rule])
            .alias(f"max_{rule}") for rule in rules])

    return allowed.select("stratum", F.array_max(F.array(*[reached(k) for k in range(len(rules))])).alias("best")).select(
        "stratum", *[f"best.max_{rule}" for rule in rules])


def _judged(docs: DataFrame, labels: DataFrame, stratum_col: str, max_loss: float, error: float) -> DataFrame:
    """The packed rows of ``docs`` with measures and verdicts."""
    scored = measured(docs.select(packed(docs), F.col(f"`{stratum_col}`").cast("string").alias("stratum"), "doc_id"))
    scored = scored.select(
        "*", ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))
    scored = scored.select("*", *[
        F.when(F.col("n_words") > 0, F.expr(measure)).otherwise(0.0).alias(rule) for rule, (measure, _) in RULES.items()])
    scored = stored(scored.withColumn("stratum", F.coalesce("stratum", F.lit(""))), "quality-measures")
    cutoffs = stored(proven_cutoffs(scored, labels, max_loss, error), "quality-cutoffs")
    within = F.lit(True)
    for rule in RULES:
        within = within & F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return scored.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & within)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang",
                        max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The columns of ``docs`` but its text, plus measures, ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text and ``stratum_col``. One row for each input row. A null text
    is an empty one and fails the base rules (fewer than 20 words); null strata form one
    of their own. Labels that are null or name no document are ignored, and of
    contradicting ones the worse counts. Repeated documents are judged alike. Result
    columns replace input columns of the same name.
    """
    judged = _judged(docs, labels, stratum_col, max_loss, error)
    return unpacked(judged, [c for c in docs.columns if c.lower() != "text"], [*MEASURES, "base_failed", "kept"])


def keep_good(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang",
              max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return _judged(docs, labels, stratum_col, max_loss, error).where("kept").select("row.*")
