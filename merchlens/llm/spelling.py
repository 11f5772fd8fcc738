"""Group rare spellings under the frequent word they are one letter away from.

A word's letters, in any order, are a binary vector with one entry per letter and occurrence.
One edit changes at most two entries: two if it replaces a letter, one if it adds or drops
one. So the alphabet is cut into parts, and a word gets one signature for each way to leave
out two parts (one part, for words whose lengths differ): its letters in all other parts.
Any two words one edit apart agree in some signature. An equi-join finds these, and
the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import lower_ascii, stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
# Frequent letters first, so that dealing them out gives parts of about equal weight.
ALPHABET = "etaonirshldcumfgpwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 6
_DOUBLINGS = 5  # counts grow along a chain of forms by the ratio, so 2**5 links are never reached


def word_counts(docs: DataFrame, least_chars: int, least_count: int) -> DataFrame:
    """word and n for the frequent enough and long enough words of all texts; A-Z count as lower case."""
    found = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTER_RUN), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).where(F.length("word") >= least_chars)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _signatures(left_out: int, parts: int, length: Column) -> Column:
    """Hashes of ``length`` and the ``sorted`` letters, for each way to leave out so many parts of the alphabet."""
    return F.array(*[F.xxhash64(F.lit(i), length, F.translate("sorted", "".join(c for p in out for c in ALPHABET[p::parts]), ""))
                     for i, out in enumerate(combinations(range(parts), left_out))])


def near_words(counts: DataFrame, parts: int = PARTS) -> DataFrame:
    """(word, n, near, near_n) for every two words of ``counts`` that are exactly one edit apart, both ways."""
    letters = F.array_join(F.sort_array(F.regexp_extract_all("word", F.lit("."), F.lit(0))), "")
    words = stored(counts.select("word", "n", letters.alias("sorted")), "spelling-words")

    def signed(left_out: int, length: Column, prefix: str) -> DataFrame:
        return words.select(F.explode(_signatures(left_out, parts, length)).alias("signature"), F.col("word").alias(prefix), F.col("n").alias(f"{prefix}_n"))

    one_edit = F.levenshtein("a", "b", 1) == 1
    size = F.length("word")
    replaced = signed(2, size, "a").join(signed(2, size, "b"), "signature").where((F.col("a") < F.col("b")) & one_edit)
    longer = signed(1, size, "a").join(signed(1, size + 1, "b"), "signature").where(one_edit)
    pairs = stored(replaced.unionByName(longer).select("a", "a_n", "b", "b_n").distinct(), "near-words")
    return pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))


def _rooted(forms: DataFrame) -> DataFrame:
    """(word, root) for the words of ``forms`` (word, form): the end of the chain of forms."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(_DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            break
        roots = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(docs: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = 10, parts: int = PARTS) -> DataFrame:
    """Every word of the texts with the more frequent spelling it seems to stand for.

    Columns: word, n (occurrences), n_near (words one edit apart), form, form_n and root. The
    form is the most frequent near word (ties: the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null. The root is the last of the forms' forms, or
    the word itself. Words are runs of Latin letters, with A-Z in lower case, of at least
    ``least_chars`` letters and ``least_count`` occurrences. Null texts have none; repeated
    rows count each time.
    """
    counts = stored(word_counts(docs, least_chars, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(counts, parts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                              F.when(frequent, -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = _rooted(near.where("form IS NOT NULL"))
    return counts.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
