"""Drop lines that many documents share: menus, disclaimers, signatures, licence headers.

Every line is reduced to a key, every key to a 128-bit hash, and for every hash the distinct
documents that hold it are counted. A line whose key is too frequent stays in the first
document only. Positions of surplus lines are joined back, so the other lines keep their
order and their exact text. Only SQL functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import join_by_size, lower_ascii, packed, stored, unpacked

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["hash", "check"]


def split_lines(text: Column) -> Column:
    """The lines of ``text``; one empty line for null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed(docs: DataFrame, least_chars: int) -> DataFrame:
    """doc_id, text_hash, place and key hashes of every line that is long enough."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
    keys = lines.select("doc_id", "text_hash", "place", F.btrim(lower_ascii(F.col("line")), F.lit(WHITE_SPACE)).alias("key"))
    return keys.where(F.length("key") >= least_chars).select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("check"), "key").alias("check"))


def shared_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """The keys found in ``least_docs`` documents or more: their documents, lines and first document."""
    return (lines.groupBy(*KEY, "doc_id").agg(F.count("*").alias("n"))
            .groupBy(*KEY).agg(F.count("*").alias("documents"), F.sum("n").alias("lines"), F.min("doc_id").alias("first_doc"))
            .where(F.col("documents") >= least_docs))


def _surplus(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``lines`` with a shared key, outside the first document that has it."""
    found = join_by_size(lines, shared.select(*KEY, "first_doc", "lines"), KEY, "lines")
    return found.where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))


def _without(lines: str, dropped: str) -> Column:
    """``lines`` less those at the ascending places ``dropped``: the stretches between them, joined."""
    def stretch(at: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(F.col(dropped), i - 1) + 1).otherwise(0)
        return F.slice(F.col(lines), start + 1, at - start)
    ends = F.concat(F.col(dropped), F.array(F.size(lines)))
    return F.flatten(F.transform(ends, stretch))


def drop_shared_lines(docs: DataFrame, least_chars: int = 10, least_docs: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and more) less lines that ``least_docs`` documents share, plus n_lines and n_dropped.

    Lines are compared without surrounding white space and the case of A-Z; those shorter
    than ``least_chars`` are never dropped. The document with the least doc_id keeps its
    lines. Null and empty texts have one empty line. Rows of one doc_id count as one
    document, null ids too, and a null id never comes first where others have the line.
    Result columns replace input columns of the same name.
    """
    lines = stored(_hashed(docs, least_chars), "line-hashes")
    shared = stored(shared_lines(lines, least_docs), "shared-lines")
    dropped = stored(_surplus(lines, shared).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
                     .agg(F.sort_array(F.collect_set("place")).alias("dropped")), "surplus-lines")
    rows = docs.select(packed(docs), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    joined = rows.join(dropped, same, "left").select("row", "dropped", split_lines(F.col("row.text")).alias("all_lines"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(_without("all_lines", "dropped"), "\n"))
    return unpacked(joined.select("row", text.alias("text"), F.size("all_lines").cast("long").alias("n_lines"),
                                  F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")),
                    docs.columns, ["text", "n_lines", "n_dropped"])
