"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.session import output_dir

# Words are runs of anything but the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one; Hadoop removes it when the application ends."""
    path = f"{output_dir(spark, 'scratch')}/{name}-{uuid.uuid4().hex}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read from there.

    Cuts lineage, so a lost executor costs no recomputation of earlier steps. Unlike a
    checkpoint it is compressed, later reads fetch only the columns they use, and the
    planner knows its size: it broadcasts a small table and shuffles a large one.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` in one struct, so that working columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def unpacked(df: DataFrame, columns: Iterable[str], results: Iterable[str], name: str = "row") -> DataFrame:
    """The packed ``columns`` followed by ``results``; a result replaces a column of its name."""
    results = list(results)
    taken = {r.lower() for r in results}
    kept = [F.col(f"{name}.`{c}`").alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *results)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def join_by_size(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` joined with ``groups`` on ``keys``; ``size`` tells how many rows a group meets.

    Groups with more than a thousandth of these rows, which are fewer than a thousand, are
    broadcast, so that none of them fills a task of its own. ``size`` is left out.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    hot = F.broadcast(groups.where(F.col(size) > least).drop(size))
    rare = groups.where(F.col(size) <= least).drop(size)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(rare, keys))
