"""URL lists that change over time, applied to captures as of their fetch time.

The dated entries of each pattern become validity intervals. A capture meets the patterns
that were listed when it was fetched, whatever the list said before or says now. Only SQL
functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.llm.common import packed, stored, unpacked

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def url_patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: its domains (two labels or more) and its host with each leading path."""
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.array_remove(F.split(F.regexp_extract(url, _PATH, 1), "/"), "")
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws(
        "/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, since, until) from entries (pattern, listed boolean, at); an open interval has no ``until``.

    Of entries for one pattern and time, one that lists wins. Entries with a null are ignored.
    """
    entries = entries.where("pattern IS NOT NULL AND listed IS NOT NULL AND at IS NOT NULL")
    dated = entries.groupBy(F.lower("pattern").alias("pattern"), "at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("pattern").orderBy("at")
    changes = dated.withColumn("before", F.lag("listed").over(history)).where(F.coalesce(F.col("before") != F.col("listed"), "listed"))
    return (changes.withColumn("until", F.lead("at").over(history)).where("listed")
            .select("pattern", F.col("at").alias("since"), "until"))


def apply_url_lists(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` plus ``blocked``, and the longest ``pattern`` then listed with the time it is listed ``since``.

    One row for each input row. A capture with a null or unreadable URL or no fetch time is
    not blocked. Result columns replace input columns of the same name.
    """
    rows = stored(captures.select(packed(captures), F.monotonically_increasing_id().alias("id"), F.col(f"`{url_col}`").alias("url"),
                                  F.col(f"`{time_col}`").alias("fetched")), "captures")
    intervals = stored(validity_intervals(entries), "list-intervals")
    asked = rows.select("id", "fetched", F.explode(url_patterns(F.lower("url"))).alias("pattern"))
    active = (F.col("since") <= F.col("fetched")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    met = asked.join(intervals, "pattern").where(active).groupBy("id").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "pattern", "since")).alias("hit"))
    judged = rows.join(met, "id", "left").select("row", F.col("hit").isNotNull().alias("blocked"), "hit.pattern", "hit.since")
    return unpacked(judged, captures.columns, ["blocked", "pattern", "since"])
