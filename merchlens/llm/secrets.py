"""Secrets in texts, told apart from published examples by who else holds them.

Fixed patterns find candidates. The base kinds always count. The further kinds are formats
that documentation and tests are full of, so a candidate of theirs counts only if its value
looks live: over the whole corpus few owners hold it. A value that many owners hold is a
widely copied example. Only SQL functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.llm.common import join_by_size, packed, stored, unpacked

# Kind -> (pattern, group of the secret value, its least length). The value ends the match.
BASE_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
FURTHER_KINDS = {
    "provider": (r"gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}"
                 r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 20),
    "login": (r"://[^\s/:@]+:([^\s/:@]+)(?=@)", 1, 8),
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 64),
}
KINDS = [*BASE_KINDS, *FURTHER_KINDS]
MATCHES = "array<struct<place:int,number:int,gap:int,size:int,value:string>>"
FIELDS = "array<struct<start:int,place:int,kind:string,end:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches of ``pattern`` in order: the characters since the one before, its own, and the secret value."""
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    measured = F.transform(F.filter(parts, lambda part: part["all"].isNotNull()), lambda part, i: F.struct(
        F.lit(KINDS.index(kind)).alias("place"), i.alias("number"), F.length(part["gap"]).alias("gap"),
        F.length(part["all"]).alias("size"), part["value"].alias("value")))
    return F.when(text.rlike(pattern), measured).otherwise(F.array().cast(MATCHES))


def _candidates(rows: DataFrame) -> DataFrame:
    """One row for each match with a long enough value: ``c`` (as in FIELDS) and value_hash; positions count code points."""
    single = rows.where(F.size("found") > 0).select("at", "owner", "repository", F.inline("found"))
    before = Window.partitionBy("at", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    single = single.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before).cast("int"))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    least = F.array(*[F.lit(spec[2]) for spec in (BASE_KINDS | FURTHER_KINDS).values()])
    return single.where(F.length("value") >= F.get(least, F.col("place"))).select(
        "at", "owner", "repository", F.sha2("value", 256).alias("value_hash"),
        F.struct((F.col("end") - F.col("size")).alias("start"), "place", F.get(kinds, F.col("place")).alias("kind"), "end", "value").alias("c"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind))


def _holders(candidates: DataFrame) -> DataFrame:
    """value_hash with its numbers of occurrences, distinct owners and repositories; one step per level, so no key is hot."""
    return (candidates.groupBy("value_hash", "owner", "repository").agg(F.count("*").alias("n"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("n").alias("n")))


def _scanned(docs: DataFrame, keep: Column, owner: Column | None, repository: Column | None, live_owners: int,
             live_repositories: int) -> tuple[DataFrame, DataFrame]:
    """(``keep`` as ``row`` and ``at`` for every document, its candidates as ``at``, ``c`` and whether they are ``live``)."""
    owner = F.col("source") if owner is None else owner
    repository = F.struct("source", "lang") if repository is None else repository
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*[_matches(text, k, *spec[:2]) for k, spec in (BASE_KINDS | FURTHER_KINDS).items()])
    rows = stored(docs.select(keep.alias("row"), F.monotonically_increasing_id().alias("at"), owner.alias("owner"),
                              repository.alias("repository"), found.alias("found")), "secret-candidates")
    single = stored(_candidates(rows), "secret-values")
    live = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = join_by_size(single, stored(_holders(single), "secret-holders"), ["value_hash"], "n").select("at", "c", live.alias("live"))
    return rows.select("row", "at"), judged


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                 live_owners: int = 2, live_repositories: int = 3) -> DataFrame:
    """The columns of ``docs`` but its text, plus the secrets found in the text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base findings and ``base_sha256`` is
    the digest of their list; ``spans`` lists all findings as kind:start:end, by start, and
    ``n_live`` and ``n_example`` count candidates by who holds their values: at most
    ``live_owners`` owners in at most ``live_repositories`` repositories, or more.

    By default the owner is the source and the repository the source's part in one
    language. Null owners count as one. A null text is empty. Every input row gives a row;
    result columns replace input columns of the same name.
    """
    columns = [c for c in docs.columns if c.lower() != "text"]
    rows, judged = _scanned(docs, packed(docs.select(*[F.col(f"`{c}`") for c in columns])), owner, repository, live_owners, live_repositories)
    is_base = F.col("c.place") < len(BASE_KINDS)
    lists = stored(judged.groupBy("at").agg(
        F.sort_array(F.collect_list(F.when(is_base, F.col("c")))).alias("base"),
        F.sort_array(F.collect_list(F.when(is_base | F.col("live"), F.col("c")))).alias("spans"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example")), "secret-verdicts")
    none = F.array().cast(FIELDS)
    found = rows.join(lists, "at", "left").select(
        "row", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"))
    counts = {f"n_{kind}": _number_of(kind).cast("long") for kind in BASE_KINDS}
    found = found.select("row", *[c.alias(n) for n, c in counts.items()], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(F.col("spans")).alias("spans"), "n_live", "n_example")
    return unpacked(found, columns, [*counts, "base_sha256", "spans", "n_live", "n_example"])


def redact_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                   live_owners: int = 2, live_repositories: int = 3, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with the value of every finding replaced by ``mask``; other texts stay as they are.

    Owners and repositories are those of ``find_secrets``. Overlapping values get one mask.
    """
    rows, judged = _scanned(docs, packed(docs), owner, repository, live_owners, live_repositories)
    values = judged.where((F.col("c.place") < len(BASE_KINDS)) | F.col("live")).select(
        "at", (F.col("c.end") - F.length("c.value")).alias("start"), F.col("c.end").alias("end"))
    before = Window.partitionBy("at").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0)))
    clear = F.when(F.col("start") >= F.col("clear"), F.struct(F.col("clear").alias("start"), F.col("start").alias("end")))
    gaps = stored(values.groupBy("at").agg(F.sort_array(F.collect_list(clear)).alias("gaps"), F.max("end").alias("last")), "clear-text")
    # Cutting single characters from an array takes no longer at the end of a long text.
    cut = rows.join(gaps, "at", "left").select("row", "gaps", "last", F.when(F.col("gaps").isNotNull(), F.split("row.text", "")).alias("letters"))
    whole = F.concat("gaps", F.array(F.struct(F.col("last").alias("start"), F.size("letters").alias("end"))))
    clean = F.array_join(F.transform(whole, lambda g: F.array_join(F.slice("letters", g["start"] + 1, g["end"] - g["start"]), "")), mask)
    cut = cut.withColumn("clean", F.when(F.col("gaps").isNotNull(), clean).otherwise(F.col("row.text")))
    return cut.select(*[F.col("clean").alias(c) if c.lower() == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
