"""Profiling and chart tables: what a workbench shows about any table.

Each chart operator returns the small table a chart would draw (a statistic per group,
quartiles per group, counts per bin) instead of shipping raw rows to a plotting
library, so the heavy lifting runs on the cluster and only the summary leaves it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from merchlens.functions.columns import percent, round_half_even
from merchlens.operators.windows import grouped_quantiles

STATISTICS = ("sum", "mean", "count", "median", "min", "max")


def profile_table(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """One row per column in table order: type, missing % (1 dp), distinct non-null values, rows.

    All columns are profiled in a single aggregation pass. Distinct counts are exact by
    default, which shuffles every distinct value of every column; with ``approx_rsd`` they
    come from HyperLogLog++ sketches merged map-side instead (that relative standard error).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        distinct = (F.approx_count_distinct(F.col(f.name), approx_rsd) if approx_rsd
                    else F.count_distinct(F.col(f.name)))
        aggs += [F.count(F.col(f.name)).alias(f"_nn{i}"), distinct.alias(f"_d{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(f.name).alias("column"),
                                 F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"_nn{i}").alias("nn"), F.col(f"_d{i}").alias("d"))
                        for i, f in enumerate(fields)])
    rows = one.select("_rows", F.explode(entries).alias("e"))
    return rows.select(
        F.col("e.column").alias("column"), F.col("e.type").alias("type"),
        round_half_even(percent(F.col("_rows") - F.col("e.nn"), F.col("_rows")), 1).alias("missing_pct"),
        F.col("e.d").alias("distinct_values"), F.col("_rows").alias("rows"), F.col("e.idx").alias("_idx")
    ).orderBy("_idx").drop("_idx")


def _statistic(y: str, stat: str):
    c = F.col(y)
    return {"sum": F.sum(c), "mean": F.avg(c), "count": F.count(c), "min": F.min(c),
            "max": F.max(c)}[stat]


def group_aggregate(df: DataFrame, x: str, y: str, stat: str = "sum", color: str | None = None,
                    approx_accuracy: int | None = None) -> DataFrame:
    """A statistic of ``y`` per ``x`` (and ``color``), NULL keys dropped: the data of a bar,
    line, area or pie chart. The median is exact (average of the two middle values)."""
    if stat not in STATISTICS:
        raise ValueError(f"statistic must be one of {', '.join(STATISTICS)}")
    keys = [x] + ([color] if color else [])
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    if stat == "median":
        # Exact median without holding a whole group in one task.
        med = grouped_quantiles(kept, keys, y, (0.5,), approx_accuracy).select(
            *keys, F.col("quantiles")[0].alias("value"))
        groups = kept.select(*keys).distinct()  # groups whose values are all NULL keep a NULL median
        return groups.join(med, keys, "left").orderBy(*keys)
    value = _statistic(y, stat)
    if stat == "count":
        value = value.cast("long")
    elif stat in ("sum", "mean"):
        value = value.cast("double")
    return kept.groupBy(*keys).agg(value.alias("value")).orderBy(*keys)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, each pair over the rows
    where both are present. NULL with fewer than 2 such rows or a constant column on them;
    the diagonal is 1.0 otherwise. One aggregation pass for all pairs."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            defined = ((F.count_if(both) >= 2) & (F.var_pop(xa) > 0) & (F.var_pop(xb) > 0))
            r = F.lit(1.0) if i == j else F.corr(xa, xb)
            aggs.append(F.when(defined, r).alias(f"r{i}_{j}"))
    one = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(i * len(cols) + j).alias("idx"), F.lit(a).alias("col_a"),
                                    F.lit(b).alias("col_b"), F.col(f"r{lo}_{hi}").alias("corr")))
    return (one.select(F.explode(F.array(*entries)).alias("e"))
            .select("e.idx", "e.col_a", "e.col_b", "e.corr").orderBy("idx").drop("idx"))


def box_stats(df: DataFrame, x: str, y: str, color: str | None = None,
              approx_accuracy: int | None = None) -> DataFrame:
    """Per group: n, interpolated quartiles, whiskers at the furthest values inside 1.5 IQR
    of the box, and the count of values beyond the whiskers.

    Quartiles come from ``grouped_quantiles`` (exact, and no group is held in one task;
    approximate sketches with ``approx_accuracy``).
    The per-group fences are joined back to the rows (broadcast when the group table is
    small, which adaptive execution decides at run time; a hot group's partition is split
    otherwise), then one more aggregation finds the whiskers.
    """
    keys = [x] + ([color] if color else [])
    kept = df.where(F.col(y).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    q = grouped_quantiles(kept, keys, y, (0.25, 0.5, 0.75), approx_accuracy).select(
        *keys, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(y).cast("double")
    whiskers = kept.join(q, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))
    return whiskers.select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                           "outliers").orderBy(*keys)


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum; all bins returned.

    Bin b covers [lo + (b - 1) w, lo + b w); the maximum falls in the last bin, and with
    lo = hi everything is in bin 1. Bounds are one broadcast row.
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))
               ).otherwise(F.lit(1)).cast("int")
    counts = v.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def histogram_by_colour(df: DataFrame, col: str, colour: str, bins: int = 20) -> DataFrame:
    """Counts per bin and ``colour`` value; all colours share the equal-width bins of the finite values."""
    x = df.select(F.col(col).cast("double").alias("x"), colour).where(
        F.col(colour).isNotNull() & F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") < float("inf")))
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, width = F.col("lo"), F.col("hi") - F.col("lo")
    place = F.when(width > 0, F.least(F.floor(float(bins) * (F.col("x") - lo) / width) + 1, F.lit(bins))).otherwise(1).cast("int")
    counts = x.crossJoin(F.broadcast(bounds)).groupBy(place.alias("bin"), colour, "lo", "hi").agg(F.count("*").alias("count"))
    return counts.select("bin", colour, (lo + (F.col("bin") - 1) * width / bins).alias("bin_start"),
                         (lo + F.col("bin") * width / bins).alias("bin_end"), "count")


def value_counts(df: DataFrame, col: str, colour: str | None = None) -> DataFrame:
    """Rows per distinct value of a column that isn't numeric, split by ``colour`` if given; nulls are left out."""
    by = [col, colour] if colour else [col]
    return df.dropna(subset=by).groupBy(*by).agg(F.count("*").alias("count"))


def table_preview(df: DataFrame, n: int = 500) -> DataFrame:
    """The first n rows by every column ascending (NULLs first): a repeatable preview.

    Planned as a top-k: each task keeps its n best rows, so nothing is fully sorted.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
def _profile_sql(table: str, columns: Sequence[tuple[str, str]]) -> str:
    parts = []
    for i, (name, typ) in enumerate(columns):
        parts.append(
            f"SELECT {i} AS idx, '{name}' AS \"column\", '{typ}' AS type, "
            f"round_even(100.0 * (COUNT(*) - COUNT({name})) / COUNT(*), 1) AS missing_pct, "
            f"COUNT(DISTINCT {name}) AS distinct_values, COUNT(*) AS rows FROM {table}")
    return ("SELECT \"column\", type, missing_pct, distinct_values, rows FROM ("
            + " UNION ALL ".join(parts) + ") ORDER BY idx")


PROFILE_INVOICES_SQL = _profile_sql("invoices", [
    ("invoice_no", "string"), ("customer_id", "bigint"), ("invoice_date", "string"),
    ("quantity", "bigint"), ("unit_price", "double"), ("country", "string")])

MEDIAN_PRICE_BY_COUNTRY_SQL = """
SELECT country, CAST(median(unit_price) AS DOUBLE) AS value FROM invoices
WHERE country IS NOT NULL GROUP BY country ORDER BY country
"""


def _corr_sql(table: str, cols: Sequence[str]) -> str:
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = "1.0" if a == b else f"corr({a}, {b})"
            parts.append(
                f"SELECT {i * len(cols) + j} AS idx, '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 "
                f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
                f"THEN {r} END AS corr FROM {table}")
    return "SELECT col_a, col_b, corr FROM (" + " UNION ALL ".join(parts) + ") ORDER BY idx"


PRODUCT_DAYS_CORRELATION_SQL = _corr_sql("product_days", ["product_id", "demand", "inventory", "price"])

PRICE_BOX_BY_COUNTRY_SQL = """
WITH q AS (SELECT country, COUNT(*) AS n, quantile_cont(unit_price, 0.25) AS q1,
                  quantile_cont(unit_price, 0.5) AS median, quantile_cont(unit_price, 0.75) AS q3
           FROM invoices WHERE country IS NOT NULL AND unit_price IS NOT NULL GROUP BY country)
SELECT q.country, q.n, q.q1, q.median, q.q3,
       MIN(i.unit_price) FILTER (WHERE i.unit_price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(i.unit_price) FILTER (WHERE i.unit_price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE i.unit_price < q1 - 1.5 * (q3 - q1) OR i.unit_price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM invoices i JOIN q ON i.country = q.country
GROUP BY q.country, q.n, q.q1, q.median, q.q3 ORDER BY q.country
"""

FREIGHT_HISTOGRAM_SQL = """
WITH v AS (SELECT freight AS v FROM order_lines WHERE freight IS NOT NULL),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 20.0 AS w FROM v),
c AS (SELECT CAST(CASE WHEN w > 0 THEN least(floor((v - lo) / w) + 1, 20) ELSE 1 END AS INTEGER) AS bin,
             COUNT(*) AS cnt FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       CAST(COALESCE(c.cnt, 0) AS BIGINT) AS count
FROM b, range(1, 21) g(bin) LEFT JOIN c ON c.bin = g.bin ORDER BY bin
"""

INVOICE_PREVIEW_SQL = """
SELECT * FROM invoices
ORDER BY invoice_no ASC NULLS FIRST, customer_id ASC NULLS FIRST, invoice_date ASC NULLS FIRST,
         quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 500
"""


def scatter_points(df: DataFrame, x: str, y: str, color: str | None = None, size: str | None = None,
                   key: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """Unaggregated points for scatter, bubble and detail charts.

    With ``limit`` (a chart's point cap) the kept points are a repeatable choice: rows are
    ordered by a hash of ``key`` (default: all selected columns) and the first ``limit``
    kept, as a top-k without a full sort.
    """
    cols = [c for c in [*(key or []), x, y, color, size] if c]
    pts = df.select(*dict.fromkeys(cols))
    if limit is None:
        return pts
    h = F.xxhash64(*[F.col(c) for c in (key or cols)])
    return pts.orderBy(h, *cols).limit(limit)

UNIT_PRICE_BY_COUNTRY_HISTOGRAM_SQL = """
WITH v AS (SELECT unit_price AS x, country FROM invoices WHERE country IS NOT NULL AND isfinite(unit_price)),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v)
SELECT CAST(CASE WHEN hi > lo THEN least(floor(20.0 * (x - lo) / (hi - lo)) + 1, 20) ELSE 1 END AS INTEGER) AS bin, country,
       lo + (bin - 1) * (hi - lo) / 20 AS bin_start, lo + bin * (hi - lo) / 20 AS bin_end, COUNT(*) AS count
FROM v, b GROUP BY ALL
"""

COUNTRY_BY_STATE_COUNTS_SQL = """
SELECT country, state, COUNT(*) AS count FROM shoppers WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY ALL
"""
