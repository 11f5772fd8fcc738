"""RFM customer segmentation: recency, frequency and monetary value from invoice lines.

Plan shape: one aggregation of the invoice lines per customer (partial aggregation
before the shuffle, so the wholesale customer holding a tenth of all lines sends one
partial row per task), a one-row snapshot attached by broadcast, then scores over the
customer table. Quintile edges are exact and computed without gathering all customers
in one task (see ``windows.exact_quantiles``); only the edges are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import MONEY_DECIMAL, exact_money_sum, percent, round_half_even
from merchlens.functions.dates import parse_datetime_strict, parse_datetime_text
from merchlens.operators.windows import bin_score, grouped_quantiles, ordinal_rank, quantile_edges, rank_score
from merchlens.session import materialize

SEGMENTS = ("Champions", "Loyal", "Hibernating", "At Risk", "New", "Potential")


def parse_invoice_dates(invoices: DataFrame, strict: bool = False) -> DataFrame:
    """All invoice columns plus ``invoice_ts`` (TIMESTAMP_NTZ) read from ``invoice_date``.

    Lenient mode turns unreadable text into NULL; strict mode fails the job on it.
    """
    parse = parse_datetime_strict if strict else parse_datetime_text
    return invoices.select("invoice_no", "customer_id", "invoice_date",
                           parse("invoice_date").alias("invoice_ts"),
                           "quantity", "unit_price", "country")


def unparseable_dates(parsed: DataFrame) -> DataFrame:
    """One row: how many invoice lines have date text that could not be read."""
    return parsed.agg(F.count_if(F.col("invoice_ts").isNull() & F.col("invoice_date").isNotNull()).alias("unparseable_dates"))


def rfm_features(parsed: DataFrame) -> DataFrame:
    """Per customer: last purchase, recency in whole days to the snapshot, frequency, monetary.

    snapshot = latest parsed timestamp over all lines (guests included) + 1 day.
    frequency counts distinct invoice numbers (returns are their own invoices); monetary
    sums quantity x unit price over every line, returns negative, repeats counted.
    """
    snapshot = parsed.agg((F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    per_customer = (parsed.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("invoice_ts").alias("last_purchase"),
                         F.count_distinct("invoice_no").alias("frequency"),
                         exact_money_sum(F.col("quantity"), F.col("unit_price")).alias("monetary")))
    return (per_customer.crossJoin(F.broadcast(snapshot))
            .select("customer_id", "last_purchase",
                    F.expr("timestampdiff(DAY, last_purchase, snapshot)").cast("long").alias("recency"),
                    "frequency", "monetary"))


def revenue_curve(features: DataFrame) -> DataFrame:
    """Customers, revenue and its share for the best 1 %, 2 % and so on up to 100 % of customers by spend.

    Numbers of customers are rounded up. Each customer falls into the first percent that
    takes it in; these hundred groups are then added up.
    """
    ranked = ordinal_rank(features.select("customer_id", "monetary"), [F.desc_nulls_last("monetary"), "customer_id"], "place")
    whole = ranked.agg(F.count("*").alias("n"), F.sum(F.col("monetary").cast("decimal(38,8)")).alias("total")).where("n > 0")
    first = F.expr("CAST((100 * (place - 1)) DIV n + 1 AS INT)").alias("top_pct")
    groups = (ranked.crossJoin(F.broadcast(whole)).groupBy(first)
              .agg(F.sum(F.col("monetary").cast("decimal(38,8)")).alias("spend"), F.min("monetary").alias("least")))
    percents = features.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("top_pct"))
    so_far = Window.orderBy("top_pct")  # over a hundred rows
    revenue = F.sum("spend").over(so_far).cast("double")
    return percents.crossJoin(whole).join(groups, "top_pct", "left").select(
        "top_pct", F.expr("(top_pct * n + 99) DIV 100").alias("customers"), revenue.alias("revenue"),
        percent(revenue, F.col("total")).alias("revenue_share"), F.min("least").over(so_far).alias("min_monetary"))


def rfm_scores(features: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Quintile scores for customers with a recency, and the recency-frequency cell.

    R = 6 - quintile bin of recency (recent is 5); M = quintile bin of monetary; F =
    score of the ordinal rank of frequency with ties broken by customer id, so equal
    frequencies can score differently. Repeated exact edges fail the job. With
    ``approx_accuracy`` the R and M edges are approximate and repeated edges are allowed.

    The per-customer table is materialised once (a checkpoint in the shared folder);
    both edge computations and the frequency rank read that copy, and the edges reach
    the scoring step as one broadcast row.
    """
    base = materialize(features.where(F.col("recency").isNotNull()))
    dup = "allow" if approx_accuracy else "raise"
    # Recency is whole days, so its distinct values are bounded by the calendar span.
    r_edges = quantile_edges(base, "recency", 5, bounded_domain=True, approx_accuracy=approx_accuracy)
    m_edges = quantile_edges(base, "monetary", 5, approx_accuracy=approx_accuracy)
    edges = r_edges.select(F.col("edges").alias("_re")).crossJoin(m_edges.select(F.col("edges").alias("_me")))
    ranked = rank_score(base, ["frequency", "customer_id"], "f_score")
    return (ranked.crossJoin(F.broadcast(edges))
            .withColumn("r_score", bin_score(F.col("recency"), F.col("_re"), 5, True, dup, "recency"))
            .withColumn("m_score", bin_score(F.col("monetary"), F.col("_me"), 5, False, dup, "monetary"))
            .drop("_re", "_me")
            .withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"))))


def segment_label(r, f, m):
    """Six value segments; the first matching rule wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
            .when((r <= 2) & (f <= 2), "Hibernating")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when(r >= 4, "New")
            .otherwise("Potential"))


SEGMENT_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_cell", "segment"]


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scored customers labelled with one of the six segments."""
    return scores.withColumn("segment", segment_label("r_score", "f_score", "m_score")).select(
        *SEGMENT_COLUMNS)


def grid_segment_label(cell_col: str = "rfm_cell"):
    """Nine labels from the recency-frequency grid; monetary plays no part.

    R 1-2: F 1-2 Hibernating, F 3-4 At Risk, F 5 Can't Lose. R 3: F 1-2 About to Sleep,
    F 3 Potential Loyal, F 4-5 Loyal. R 4: F 1 New, F 2-3 Potential, F 4-5 Loyal. R 5: F 1 New, F 2-3
    Potential, F 4-5 Champions.
    """
    r = F.substring(cell_col, 1, 1).cast("int")
    f = F.substring(cell_col, 2, 1).cast("int")
    return (F.when((r <= 2) & (f <= 2), "Hibernating")
            .when((r <= 2) & (f <= 4), "At Risk")
            .when(r <= 2, "Can't Lose")
            .when((r == 3) & (f <= 2), "About to Sleep")
            .when((r == 3) & (f == 3), "Potential Loyal")
            .when((r == 3) | ((r == 4) & (f >= 4)), "Loyal")
            .when(f == 1, "New")
            .when(f <= 3, "Potential")
            .otherwise("Champions"))


def rfm_grid_segments(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "rfm_cell", grid_segment_label().alias("grid_segment"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share (1 dp, half to even) per segment, by revenue."""
    per = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                          F.sum("monetary").alias("revenue"))
    total = per.agg(F.sum("revenue").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .withColumn("revenue_share", round_half_even(
                percent(F.col("revenue"), F.when(F.col("_total") != 0, F.col("_total"))), 1))
            .select("segment", "customers", "revenue", "revenue_share")
            .orderBy(F.desc_nulls_last("revenue"), F.asc("segment")))


def segment_kpis(summary: DataFrame) -> DataFrame:
    """One row: customers, segments present, Champions' share (0.0 if absent), growth labels."""
    return summary.agg(
        F.sum("customers").cast("long").alias("customers"),
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.max(F.when(F.col("segment") == "Champions", F.col("revenue_share"))),
                   F.lit(0.0)).alias("champions_share"),
        F.count_if(F.col("segment").isin("Loyal", "Potential")).alias("growth_labels"))


def segment_profile(segments: DataFrame, group: str = "segment") -> DataFrame:
    """Customers and mean unscaled recency, frequency and monetary per group (1 dp)."""
    return (segments.groupBy(group)
            .agg(F.count(F.lit(1)).alias("customers"),
                 round_half_even(F.avg("recency"), 1).alias("recency"),
                 round_half_even(F.avg("frequency"), 1).alias("frequency"),
                 round_half_even(F.avg("monetary"), 1).alias("monetary"))
            .orderBy(group))


def segment_scatter(segments: DataFrame, segment: str | None = "Champions") -> DataFrame:
    """Points of one segment (all segments when the choice is empty) for a recency-spend scatter."""
    pts = segments if not segment else segments.where(F.col("segment") == segment)
    return pts.select("customer_id", "recency", "frequency", "monetary", "segment")


def approx_monthly_buyers(parsed: DataFrame, relative_sd: float = 0.01,
                          exact_below: int = 100) -> DataFrame:
    """Approximate distinct buyers and exact line counts per month of parsed invoice lines.

    Buyers come from a HyperLogLog++ sketch (``relative_sd`` standard error), merged
    map-side, so no month's customer ids are ever gathered. Months whose estimate is
    small (under twice ``exact_below``) are recounted exactly: those months have few
    distinct buyers, so the exact distinct aggregation over them stays small. The month
    list is bounded by the calendar.
    """
    lines = (parsed.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
             .select(F.date_format("invoice_ts", "yyyy-MM").alias("month"), "customer_id"))
    est = lines.groupBy("month").agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("estimate"),
        F.count(F.lit(1)).alias("lines"))
    small = est.where(F.col("estimate") < 2 * exact_below).select("month")
    exact = (lines.join(F.broadcast(small), "month", "left_semi")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("exact")))
    return (est.join(exact, "month", "left")
            .select("month", F.coalesce("exact", "estimate").cast("long").alias("buyers"), "lines")
            .orderBy("month"))


def quarterly_segments(parsed: DataFrame) -> DataFrame:
    """Every customer's segment at the end of each calendar quarter that holds a dated line.

    Each quarter scores all customers so far on their lines so far. A line is added up once,
    in its own quarter; running totals per customer, as many rows as there are quarters,
    carry it on. Edges and ranks are found for all quarters in one sort each. Repeated
    edges are no error: a value's bin is 1 + the number of inner edges below it.
    """
    start = F.date_trunc("quarter", "invoice_ts").cast("timestamp_ntz").alias("quarter")
    lines = parsed.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()).select(
        "customer_id", "invoice_no", "invoice_ts", start,
        (F.col("quantity").cast("decimal(18,0)") * F.col("unit_price").cast(MONEY_DECIMAL)).alias("amount"))
    # An invoice counts in the quarter of its first line.
    invoices = lines.groupBy("customer_id", "invoice_no", "quarter").agg(
        F.max("invoice_ts").alias("last"), F.sum("amount").cast("decimal(38,8)").alias("amount"))
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("quarter")) == 1
    gained = materialize(invoices.withColumn("first", first).groupBy("customer_id", "quarter").agg(
        F.max("last").alias("last"), F.sum("amount").cast("decimal(38,8)").alias("amount"), F.count_if("first").alias("invoices")))
    quarters = gained.agg(F.sort_array(F.collect_set("quarter")).alias("quarters"))  # bounded by the calendar
    since = gained.groupBy("customer_id").agg(F.min("quarter").alias("since")).crossJoin(F.broadcast(quarters))
    spells = since.select("customer_id", F.explode(F.filter("quarters", lambda q: q >= F.col("since"))).alias("quarter"))
    so_far = Window.partitionBy("customer_id").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("quarter") + F.expr("INTERVAL 3 MONTH")
    scored = spells.join(gained, ["customer_id", "quarter"], "left").select(
        "customer_id", "quarter", F.max("last").over(so_far).alias("last"), end.alias("end"),
        F.sum("invoices").over(so_far).alias("frequency"), F.sum("amount").over(so_far).cast("double").alias("monetary"))
    scored = materialize(scored.withColumn("recency", F.expr("timestampdiff(DAY, last, end)").cast("long")).drop("last", "end"))

    edges = [i / 5 for i in range(6)]
    r_edges = grouped_quantiles(scored, ["quarter"], "recency", edges).select("quarter", F.col("quantiles").alias("r_edges"))
    m_edges = grouped_quantiles(scored, ["quarter"], "monetary", edges).select("quarter", F.col("quantiles").alias("m_edges"))
    ranked = ordinal_rank(scored, ["quarter", "frequency", "customer_id"], "rank")
    sizes = scored.groupBy("quarter").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)  # one row per quarter
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    per_quarter = sizes.join(r_edges, "quarter", "left").join(m_edges, "quarter", "left")
    place = F.col("rank") - F.col("before") - 1
    f_score = F.greatest(F.lit(1), F.ceil(F.try_divide(5 * place, F.col("n") - 1))).cast("int")
    return (ranked.join(F.broadcast(per_quarter), "quarter")
            .withColumn("r_score", bin_score(F.col("recency"), F.col("r_edges"), 5, True, "allow"))
            .withColumn("f_score", f_score)
            .withColumn("m_score", bin_score(F.col("monetary"), F.col("m_edges"), 5, False, "allow"))
            .select(F.concat_ws("-Q", F.year("quarter"), F.quarter("quarter")).alias("quarter"), "customer_id", "recency",
                    "frequency", "monetary", "r_score", "f_score", "m_score",
                    segment_label("r_score", "f_score", "m_score").alias("segment")))


def segment_migration(segments: DataFrame) -> DataFrame:
    """How many customers moved from one segment to another, or stayed, up to each quarter's end."""
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("quarter"))
    return (segments.select("quarter", F.coalesce(before, F.lit("none")).alias("from_segment"), F.col("segment").alias("to_segment"))
            .groupBy("quarter", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
            .orderBy("quarter", "from_segment", "to_segment"))


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
INVOICE_DATE_PARSE_SQL = r"""
SELECT invoice_no, customer_id, invoice_date,
       CASE WHEN regexp_matches(trim(invoice_date), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(trim(invoice_date), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
              THEN try_strptime(trim(invoice_date), '%d/%m/%Y %H:%M') END AS invoice_ts,
       quantity, unit_price, country
FROM invoices
"""

RFM_FEATURES_SQL = f"""
WITH p AS ({INVOICE_DATE_PARSE_SQL}),
snap AS (SELECT MAX(invoice_ts) + INTERVAL 1 DAY AS s FROM p)
SELECT customer_id, MAX(invoice_ts) AS last_purchase,
       CAST(floor((epoch((SELECT s FROM snap)) - epoch(MAX(invoice_ts))) / 86400) AS BIGINT) AS recency,
       COUNT(DISTINCT invoice_no) AS frequency,
       CAST(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,8))) AS DOUBLE) AS monetary
FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REVENUE_CURVE_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}),
r AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC) AS place, count(*) OVER () AS n, sum(monetary) OVER () AS total FROM f)
SELECT CAST(p.range AS INTEGER) AS top_pct, (p.range * n + 99) // 100 AS customers, sum(monetary) AS revenue,
       100 * sum(monetary) / nullif(any_value(total), 0) AS revenue_share, min(monetary) AS min_monetary
FROM range(1, 101) p JOIN r ON place <= (p.range * n + 99) // 100
GROUP BY p.range, n
"""

RFM_SCORES_SQL = f"""
WITH f AS (SELECT * FROM ({RFM_FEATURES_SQL}) WHERE recency IS NOT NULL),
e AS (SELECT quantile_cont(recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
             quantile_cont(monetary, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS me FROM f),
r AS (SELECT f.*, ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS rk,
             COUNT(*) OVER () AS n FROM f),
s AS (SELECT r.customer_id,
        CAST(6 - (1 + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT
                  + (recency > re[5])::INT) AS INTEGER) AS r_score,
        CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, ceil(5.0 * (rk - 1) / (n - 1))) END AS INTEGER) AS f_score,
        CAST(1 + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT
               + (monetary > me[5])::INT AS INTEGER) AS m_score
      FROM r, e)
SELECT customer_id, r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS rfm_cell
FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT f.customer_id, f.recency, f.frequency, f.monetary, s.r_score, s.f_score, s.m_score, s.rfm_cell,
       CASE WHEN s.r_score >= 4 AND s.f_score >= 4 AND s.m_score >= 4 THEN 'Champions'
            WHEN s.r_score >= 3 AND s.f_score >= 3 AND s.m_score >= 3 THEN 'Loyal'
            WHEN s.r_score <= 2 AND s.f_score <= 2 THEN 'Hibernating'
            WHEN s.r_score <= 2 AND s.f_score >= 3 THEN 'At Risk'
            WHEN s.r_score >= 4 THEN 'New'
            ELSE 'Potential' END AS segment
FROM ({RFM_FEATURES_SQL}) f JOIN ({RFM_SCORES_SQL}) s ON f.customer_id = s.customer_id
"""

SEGMENT_SUMMARY_SQL = f"""
WITH g AS (SELECT segment, COUNT(*) AS customers, SUM(monetary) AS revenue
           FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment)
SELECT segment, customers, revenue,
       round_even(100.0::DOUBLE * revenue / NULLIF((SELECT SUM(revenue) FROM g), 0), 1) AS revenue_share
FROM g ORDER BY revenue DESC NULLS LAST, segment
"""

SEGMENT_KPIS_SQL = f"""
SELECT CAST(SUM(customers) AS BIGINT) AS customers, COUNT(*) AS segments,
       COALESCE(MAX(revenue_share) FILTER (WHERE segment = 'Champions'), 0.0) AS champions_share,
       COUNT(*) FILTER (WHERE segment IN ('Loyal', 'Potential')) AS growth_labels
FROM ({SEGMENT_SUMMARY_SQL})
"""

SEGMENT_PROFILE_SQL = f"""
SELECT segment, COUNT(*) AS customers, round_even(AVG(recency), 1) AS recency,
       round_even(AVG(frequency), 1) AS frequency, round_even(AVG(monetary), 1) AS monetary
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment ORDER BY segment
"""

SEGMENT_SCATTER_SQL = f"""
SELECT customer_id, recency, frequency, monetary, segment FROM ({RFM_SEGMENTS_SQL})
WHERE segment = 'Champions'
"""

RFM_GRID_SEGMENTS_SQL = f"""
WITH s AS (SELECT customer_id, rfm_cell, CAST(substr(rfm_cell, 1, 1) AS INT) AS r,
                  CAST(substr(rfm_cell, 2, 1) AS INT) AS f FROM ({RFM_SCORES_SQL}))
SELECT customer_id, rfm_cell,
       CASE WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
            WHEN r <= 2 AND f <= 4 THEN 'At Risk'
            WHEN r <= 2 THEN 'Can''t Lose'
            WHEN r = 3 AND f <= 2 THEN 'About to Sleep'
            WHEN r = 3 AND f = 3 THEN 'Potential Loyal'
            WHEN r = 3 OR (r = 4 AND f >= 4) THEN 'Loyal'
            WHEN f = 1 THEN 'New'
            WHEN f <= 3 THEN 'Potential'
            ELSE 'Champions' END AS grid_segment
FROM s
"""

RFM_SEGMENTATION_JOB_SQL = RFM_SEGMENTS_SQL

SEGMENT_MIGRATION_SQL = f"""
WITH l AS (SELECT *, date_trunc('quarter', invoice_ts) AS q FROM ({INVOICE_DATE_PARSE_SQL})
           WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
f AS (SELECT q.q, l.customer_id,
             CAST(floor((epoch(q.q + INTERVAL 3 MONTH) - epoch(MAX(l.invoice_ts))) / 86400) AS BIGINT) AS recency,
             COUNT(DISTINCT invoice_no) AS frequency,
             CAST(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,8))) AS DOUBLE) AS monetary
      FROM (SELECT DISTINCT q FROM l) q JOIN l ON l.q <= q.q GROUP BY 1, 2),
e AS (SELECT q, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
      FROM f GROUP BY q),
k AS (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY q ORDER BY frequency, customer_id) AS rk, COUNT(*) OVER (PARTITION BY q) AS n FROM f),
s AS (SELECT k.q, customer_id,
             5 - (recency > re[1])::INT - (recency > re[2])::INT - (recency > re[3])::INT - (recency > re[4])::INT AS r,
             CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, ceil(5.0 * (rk - 1) / (n - 1))) END AS f,
             1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS m
      FROM k JOIN e ON k.q = e.q),
g AS (SELECT q, customer_id,
             CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal'
                  WHEN r <= 2 AND f <= 2 THEN 'Hibernating' WHEN r <= 2 THEN 'At Risk' WHEN r >= 4 THEN 'New'
                  ELSE 'Potential' END AS segment FROM s),
m AS (SELECT q, segment, COALESCE(LAG(segment) OVER (PARTITION BY customer_id ORDER BY q), 'none') AS before FROM g)
SELECT year(q) || '-Q' || quarter(q) AS quarter, before AS from_segment, segment AS to_segment, COUNT(*) AS customers
FROM m GROUP BY ALL ORDER BY ALL
"""
