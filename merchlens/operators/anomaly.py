"""KPI monitoring: settle restated days, rolling z-scores and IQR fences per shop.

Every window is partitioned by shop, and a shop's series is bounded by its number of
days, so each window partition stays small however many shops there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import round_half_even
from merchlens.operators.windows import rolling_stats as _rolling
from merchlens.sources.stored import latest_by_key

KPI_KEYS = ("shop_id", "date")
KPI_COLUMNS = ["shop_id", "date", "revenue", "orders", "traffic", "loaded_at"]


def kpi_restatement_merge(kpi: DataFrame) -> DataFrame:
    """Current KPI table: per shop and date, the most recently loaded row.

    Arrival order does not matter, and applying the rows in batches with the same rule
    gives the same table (see ``sources.stored.upsert_latest``).
    """
    return latest_by_key(kpi, list(KPI_KEYS), "loaded_at").select(*KPI_COLUMNS)


def rolling_stats(current: DataFrame, window: int = 30, min_periods: int = 10) -> DataFrame:
    """Trailing mean and sample deviation of revenue over the day and up to 29 rows before it."""
    return _rolling(current, "revenue", "date", ["shop_id"], window, min_periods).select(
        "shop_id", "date", "revenue", "rolling_mean", "rolling_std")


def zscore_anomalies(current: DataFrame, window: int = 30, threshold: float = 3.0) -> DataFrame:
    """Rolling z-score of revenue; ``anomaly`` = 1 when the unrounded |z| exceeds the threshold.

    z is NULL (and anomaly 0) while the window is short or its deviation is 0. Since a day
    sits in its own window, |z| can never exceed (n - 1) / sqrt(n), 5.29 for 30 rows.
    """
    stats = rolling_stats(current, window)
    z = F.try_divide(F.col("revenue") - F.col("rolling_mean"), F.col("rolling_std"))
    return stats.select("shop_id", "date", "revenue",
                        round_half_even(z, 2).alias("z_score"),
                        F.when(F.abs(z) > threshold, 1).otherwise(0).cast("int").alias("anomaly"))


def anomaly_days(scored: DataFrame) -> DataFrame:
    """Flagged shop-days with revenue and signed z-score, by shop and date."""
    return (scored.where(F.col("anomaly") == 1)
            .select("shop_id", "date", "revenue", "z_score").orderBy("shop_id", "date"))


def anomaly_drivers(current: DataFrame, flagged: DataFrame, baseline_rows: int = 29) -> DataFrame:
    """Why each flagged day was abnormal: visits, orders per visit and revenue per order against the shop's
    ``baseline_rows`` rows before it (without those that lack traffic), as logarithms that add up."""
    before = Window.partitionBy("shop_id").orderBy("date").rowsBetween(-baseline_rows, -1)

    def base(value: Column) -> Column:
        return F.sum(F.when(F.col("traffic").isNotNull(), value)).over(before).cast("double")

    days = current.select("shop_id", "date", "revenue", "orders", "traffic", base(F.lit(1)).alias("n"), base(F.col("traffic")).alias("t"),
                          base(F.col("orders")).alias("o"), base(F.col("revenue")).alias("r"))
    known = F.lit(True)
    for figure in ("traffic", "orders", "revenue", "t", "o", "r"):
        known = known & F.coalesce(F.col(figure) > 0, F.lit(False))
    effects = {"traffic": F.col("traffic") / (F.col("t") / F.col("n")),
               "conversion": (F.col("orders") / F.col("traffic")) / (F.col("o") / F.col("t")),
               "order_value": (F.col("revenue") / F.col("orders")) / (F.col("r") / F.col("o"))}
    out = days.join(flagged.select("shop_id", "date"), ["shop_id", "date"]).select(
        "shop_id", "date", *[F.when(known, F.ln(e)).alias(f"{name}_effect") for name, e in effects.items()])
    size = {name: F.abs(f"{name}_effect") for name in effects}
    largest = F.greatest(*size.values())
    driver = F.when(size["traffic"] == largest, "traffic").when(size["conversion"] == largest, "conversion").when(
        size["order_value"] == largest, "order_value")
    return out.withColumn("main_driver", driver)


def anomaly_kpis(scored: DataFrame) -> DataFrame:
    """Per shop: days monitored, days flagged, mean and peak revenue."""
    return (scored.groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("anomaly").cast("long").alias("anomalies"),
                 F.avg("revenue").alias("mean_revenue"), F.max("revenue").alias("peak_revenue"))
            .orderBy("shop_id"))


def iqr_anomalies(current: DataFrame, k: float = 1.5) -> DataFrame:
    """Shop-days outside q1 - k IQR .. q3 + k IQR of the shop's whole revenue history.

    Quartiles are exact and interpolated. The current table has one row per shop and day,
    so a shop's group is bounded by the calendar and Spark's exact ``percentile`` (one
    buffer entry per value) is safe here; unbounded groups use ``grouped_quantiles``.
    """
    q = current.groupBy("shop_id").agg(
        F.percentile("revenue", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    fences = q.select("shop_id",
                      (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("lower"),
                      (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("upper"))
    return (current.join(fences, "shop_id")
            .where((F.col("revenue") < F.col("lower")) | (F.col("revenue") > F.col("upper")))
            .select("shop_id", "date", "revenue", "lower", "upper").orderBy("shop_id", "date"))


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
KPI_RESTATEMENT_MERGE_SQL = """
SELECT shop_id, date, revenue, orders, traffic, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY shop_id, date ORDER BY loaded_at DESC) AS rn
  FROM kpi_daily) WHERE rn = 1
"""

ROLLING_STATS_SQL = f"""
SELECT shop_id, date, revenue,
       CASE WHEN COUNT(revenue) OVER w >= 10 THEN AVG(revenue) OVER w END AS rolling_mean,
       CASE WHEN COUNT(revenue) OVER w >= 10 THEN STDDEV_SAMP(revenue) OVER w END AS rolling_std
FROM ({KPI_RESTATEMENT_MERGE_SQL})
WINDOW w AS (PARTITION BY shop_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

ZSCORE_ANOMALIES_SQL = f"""
SELECT shop_id, date, revenue, round_even(z, 2) AS z_score,
       CAST(CASE WHEN abs(z) > 3.0 THEN 1 ELSE 0 END AS INTEGER) AS anomaly
FROM (SELECT *, CASE WHEN rolling_std <> 0 THEN (revenue - rolling_mean) / rolling_std END AS z
      FROM ({ROLLING_STATS_SQL}))
"""

ANOMALY_DAYS_SQL = f"""
SELECT shop_id, date, revenue, z_score FROM ({ZSCORE_ANOMALIES_SQL}) WHERE anomaly = 1
ORDER BY shop_id, date
"""

ANOMALY_KPIS_SQL = f"""
SELECT shop_id, COUNT(*) AS days, CAST(SUM(anomaly) AS BIGINT) AS anomalies,
       AVG(revenue) AS mean_revenue, MAX(revenue) AS peak_revenue
FROM ({ZSCORE_ANOMALIES_SQL}) GROUP BY shop_id ORDER BY shop_id
"""

IQR_ANOMALIES_SQL = f"""
WITH c AS ({KPI_RESTATEMENT_MERGE_SQL}),
q AS (SELECT shop_id, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3
      FROM c GROUP BY shop_id)
SELECT c.shop_id, c.date, c.revenue, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM c JOIN q ON c.shop_id = q.shop_id
WHERE c.revenue < q1 - 1.5 * (q3 - q1) OR c.revenue > q3 + 1.5 * (q3 - q1)
ORDER BY c.shop_id, c.date
"""

ANOMALY_DRIVERS_SQL = f"""
WITH d AS (SELECT *, SUM(CASE WHEN traffic IS NOT NULL THEN 1 END) OVER w AS n, SUM(traffic) OVER w AS t,
             SUM(CASE WHEN traffic IS NOT NULL THEN orders END) OVER w AS o,
             SUM(CASE WHEN traffic IS NOT NULL THEN revenue END) OVER w AS r
           FROM ({KPI_RESTATEMENT_MERGE_SQL})
           WINDOW w AS (PARTITION BY shop_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING)),
e AS (SELECT shop_id, date, traffic > 0 AND orders > 0 AND revenue > 0 AND t > 0 AND o > 0 AND r > 0 AS known,
        CASE WHEN known THEN ln(traffic / (t / n)) END AS traffic_effect,
        CASE WHEN known THEN ln((orders / traffic) / (o / t)) END AS conversion_effect,
        CASE WHEN known THEN ln((revenue / orders) / (r / o)) END AS order_value_effect
      FROM d SEMI JOIN ({ANOMALY_DAYS_SQL}) a USING (shop_id, date))
SELECT shop_id, date, traffic_effect, conversion_effect, order_value_effect,
       CASE greatest(abs(traffic_effect), abs(conversion_effect), abs(order_value_effect))
         WHEN abs(traffic_effect) THEN 'traffic' WHEN abs(conversion_effect) THEN 'conversion'
         WHEN abs(order_value_effect) THEN 'order_value' END AS main_driver
FROM e
"""
