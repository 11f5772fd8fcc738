"""Demand regression per product and the replenishment decisions built on it.

The model is ordinary least squares of daily demand on an intercept, the series
position t and an annual sine and cosine (optionally a weekend flag), fitted on all
but the last 7 rows of each series. The fit never loops over products on the driver
and never collects a series: one ``groupBy`` aggregates the centred moments (means and
population covariances, which Spark computes with numerically stable updates and
merges map-side), and a vectorised NumPy solve runs on that one-row-per-product table
inside ``mapInPandas``. Minimum-norm solutions cover singular systems.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import abs_pct_error, round_half_even
from merchlens.operators.windows import series_positions
from merchlens.functions.shipping import ship_with_udfs

# Code run by Python workers ships with the UDFs that use it.
ship_with_udfs(__name__)

HOLDOUT = 7
SAFETY_FACTOR = 1.2
SEASONAL = ("t", "sin_doy", "cos_doy")
COEFFICIENT_NAMES = {"t": "b_t", "sin_doy": "b_sin", "cos_doy": "b_cos", "weekend": "b_weekend"}


def annual_wave(date: Column) -> tuple[Column, Column]:
    """sin and cos of 2 pi x day-of-year / 365 (366 on 31 December of a leap year)."""
    angle = F.lit(2.0 * math.pi) * F.dayofyear(date) / F.lit(365.0)
    return F.sin(angle), F.cos(angle)


def seasonal_features(days: DataFrame, key: str = "product_id", date: str = "date",
                      value: str = "demand") -> DataFrame:
    """Per series (exact repeated rows once, ordered by date): position t, annual sine and cosine."""
    d = days.distinct()
    sin_doy, cos_doy = annual_wave(F.col(date))
    return (series_positions(d, [key], date, "t")
            .select(key, date, "t", sin_doy.alias("sin_doy"), cos_doy.alias("cos_doy"), value))


def with_weekend(features: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``weekend`` = 1.0 on Saturdays and Sundays, else 0.0."""
    return features.withColumn("weekend", F.when(F.dayofweek(date).isin(1, 7), 1.0).otherwise(0.0))


def _series_lengths(features: DataFrame, key: str) -> DataFrame:
    return features.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date"))


def _solve_moments(p: int):
    """Build the per-batch solver for p regressors (plus intercept)."""

    def solve(batches):
        for b in batches:
            def columns(names, b=b):
                return np.column_stack([b[name].to_numpy(float) for name in names])

            n, my = b["n_train"].to_numpy(float)[:, None], b["my"].to_numpy(float)
            mx, cxy = columns([f"m{i}" for i in range(p)]), columns([f"cy{i}" for i in range(p)])
            cxx = np.empty((len(b), p, p))
            for i in range(p):
                for j in range(i, p):
                    cxx[:, i, j] = cxx[:, j, i] = b[f"c{i}_{j}"].to_numpy(float)
            scale = np.sqrt(np.clip(np.diagonal(cxx, axis1=1, axis2=2), 0.0, None))
            varies = (scale > 0).all(axis=1)
            scale = np.where(scale > 0, scale, 1.0)
            scaled = cxx / (scale[:, :, None] * scale[:, None, :])
            w = np.linalg.eigvalsh(scaled)
            full = varies & (w.min(axis=1) > 1e-12 * np.maximum(w.max(axis=1), 1.0))
            coef = np.empty((len(b), p + 1))
            slopes = np.linalg.solve(scaled[full], (cxy / scale)[full, :, None])[..., 0] / scale[full]
            coef[full, 0] = my[full] - (slopes * mx[full]).sum(axis=1)
            coef[full, 1:] = slopes
            # Minimum-norm least squares over (intercept, slopes) for the others: pinv(X'X) X'y,
            # with X'X and X'y rebuilt from the means and covariances.
            xtx = np.ones((len(b), p + 1, p + 1))
            xtx[:, 0, 1:] = xtx[:, 1:, 0] = mx
            xtx[:, 1:, 1:] = cxx + mx[:, :, None] * mx[:, None, :]
            xty = n * np.column_stack([my, cxy + mx * my[:, None]])
            inverse = np.linalg.pinv((n[:, :, None] * xtx)[~full], rcond=1e-10, hermitian=True)
            coef[~full] = (inverse @ xty[~full, :, None])[..., 0]
            yield pd.DataFrame({"key": b["key"], "n_train": b["n_train"], **{f"beta{i}": coef[:, i] for i in range(p + 1)}})

    return solve


def least_squares_by_key(rows: DataFrame, key: str, y: str, regressors: Sequence[str]) -> DataFrame:
    """Per key: intercept and slopes minimising squared error (minimum norm when not unique).

    Returns ``key``, ``n_train`` and ``beta0`` (intercept) .. ``beta<p>``.
    """
    p = len(regressors)
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(y).alias("my")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(regressors)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(regressors[i], regressors[j]).alias(f"c{i}_{j}"))
        aggs.append(F.covar_pop(regressors[i], y).alias(f"cy{i}"))
    moments = rows.groupBy(F.col(key).alias("key")).agg(*aggs)
    schema = "key BIGINT, n_train BIGINT, " + ", ".join(f"beta{i} DOUBLE" for i in range(p + 1))
    fitted = moments.mapInPandas(_solve_moments(p), schema)
    return fitted.withColumnRenamed("key", key)


def fit_demand(features: DataFrame, key: str = "product_id", value: str = "demand",
               regressors: Sequence[str] = SEASONAL, holdout: int = HOLDOUT) -> DataFrame:
    """Per series with more than ``holdout`` rows, the fit on all but its last ``holdout`` rows."""
    lengths = _series_lengths(features, key).where(F.col("n") > holdout)
    train = (features.join(lengths.select(key, "n"), key)
             .where(F.col("t") < F.col("n") - holdout))
    fit = least_squares_by_key(train, key, value, regressors)
    names = ["intercept"] + [COEFFICIENT_NAMES[r] for r in regressors]
    return fit.select(key, *[F.col(f"beta{i}").alias(nm) for i, nm in enumerate(names)], "n_train")


def _prediction(regressors: Sequence[str]) -> Column:
    pred = F.col("intercept")
    for r in regressors:
        pred = pred + F.col(COEFFICIENT_NAMES[r]) * F.col(r)
    return pred


def demand_fitted(features: DataFrame, model: DataFrame, key: str = "product_id",
                  value: str = "demand", regressors: Sequence[str] = SEASONAL,
                  holdout: int = HOLDOUT) -> DataFrame:
    """Actual and predicted demand for every training and held-out row of fitted series."""
    lengths = _series_lengths(features, key)
    return (features.join(model, key).join(lengths.select(key, "n"), key)
            .select(key, "date", "t",
                    F.when(F.col("t") >= F.col("n") - holdout, "test").otherwise("train").alias("split"),
                    F.col(value).alias("actual"), _prediction(regressors).alias("predicted")))


def demand_mape(fitted: DataFrame, key: str = "product_id") -> DataFrame:
    """Per series, 100 x mean absolute percentage error on held-out rows (1 dp, half to even)."""
    return (fitted.where(F.col("split") == "test").groupBy(key)
            .agg(round_half_even(F.lit(100.0) * F.avg(abs_pct_error(F.col("actual"), F.col("predicted"))), 1)
                 .alias("mape")))


def demand_forecast(features: DataFrame, model: DataFrame, key: str = "product_id",
                    horizon: int = HOLDOUT) -> DataFrame:
    """Predictions for the ``horizon`` calendar days after each series ends (t = n .. n + horizon - 1).

    The held-out fit is used as is, without refitting, and predictions are not clipped.
    """
    lengths = _series_lengths(features, key)
    steps = (model.join(lengths, key)
             .select(key, "intercept", "b_t", "b_sin", "b_cos", "n", "last_date",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")))
    date = F.date_add("last_date", F.col("step"))
    sin_doy, cos_doy = annual_wave(date)
    t = (F.col("n") - 1 + F.col("step")).cast("long")
    pred = F.col("intercept") + F.col("b_t") * t + F.col("b_sin") * sin_doy + F.col("b_cos") * cos_doy
    return steps.select(key, F.col("step").cast("int").alias("step"), date.alias("date"),
                        t.alias("t"), pred.alias("predicted"))


def backtest_origins(features: DataFrame, key: str = "product_id", value: str = "demand",
                     least_rows: int = 365, horizon: int = HOLDOUT) -> DataFrame:
    """The error of the seasonal fit and of repeating last week, from every month end of each series.

    An origin is a series' last row in a calendar month with ``least_rows`` rows up to it and
    ``horizon`` rows after it. The fit there uses all rows up to the origin and no later one.
    A task holds one series at a time, which the calendar bounds.
    """
    def backtest(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("t")
        dates = pd.to_datetime(series["date"])
        month = (dates.dt.year * 12 + dates.dt.month).to_numpy()
        regressors = np.column_stack([np.ones(len(series)), series[list(SEASONAL)].to_numpy(float)])
        actual = series[value].to_numpy(float)
        found = []
        for end in range(least_rows, len(series) - horizon + 1):  # rows before ``end`` are known
            if month[end - 1] == month[end]:
                continue
            known = ~np.isnan(actual[:end])
            fit = np.linalg.lstsq(regressors[:end][known], actual[:end][known], rcond=1e-10)[0]
            ahead = actual[end:end + horizon]
            errors = [np.abs(ahead - guess) for guess in (regressors[end:end + horizon] @ fit, actual[end - horizon:end])]
            found.append((series[key].iat[0], series["date"].iat[end - 1], end, *[round(float(e.mean()), 6) for e in errors]))
        return pd.DataFrame(found, columns=[key, "origin_date", "n_train", "fit_mae", "naive_mae"])

    return features.groupBy(key).applyInPandas(
        backtest, f"{key} BIGINT, origin_date DATE, n_train BIGINT, fit_mae DOUBLE, naive_mae DOUBLE")


def latest_inventory(days: DataFrame, key: str = "product_id") -> DataFrame:
    """Inventory on each series' last date (NULL if NULL there)."""
    return days.distinct().groupBy(key).agg(F.max_by("inventory", "date").alias("inventory"))


def reorder_plan(forecast: DataFrame, inventory: DataFrame, mape: DataFrame,
                 key: str = "product_id", safety: float = SAFETY_FACTOR) -> DataFrame:
    """Per series: expected = safety x forecast week; reorder when expected exceeds stock.

    reorder_qty = max(0, round(expected - inventory)) (half to even); the comparison uses
    the unrounded expectation, so 100.3 against 100 reorders 0 units.
    """
    expected = forecast.groupBy(key).agg((F.lit(safety) * F.sum("predicted")).alias("expected"))
    inv = F.col("inventory")
    return (expected.join(inventory, key, "left").join(mape, key, "left")
            .select(key, "mape", "inventory",
                    round_half_even(F.col("expected"), 0).alias("expected_demand"),
                    (F.col("expected") > inv).alias("reorder"),
                    F.when(inv.isNotNull(), F.greatest(F.lit(0.0), round_half_even(F.col("expected") - inv, 0)))
                    .cast("long").alias("reorder_qty"),
                    F.col("expected"))
            .orderBy(key))


def reorder_kpis(plan: DataFrame) -> DataFrame:
    """One row: products, mean of rounded MAPEs, products to reorder, their expected demand."""
    return plan.agg(F.count(F.lit(1)).alias("products"), F.avg("mape").alias("mean_mape"),
                    F.count_if(F.col("reorder")).alias("reorder_products"),
                    F.coalesce(F.sum(F.when(F.col("reorder"), F.col("expected_demand"))), F.lit(0.0))
                    .alias("reorder_demand"))


REPORT_TITLE = "Replenishment recommendations"


def reorder_report_lines(plan: DataFrame, key: str = "product_id") -> DataFrame:
    """The plain-text report as numbered lines: a title, a rule, one sentence per reorder.

    Sentence numbers come from a distributed rank over the product ids, so the report is
    numbered without gathering it in one task.
    """
    from merchlens.operators.windows import ordinal_rank
    spark = plan.sparkSession
    head = spark.createDataFrame([(1, REPORT_TITLE), (2, "=" * 30)], "line_no INT, line STRING")
    sentence = F.format_string("Product %d: stock %d, expected 7-day demand %d, reorder %d units",
                               F.col(key), F.col("inventory"), F.col("expected_demand").cast("long"),
                               F.col("reorder_qty"))
    body = ordinal_rank(plan.where(F.col("reorder")).select(key, sentence.alias("line")), [key], "r")
    return head.unionByName(body.select((F.col("r") + 2).cast("int").alias("line_no"), "line"))


def reorder_priority(plan: DataFrame, key: str = "product_id") -> DataFrame:
    """Products to reorder ranked by unrounded shortfall (expected - inventory), largest first."""
    from merchlens.operators.windows import ordinal_rank
    short = plan.where(F.col("reorder")).select(
        key, (F.col("expected") - F.col("inventory")).alias("shortfall"), "reorder_qty")
    ranked = ordinal_rank(short, [F.desc("shortfall"), F.asc(key)], "priority")
    return ranked.select(F.col("priority").cast("int").alias("priority"), key, "shortfall",
                         "reorder_qty").orderBy("priority")


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
SEASONAL_FEATURES_SQL = """
SELECT product_id, date, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY date) - 1 AS t,
       sin(2 * pi() * dayofyear(date) / 365) AS sin_doy,
       cos(2 * pi() * dayofyear(date) / 365) AS cos_doy, demand
FROM (SELECT DISTINCT * FROM product_days)
"""

DEMAND_FIT_SQL = f"""
WITH sf AS ({SEASONAL_FEATURES_SQL}),
ln AS (SELECT product_id, COUNT(*) AS n FROM sf GROUP BY product_id),
tr AS (SELECT sf.* FROM sf JOIN ln USING (product_id) WHERE ln.n > 7 AND sf.t < ln.n - 7),
m AS (SELECT product_id, COUNT(*) AS n_train, AVG(t) AS mt, AVG(sin_doy) AS ms, AVG(cos_doy) AS mc,
             AVG(demand) AS my,
             covar_pop(t, t) AS a11, covar_pop(t, sin_doy) AS a12, covar_pop(t, cos_doy) AS a13,
             covar_pop(sin_doy, sin_doy) AS a22, covar_pop(sin_doy, cos_doy) AS a23,
             covar_pop(cos_doy, cos_doy) AS a33, covar_pop(t, demand) AS b1,
             covar_pop(sin_doy, demand) AS b2, covar_pop(cos_doy, demand) AS b3
      FROM tr GROUP BY product_id),
d AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
                + a13 * (a12 * a23 - a22 * a13) AS det FROM m),
c AS (SELECT product_id, n_train, mt, ms, mc, my,
        (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det AS b_t,
        (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det AS b_sin,
        (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det AS b_cos
      FROM d)
SELECT product_id, my - b_t * mt - b_sin * ms - b_cos * mc AS intercept, b_t, b_sin, b_cos, n_train FROM c
"""

DEMAND_FITTED_SQL = f"""
WITH sf AS ({SEASONAL_FEATURES_SQL}), ln AS (SELECT product_id, COUNT(*) AS n FROM sf GROUP BY product_id)
SELECT sf.product_id, sf.date, sf.t, CASE WHEN sf.t >= ln.n - 7 THEN 'test' ELSE 'train' END AS split,
       sf.demand AS actual,
       f.intercept + f.b_t * sf.t + f.b_sin * sf.sin_doy + f.b_cos * sf.cos_doy AS predicted
FROM sf JOIN ({DEMAND_FIT_SQL}) f ON sf.product_id = f.product_id JOIN ln ON sf.product_id = ln.product_id
"""

DEMAND_MAPE_SQL = f"""
SELECT product_id,
       round_even(100.0 * AVG(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)), 1) AS mape
FROM ({DEMAND_FITTED_SQL}) WHERE split = 'test' GROUP BY product_id
"""

DEMAND_FORECAST_SQL = f"""
WITH sf AS ({SEASONAL_FEATURES_SQL}),
ln AS (SELECT product_id, COUNT(*) AS n, MAX(date) AS last_date FROM sf GROUP BY product_id),
s AS (SELECT f.*, ln.n, ln.last_date, CAST(step AS INTEGER) AS step
      FROM ({DEMAND_FIT_SQL}) f JOIN ln USING (product_id), range(1, 8) r(step)),
p AS (SELECT *, CAST(last_date + step * INTERVAL 1 DAY AS DATE) AS fdate, n - 1 + step AS ft FROM s)
SELECT product_id, step, fdate AS date, CAST(ft AS BIGINT) AS t,
       intercept + b_t * ft + b_sin * sin(2 * pi() * dayofyear(fdate) / 365)
                 + b_cos * cos(2 * pi() * dayofyear(fdate) / 365) AS predicted
FROM p
"""

REORDER_PLAN_SQL = f"""
WITH e AS (SELECT product_id, 1.2 * SUM(predicted) AS expected FROM ({DEMAND_FORECAST_SQL}) GROUP BY product_id),
inv AS (SELECT product_id, arg_max(inventory, date) AS inventory FROM (SELECT DISTINCT * FROM product_days)
        GROUP BY product_id)
SELECT e.product_id, m.mape, inv.inventory, round_even(e.expected, 0) AS expected_demand,
       e.expected > inv.inventory AS reorder,
       CAST(CASE WHEN inv.inventory IS NOT NULL
                 THEN greatest(0.0, round_even(e.expected - inv.inventory, 0)) END AS BIGINT) AS reorder_qty
FROM e LEFT JOIN inv USING (product_id) LEFT JOIN ({DEMAND_MAPE_SQL}) m USING (product_id)
ORDER BY e.product_id
"""

REORDER_KPIS_SQL = f"""
SELECT COUNT(*) AS products, AVG(mape) AS mean_mape, COUNT(*) FILTER (WHERE reorder) AS reorder_products,
       COALESCE(SUM(expected_demand) FILTER (WHERE reorder), 0.0) AS reorder_demand
FROM ({REORDER_PLAN_SQL})
"""

REORDER_PRIORITY_SQL = f"""
WITH e AS (SELECT product_id, 1.2 * SUM(predicted) AS expected FROM ({DEMAND_FORECAST_SQL}) GROUP BY product_id),
inv AS (SELECT product_id, arg_max(inventory, date) AS inventory FROM (SELECT DISTINCT * FROM product_days)
        GROUP BY product_id),
p AS (SELECT e.product_id, e.expected - inv.inventory AS shortfall,
             CAST(greatest(0.0, round_even(e.expected - inv.inventory, 0)) AS BIGINT) AS reorder_qty
      FROM e JOIN inv USING (product_id) WHERE e.expected > inv.inventory)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY shortfall DESC, product_id) AS INTEGER) AS priority,
       product_id, shortfall, reorder_qty
FROM p ORDER BY priority
"""

REORDER_REPORT_TEXT_SQL = f"""
SELECT 1 AS line_no, 'Replenishment recommendations' AS line
UNION ALL SELECT 2, repeat('=', 30)
UNION ALL
SELECT CAST(2 + ROW_NUMBER() OVER (ORDER BY product_id) AS INTEGER),
       printf('Product %d: stock %d, expected 7-day demand %d, reorder %d units',
              product_id, inventory, CAST(expected_demand AS BIGINT), reorder_qty)
FROM ({REORDER_PLAN_SQL}) WHERE reorder
"""


def promo_uplift(days: DataFrame, near_days: int = 14) -> DataFrame:
    """Per product: units sold on promotion days against the mean of ordinary days up to ``near_days`` away."""
    near = Window.partitionBy("product_id").orderBy(F.unix_date("date")).rangeBetween(-near_days, near_days)
    expected = F.avg(F.when(~F.col("promo"), F.col("demand"))).over(near)
    promos = days.distinct().withColumn("expected", expected).where(F.col("promo") & F.col("expected").isNotNull())
    out = promos.groupBy("product_id").agg(F.count("*").alias("promo_days"), F.sum("demand").alias("promo_units"),
                                           F.sum("expected").alias("expected_units"))
    return out.withColumn("uplift_pct", F.try_divide(100.0 * (F.col("promo_units") - F.col("expected_units")), F.col("expected_units")))


def lead_time_by_supplier(forecast: DataFrame, days: DataFrame, supply: DataFrame) -> DataFrame:
    """Per supplier: products that run out before an order placed now arrives, the least margin and the next order date."""
    rate = forecast.groupBy("product_id").agg(F.round(F.avg("predicted"), 6).alias("rate"))
    last = days.distinct().groupBy("product_id").agg(F.max_by("inventory", "date").alias("stock"), F.max("date").alias("last_date"))
    margin = F.try_divide(F.col("stock"), F.when(F.col("rate") > 0, F.col("rate"))) - F.col("lead_time_days")
    within = F.floor("margin").between(F.datediff(F.lit(FIRST_DATE), "last_date"), F.datediff(F.lit(LAST_DATE), "last_date"))
    products = (rate.join(last, "product_id").join(supply.where("supplier_id IS NOT NULL"), "product_id").withColumn("margin", margin)
                .withColumn("order_by", F.when(within, F.date_add("last_date", F.floor("margin").cast("int")))))
    return products.groupBy("supplier_id").agg(
        F.count("*").alias("products"), F.count_if(F.col("margin") < 0).alias("late_products"),
        F.min("margin").alias("min_margin_days"), F.min("order_by").alias("next_order_date"))


FIRST_DATE = "0001-01-01"
LAST_DATE = "9999-12-31"


def days_of_cover(forecast: DataFrame, days: DataFrame, key: str = "product_id") -> DataFrame:
    """Per series: the forecast daily demand (mean of the forecast week, negatives as 0),
    the last day's inventory, how many days it covers at that rate, and the date stock
    would run out. NULL cover when there is no inventory figure or no positive demand; NULL
    run-out date when it lies beyond the last date that Spark's DATE holds."""
    rate = forecast.groupBy(key).agg(F.avg(F.greatest(F.col("predicted"), F.lit(0.0))).alias("daily_demand"))
    last = days.distinct().groupBy(key).agg(F.max_by("inventory", "date").alias("inventory"),
                                            F.max("date").alias("last_date"))
    cover = F.try_divide(F.col("inventory").cast("double"), F.when(F.col("daily_demand") > 0, F.col("daily_demand")))
    return (rate.join(last, key)
            .select(key, "daily_demand", "inventory", cover.alias("days_of_cover"),
                    F.when(cover < F.datediff(F.lit(LAST_DATE), "last_date"), F.date_add("last_date", F.floor(cover).cast("int")))
                    .alias("stockout_date"))
            .orderBy(F.asc_nulls_last("days_of_cover"), key))


PROMO_UPLIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_days),
p AS (SELECT a.product_id, a.date, a.demand, AVG(b.demand) AS expected
      FROM d a JOIN d b ON a.product_id = b.product_id AND NOT b.promo AND abs(date_diff('day', a.date, b.date)) <= 14
      WHERE a.promo GROUP BY ALL)
SELECT product_id, COUNT(*) AS promo_days, CAST(SUM(demand) AS BIGINT) AS promo_units, SUM(expected) AS expected_units,
       100.0 * (SUM(demand) - SUM(expected)) / NULLIF(SUM(expected), 0) AS uplift_pct
FROM p GROUP BY product_id
"""
