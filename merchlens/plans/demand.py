"""Demand regression and replenishment over ``product_days``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.operators import demand as ops
from merchlens.operators.reorder_simulation import reorder_simulation
from merchlens.session import materialize, output_dir
from merchlens.sources.sinks import write_csv, write_parquet, write_text_lines
from merchlens.sources.tables import read_table

PLAN_COLUMNS = ["product_id", "mape", "inventory", "expected_demand", "reorder", "reorder_qty"]


def load_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal features, materialised once: the fit, the fitted values, the forecast and
    the series lengths all read this copy instead of re-running the per-product sort."""
    return materialize(ops.seasonal_features(read_table(spark, base_dir, "product_days")))


def _fit(spark, base_dir):
    features = load_features(spark, base_dir)
    return features, ops.fit_demand(features)


def seasonal_features(spark, base_dir):
    """Per product-day regression inputs: series position and annual wave."""
    return ops.seasonal_features(read_table(spark, base_dir, "product_days"))


def demand_fit(spark, base_dir):
    """Per product seasonal least-squares fit on all but the last 7 days."""
    return _fit(spark, base_dir)[1]


def demand_fitted(spark, base_dir):
    """Actual and fitted demand for training and held-out days."""
    features, model = _fit(spark, base_dir)
    return ops.demand_fitted(features, model)


def demand_mape(spark, base_dir):
    """Per product holdout error of the seasonal fit."""
    features, model = _fit(spark, base_dir)
    return ops.demand_mape(ops.demand_fitted(features, model))


def demand_forecast(spark, base_dir):
    """Seven-day demand forecast per product from the holdout fit."""
    features, model = _fit(spark, base_dir)
    return ops.demand_forecast(features, model)


def build_reorder_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reorder plan with the unrounded ``expected`` kept for ranking."""
    days = read_table(spark, base_dir, "product_days")
    features = materialize(ops.seasonal_features(days))
    model = ops.fit_demand(features)
    return ops.reorder_plan(ops.demand_forecast(features, model), ops.latest_inventory(days),
                            ops.demand_mape(ops.demand_fitted(features, model)))


def reorder_plan(spark, base_dir):
    """Per product reorder decision and quantity."""
    return build_reorder_plan(spark, base_dir).select(*PLAN_COLUMNS)


def reorder_kpis(spark, base_dir):
    """Headline replenishment figures."""
    return ops.reorder_kpis(build_reorder_plan(spark, base_dir))


def reorder_priority(spark, base_dir):
    """Products to reorder ranked by shortfall."""
    return ops.reorder_priority(build_reorder_plan(spark, base_dir))


def reorder_report_text(spark, base_dir):
    """The numbered lines of the plain-text reorder report."""
    return ops.reorder_report_lines(build_reorder_plan(spark, base_dir)).orderBy("line_no")


def weekday_demand_fit(spark, base_dir):
    """Seasonal fit with a weekend regressor, and its holdout error."""
    regs = ("t", "sin_doy", "cos_doy", "weekend")
    features = ops.with_weekend(load_features(spark, base_dir))
    model = ops.fit_demand(features, regressors=regs)
    mape = ops.demand_mape(ops.demand_fitted(features, model, regressors=regs))
    return model.join(mape, "product_id").select(
        "product_id", "intercept", "b_t", "b_sin", "b_cos", "b_weekend", "mape")


def replenishment_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole replenishment run.

    Fits every product on all but its last 7 days, scores the holdout, forecasts the
    next 7 days and decides reorders; writes the recommendation table (CSV) and the text
    report (``report``, UTF-8 text) under ``out_dir``; returns the plan as written.
    """
    out = out_dir or output_dir(spark, "replenishment")
    plan = build_reorder_plan(spark, base_dir)
    write_csv(plan.select(*PLAN_COLUMNS, "expected"), f"{out}/recommendations")
    from merchlens.sources.sinks import read_csv_folder
    written = read_csv_folder(spark, f"{out}/recommendations",
                              "product_id BIGINT, mape DOUBLE, inventory BIGINT, expected_demand DOUBLE, "
                              "reorder BOOLEAN, reorder_qty BIGINT, expected DOUBLE")
    write_text_lines(ops.reorder_report_lines(written), f"{out}/report")
    return written.select(*PLAN_COLUMNS).orderBy(F.col("product_id"))


def restock_lead_time(spark, base_dir):
    """Per product: days of stock left at the forecast demand rate and the date it runs out,
    fewest days first, for ordering ahead of a stock-out."""
    days = read_table(spark, base_dir, "product_days")
    features = materialize(ops.seasonal_features(days))
    return ops.days_of_cover(ops.demand_forecast(features, ops.fit_demand(features)), days)


def promo_uplift(spark, base_dir):
    """How much more each product sells on promotion days than on ordinary days around them."""
    return ops.promo_uplift(read_table(spark, base_dir, "product_days"))


def restock_lead_time_by_supplier(spark, base_dir):
    """Per supplier: products that run out before new stock can arrive, and when to order next."""
    days = read_table(spark, base_dir, "product_days")
    features = materialize(ops.seasonal_features(days))
    forecast = ops.demand_forecast(features, ops.fit_demand(features))
    return ops.lead_time_by_supplier(forecast, days, read_table(spark, base_dir, "product_supply"))


def forecast_backtest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole forecast backtest: the seasonal model refitted at every month end, against repeating last week.

    Writes the errors of every origin and their means per product; returns the former.
    """
    out = out_dir or output_dir(spark, "forecast_backtest")
    write_parquet(ops.backtest_origins(ops.seasonal_features(read_table(spark, base_dir, "product_days"))), f"{out}/origins")
    origins = spark.read.parquet(f"{out}/origins")
    write_csv(origins.groupBy("product_id").agg(F.count("*").alias("origins"), F.avg("fit_mae").alias("fit_mae"),
                                                F.avg("naive_mae").alias("naive_mae")), f"{out}/products")
    return origins


def reorder_simulation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole what-if run: past demand replayed with three safety factors; writes and returns lost sales and stock held."""
    out = out_dir or output_dir(spark, "reorder_simulation")
    days, supply = (read_table(spark, base_dir, name) for name in ("product_days", "product_supply"))
    write_parquet(reorder_simulation(days, supply), f"{out}/products")
    return spark.read.parquet(f"{out}/products")
