"""Jobs that learn from the past: backtests and churn."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from merchlens.operators import churn, demand
from merchlens.plans import customers
from merchlens.plans.rfm import load_parsed_invoices
from merchlens.sources.schemas import PRODUCT_DAYS


def _days(spark, products, n):
    rng = np.random.default_rng(3)
    start = dt.date(2023, 1, 10)
    return spark.createDataFrame([(start + dt.timedelta(days=i), p, int(20 + i / 50 + rng.integers(0, 9)), 5, 1.0, False)
                                  for p in range(products) for i in range(n + p)], PRODUCT_DAYS)


def test_backtest_refits_as_the_demand_fit_does(spark):
    features = demand.seasonal_features(_days(spark, 3, 420)).cache()
    origins = demand.backtest_origins(features).toPandas()
    assert set(origins.product_id) == {0, 1, 2} and (origins.n_train >= 365).all()
    assert all((d + dt.timedelta(days=1)).day == 1 for d in origins.origin_date)
    for n_train, rows in origins.groupby("n_train"):
        # The same fit with later rows cut off: the model holds the last 7 rows out.
        seen = features.where(F.col("t") < n_train + 7)
        fitted = demand.demand_fitted(seen, demand.fit_demand(seen)).where("split = 'test'")
        want = dict(fitted.groupBy("product_id").agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).collect())
        for row in rows.itertuples():
            assert abs(row.fit_mae - want[row.product_id]) < 1e-5
    actual = {(r.product_id, r.t): r.demand for r in features.collect()}
    for row in origins.itertuples():
        week = range(row.n_train, row.n_train + 7)
        naive = np.mean([abs(actual[row.product_id, t] - actual[row.product_id, t - 7]) for t in week])
        assert abs(row.naive_mae - naive) < 1e-6


def test_backtest_without_origins_is_empty(spark):
    assert demand.backtest_origins(demand.seasonal_features(_days(spark, 1, 300))).count() == 0


def test_churn_scores_rank_held_out_customers(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    scores = customers.churn_prediction_job(spark, folder, scratch).toPandas()
    assert not scores.duplicated(["as_of", "customer_id"]).any()
    assert scores.churn_probability.between(0, 1).all()
    past = scores[scores.churned.notna()]
    assert past.as_of.nunique() == 1 and scores[scores.churned.isna()].held_out.isna().all()
    held = past[past.held_out.astype(bool)]
    assert 0.1 < len(held) / len(past) < 0.3
    gone, stayed = (held[held.churned.astype(bool) == c].churn_probability.to_numpy() for c in (True, False))
    auc = (gone[:, None] > stayed[None, :]).mean()
    quality = spark.read.option("header", True).csv(f"{scratch}/quality").first()
    assert int(quality["customers"]) == len(held) and abs(float(quality["auc"]) - auc) < 0.01
    assert auc >= 0.7


def test_churn_uses_only_earlier_lines(spark, small_dir):
    parsed = load_parsed_invoices(spark, small_dir)
    cutoff = churn.churn_customers(parsed).where("churned IS NOT NULL").first().as_of
    now = parsed.agg(F.max("invoice_ts")).first()[0]
    # Later lines are reduced to one, which keeps the views where they are.
    early = parsed.where((F.col("invoice_ts") < F.lit(cutoff)) | (F.col("invoice_ts") == F.lit(now)))
    columns = ["customer_id", "recency", *churn.FEATURES]
    full, cut = (churn.churn_customers(p).where("churned IS NOT NULL").select(*columns) for p in (parsed, early))
    assert full.exceptAll(cut).isEmpty() and cut.exceptAll(full).isEmpty()
