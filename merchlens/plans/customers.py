"""Customer-level runs that draw on several tables or learn from the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.operators import churn
from merchlens.operators import customers as ops
from merchlens.operators.recommendations import recommend
from merchlens.plans.rfm import load_parsed_invoices
from merchlens.session import output_dir
from merchlens.sources.sinks import write_csv, write_parquet
from merchlens.sources.tables import read_tables


def customer_360_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole customer view: one row per customer over all tables, written and returned."""
    out = out_dir or output_dir(spark, "customer_360")
    tables = read_tables(spark, base_dir, "shoppers", "web_orders", "product_catalog", "order_headers", "order_lines")
    write_parquet(ops.customer_view(*tables, load_parsed_invoices(spark, base_dir)), f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def churn_prediction_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole churn run: who stops buying for 90 days, learnt from the past, tested and scored as of now.

    Writes the fitted model for later scoring, its quality on held-out customers and the
    scores; returns the scores as written.
    """
    out = out_dir or output_dir(spark, "churn_prediction")
    customers = churn.churn_customers(load_parsed_invoices(spark, base_dir))
    model = churn.fit_churn(customers)
    model.write().overwrite().save(f"{out}/model")
    write_parquet(churn.score_churn(model, customers), f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    write_csv(churn.holdout_quality(scores), f"{out}/quality")
    return scores


def product_recommendation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole recommendation run: ten products for every storefront customer, written and returned."""
    out = out_dir or output_dir(spark, "recommendations")
    write_parquet(recommend(*read_tables(spark, base_dir, "web_orders", "product_catalog")), f"{out}/products")
    return spark.read.parquet(f"{out}/products")
