"""Churn: which customers stop buying for a while, judged by what they did before.

Customers are looked at twice: at a cutoff in the past, where the outcome is known, and
now. Both times only earlier invoice lines count. A logistic model learns from the first
view and scores both; a fifth of the customers, chosen by a hash of their id, is held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.session import materialize

WINDOWS = (30, 90, 180, 365)
FEATURES = ["log_recency", "log_tenure", "log_invoices", "log_gap", "overdue", "log_spend", *[f"log_last_{d}" for d in WINDOWS]]


def churn_customers(parsed: DataFrame, days: int = 90) -> DataFrame:
    """One row per view (``as_of``) and customer with an earlier line: features and, at the cutoff, the outcome.

    now is the latest time of any line plus a day, and the cutoff ``days`` before it.
    ``churned`` tells that the customer bought nothing from the cutoff on (returns are no
    purchase); it is null now, as is ``held_out``.
    """
    now = parsed.agg((F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).alias("now"))
    views = F.array(F.struct((F.col("now") - F.expr(f"INTERVAL {days} DAY")).alias("as_of"), F.lit(True).alias("past")),
                    F.struct(F.col("now").alias("as_of"), F.lit(False).alias("past")))
    lines = (parsed.where("customer_id IS NOT NULL AND invoice_ts IS NOT NULL")
             .select("customer_id", "invoice_no", "invoice_ts", "quantity", (F.col("quantity") * F.col("unit_price")).alias("spend"))
             .crossJoin(F.broadcast(now)).select("*", F.inline(views)))
    before = F.col("invoice_ts") < F.col("as_of")
    age = F.expr("timestampdiff(DAY, invoice_ts, as_of)")
    bought = F.col("quantity") > 0
    # Lines of one invoice count as one purchase: first per invoice, then per customer.
    invoices = lines.groupBy("as_of", "past", "customer_id", "invoice_no").agg(
        F.min(F.when(before, age)).alias("recency"), F.max(F.when(before, age)).alias("oldest"),
        F.min(F.when(before & bought, age)).alias("bought"), F.sum(F.when(before, F.col("spend"))).alias("spend"),
        F.max(~before & bought).alias("later"))
    per = invoices.groupBy("as_of", "past", "customer_id").agg(
        F.min("recency").alias("recency"), F.max("oldest").alias("tenure"), F.count("bought").alias("invoices"),
        F.sum("spend").alias("spend"), F.max("later").alias("later"),
        *[F.count_if(F.col("bought") < d).alias(f"last_{d}") for d in WINDOWS]).where("recency IS NOT NULL")
    gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("invoices") - 1, F.lit(1))
    known = F.coalesce("later", F.lit(False))
    return per.select(
        "as_of", "customer_id", F.col("recency").cast("long").alias("recency"),
        F.when(F.col("past"), ~known).alias("churned"),
        F.when(F.col("past"), F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0).alias("held_out"),
        F.log1p("recency").alias("log_recency"), F.log1p("tenure").alias("log_tenure"), F.log1p("invoices").alias("log_invoices"),
        F.log1p(gap).alias("log_gap"), F.log1p(F.col("recency") / (gap + 1)).alias("overdue"),
        F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        *[F.log1p(f"last_{d}").alias(f"log_last_{d}") for d in WINDOWS])


def fit_churn(customers: DataFrame) -> PipelineModel:
    """The model learnt from the past outcomes of customers that are not held out."""
    train = materialize(customers.where("NOT held_out").withColumn("label", F.col("churned").cast("double")))
    if train.isEmpty():
        raise ValueError("no customer with a known outcome to learn from")
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=1e-4, maxIter=100)]).fit(train)


def score_churn(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``churn_probability`` of every row of ``churn_customers``."""
    return model.transform(customers).select(
        "as_of", "customer_id", "recency", "churned", "held_out", vector_to_array("probability")[1].alias("churn_probability"))


def holdout_quality(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """One row on the held-out customers: their number, share churned, mean probability, and ``auc``.

    ``auc`` is the share of pairs of a churned and a staying customer in which the churned
    one has the higher probability. It comes from counts in ``bins`` equal steps of the
    probability (pairs in one step count half), so no pair is formed.
    """
    held = scores.where("held_out").withColumn("bin", F.least(F.floor(F.col("churn_probability") * bins), F.lit(bins - 1)))
    counts = held.groupBy("bin").agg(F.count_if("churned").alias("gone"), F.count_if(~F.col("churned")).alias("stayed"),
                                     F.sum("churn_probability").alias("p"))
    steps = F.sort_array(F.collect_list(F.struct("bin", "gone", "stayed")))  # at most one entry a bin
    start = F.struct(F.lit(0.0).alias("below"), F.lit(0.0).alias("won"))
    won = F.aggregate(steps, start, lambda s, b: F.struct(
        (s["below"] + b["stayed"]).alias("below"), (s["won"] + b["gone"] * (s["below"] + b["stayed"] / 2.0)).alias("won")), lambda s: s["won"])
    customers = F.sum(F.col("gone") + F.col("stayed"))
    return counts.agg(customers.alias("customers"), F.try_divide(F.sum("gone"), customers).alias("churned_share"),
                      F.try_divide(F.sum("p"), customers).alias("mean_probability"),
                      F.try_divide(won, (F.sum("gone") * F.sum("stayed")).cast("double")).alias("auc"))
