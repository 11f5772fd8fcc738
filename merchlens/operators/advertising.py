"""Advertising: which ad click led to a purchase, and what every campaign costs and earns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import percent


def credited_purchases(clicks: DataFrame, purchases: DataFrame, hours: int = 168) -> DataFrame:
    """``purchases`` (user_id, ts and more) with the ``campaign`` of the user's last click, if recent enough.

    ``clicks`` has user_id, ts, event_id and campaign. The click may be at most ``hours``
    old; of clicks at one time, the largest event_id counts, then the largest campaign.
    Time is cut into stretches of that length, and a click is looked for in its own and the
    next one. So one task never needs more than two stretches of a user, however active.
    """
    stretch = F.floor(F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', ts)") / (hours * 3600))
    click = F.struct("ts", "event_id", "campaign").alias("click")
    purchase = F.struct(*[F.col(f"`{c}`") for c in purchases.columns]).alias("purchase")
    events = (clicks.select("user_id", "ts", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), click)
              .unionByName(purchases.select("user_id", "ts", stretch.alias("stretch"), purchase), allowMissingColumns=True))
    # The default frame of an ordered window takes in all rows of the same time.
    last = F.max("click").over(Window.partitionBy("user_id", "stretch").orderBy("ts"))
    found = events.withColumn("last", last).where("purchase IS NOT NULL")
    recent = F.col("ts") <= F.col("last.ts") + F.expr(f"INTERVAL {hours} HOUR")
    return found.select("purchase.*", F.when(recent, F.col("last.campaign")).alias("campaign"))


def campaign_report(clicks: DataFrame, credited: DataFrame) -> DataFrame:
    """Per campaign with a click: clicks, cost, credited purchases, revenue, conversion and cost of sales in percent."""
    cost = clicks.groupBy("campaign").agg(F.count("*").alias("clicks"), F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"))
    sales = credited.where("campaign IS NOT NULL").groupBy("campaign").agg(
        F.count("*").alias("purchases"), F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"))
    return (cost.join(sales, "campaign", "left").na.fill(0, ["purchases", "revenue"])
            .withColumn("conversion_pct", percent(F.col("purchases"), F.col("clicks")))
            .withColumn("acos_pct", percent(F.col("cost"), F.col("revenue"))))
