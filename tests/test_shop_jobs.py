"""Ad attribution, joinable columns, the star schema and replayed reorders against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from merchlens.operators import recommendations
from merchlens.operators.advertising import campaign_report, credited_purchases
from merchlens.operators.relationships import relationships
from merchlens.operators.reorder_simulation import replay
from merchlens.plans import demand, orders
from merchlens.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1)


def test_purchases_go_to_the_last_recent_click(spark):
    pick = random.Random(1)
    clicks = [(pick.randrange(3), START + pick.randrange(900) * HOUR, i, pick.randrange(5), 1.5) for i in range(60)]
    sales = [(pick.randrange(4), START + pick.randrange(900) * HOUR, i, 10.0 if i % 9 else None) for i in range(200)]
    c = spark.createDataFrame(clicks, "user_id long, ts timestamp_ntz, event_id long, campaign long, cost double")
    p = spark.createDataFrame(sales, "user_id long, ts timestamp_ntz, sale long, value double")
    credited = credited_purchases(c, p, hours=48)
    want = {}
    for user, ts, sale, _ in sales:
        near = [(t, e, k) for u, t, e, k, _ in clicks if u == user and ts - 48 * HOUR <= t <= ts]
        want[sale] = max(near)[2] if near else None
    assert {r.sale: r.campaign for r in credited.collect()} == want
    report = {r.campaign: r for r in campaign_report(c, credited).collect()}
    assert set(report) == {k for *_, k, _ in clicks}
    for campaign, row in report.items():
        values = [v or 0 for *_, sale, v in sales if want[sale] == campaign]
        assert (row.purchases, row.revenue) == (len(values), sum(values))
        assert row.acos_pct == (100 * row.cost / row.revenue if row.revenue else None)


def test_joinable_columns_are_found_by_their_values(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (3, "")], "id long, tag string")
    b = spark.createDataFrame([(2, "X", 1.0), (2, "y", 2.0), (9, None, 1.0), (None, "", 1.0)], "`a.id` long, word string, v double")
    found = {tuple(r) for r in relationships({"a": a, "b": b, "none": a.limit(0)}).collect()}
    assert found == {("b", "a.id", "a", "id", 2, 1, 50.0, 1), ("b", "word", "a", "tag", 3, 2, 200 / 3, 1)}


def test_joinable_columns_of_odd_tables(spark):
    ids = spark.createDataFrame([(1, "1", None), (2, "2", None), (2, "2", None), (3, "", None)], "id long, code string, void string")
    uses = spark.createDataFrame([(1, "5"), (1, None), (None, None), (7, "1"), (7, "1"), (7, "")], "ref long, word string")
    found = relationships({"ids": ids, "uses": uses})
    # A task joins values one by one; it doesn't gather the columns that hold each.
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("uses", "ref", "ids", "id", 2, 1, 50.0, 2), ("uses", "word", "ids", "code", 3, 2, 200 / 3, 1)}
    assert relationships({"uses": uses, "same": uses}).isEmpty()  # no column is a key
    assert relationships({"ids": ids.limit(0), "uses": uses.limit(0)}).isEmpty()


def test_star_schema_loses_no_item_and_keeps_its_keys(spark, small_dir, data_root, scratch):
    facts = orders.star_schema_job(spark, small_dir, scratch)
    lines = read_table(spark, small_dir, "order_lines").distinct()
    customers, products = (spark.read.parquet(f"{scratch}/{name}") for name in ("customers", "products"))
    joined = facts.join(customers, "customer_key").join(products, "product_key")
    assert joined.count() == facts.count() == lines.count()
    total = F.sum(F.col("price").cast("decimal(20,4)"))
    assert facts.agg(total).first() == lines.agg(total).first()
    assert facts.join(customers.select("customer_key", F.col("customer_id").alias("member")), "customer_key").where(
        "member IS NOT NULL AND member <> customer_id").isEmpty()
    before = {r.customer_id: r.customer_key for r in customers.collect()}
    orders.star_schema_job(spark, os.path.join(data_root, "sf0.01"), scratch)
    after = {r.customer_id: r.customer_key for r in spark.read.parquet(f"{scratch}/customers").collect()}
    assert len(set(after.values())) == len(after) > len(before)
    assert all(after[member] == key for member, key in before.items() if member in after)


def plain_replay(wanted: list[int], lead: int, safety: int):
    """One product and safety factor, day by day."""
    def need(day):
        return math.ceil(safety * lead * sum(wanted[day - 6:day + 1]) / 700 - 1e-9)

    stock, due, lost, held = need(6), {}, [], []
    for day in range(7, len(wanted)):
        stock += due.pop(day, 0)
        lost.append(max(wanted[day] - stock, 0))
        stock -= wanted[day] - lost[-1]
        gap = need(day) - stock - sum(due.values())
        if gap > 0:
            due[day + lead] = gap
        held.append(stock)
    return sum(lost), sum(x > 0 for x in lost), sum(held)


def test_replayed_reorders_match_a_plain_replay():
    pick = random.Random(2)
    for lead, days in product((1, 3, 12), (8, 60)):
        wanted = [pick.choice((0, 3, 9, 40)) for _ in range(days)]
        got = replay(np.array(wanted), lead, np.array([100, 120, 150]))
        assert list(zip(*map(list, got))) == [plain_replay(wanted, lead, s) for s in (100, 120, 150)]


def test_simulation_covers_products_with_lead_time(spark, small_dir, scratch):
    rows = demand.reorder_simulation_job(spark, small_dir, scratch).toPandas()
    days = read_table(spark, small_dir, "product_days").distinct().groupBy("product_id").count().where("count > 7")
    supplied = days.join(read_table(spark, small_dir, "product_supply").where("lead_time_days >= 1"), "product_id")
    assert len(rows) == 3 * supplied.count() > 0 and not rows.duplicated(["product_id", "safety_pct"]).any()
    assert rows.groupby("safety_pct").mean_stock.mean().is_monotonic_increasing


def test_recommendations_are_the_same_in_any_blocks_and_parts(spark, monkeypatch):
    draw = random.Random(5)
    bought = {(draw.randrange(60), int(30 * draw.random() ** 2)) for _ in range(300)}
    monkeypatch.setattr(recommendations, "PART_PAIRS", 100)
    monkeypatch.setattr(recommendations, "BLOCK_ROWS", 50)
    rows = recommendations.recommend(spark.createDataFrame([*bought, *bought], "customer_id long, product_id long"),
                                     spark.range(2, 40).withColumnRenamed("id", "product_id"), most=4).collect()
    buyers = {p: {c for c, q in bought if q == p} for p in range(30)}
    expected = []
    for customer in {c for c, _ in bought}:
        own = [p for p in buyers if customer in buyers[p]]
        scores = {p: round(sum(len(buyers[q] & buyers[p]) / len(buyers[q]) for q in own), 9) for p in buyers if p not in own and p > 1}
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:4]
        expected += [(customer, i, p, -s) for i, (s, p) in enumerate(best, 1)]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_product_pairs_are_counted_where_they_are_made(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "COUNTED_PAIRS", 40)
    baskets = {1: [*range(12)], 2: [3, 4], 3: [4], 4: [11, 30]}
    bought = spark.createDataFrame([(c, p) for c, own in baskets.items() for p in own], "customer_id long, product_id long")
    shares = recommendations.also_bought(bought, spark.range(2, 40).withColumnRenamed("id", "other"))
    # Whole baskets are shuffled; their pairs, as many as the square of a basket, are not.
    assert shares._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    buyers = {p: {c for c, own in baskets.items() if p in own} for own in baskets.values() for p in own}
    expected = {(p, q): len(buyers[p] & buyers[q]) / len(buyers[p]) for p in buyers for q in buyers if q > 1 and buyers[p] & buyers[q]}
    assert sorted(map(tuple, shares.collect())) == sorted((*pair, share) for pair, share in expected.items())


def test_recommendations_from_odd_orders(spark):
    schema = "customer_id long, product_id long"
    orders = [(1, 5), (1, 5), (1, None), (None, 5), (None, 6), (2, 5), (2, 7), (2, 8), (2, 9), (3, None), (4, 9)]
    catalog = spark.createDataFrame([(7,), (7,), (9,), (None,), (5,)], "product_id long")
    found = recommendations.recommend(spark.createDataFrame(orders, schema), catalog)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 7, 0.5), (1, 2, 9, 0.5), (4, 1, 5, 0.5), (4, 2, 7, 0.5)]
    assert recommendations.recommend(spark.createDataFrame([], schema), catalog).isEmpty()
    assert recommendations.recommend(spark.createDataFrame(orders, schema), catalog.limit(0)).isEmpty()
