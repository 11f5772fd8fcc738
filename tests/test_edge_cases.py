"""Small hand-built inputs with the awkward cases each operator must get right."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from merchlens.functions.dates import parse_datetime_strict, parse_datetime_text
from merchlens.operators import anomaly, competitors, demand, explore, orders, rfm, sales
from merchlens.operators.windows import ordinal_rank, quantile_bins, sliding_samples

D = dt.date


def test_date_parse_lenient_and_strict(spark):
    df = spark.createDataFrame([(" 2024-01-02 03:04:05 ",), ("31/12/2023 10:11",), ("2023-02-30 00:00:00",),
                                ("",), ("not recorded",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_datetime_text("s")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2023, 12, 31, 10, 11), None, None, None, None]
    with pytest.raises(Exception):
        df.select(parse_datetime_strict("s")).collect()
    ok = spark.createDataFrame([("2024-01-02 03:04:05",), (None,)], "s string")
    assert ok.select(parse_datetime_strict("s")).count() == 2


def test_sales_kpis_with_no_lines(spark):
    empty = spark.createDataFrame([], "order_id bigint, customer_id bigint, revenue double")
    row = sales.sales_kpis(empty).first()
    assert (row.revenue, row.orders, row.customers, row.revenue_per_order) == (0.0, 0, 0, 0.0)


def test_sales_lines_drop_unknown_products_and_keep_repeats(spark):
    orders_df = spark.createDataFrame(
        [(1, 10, 100, 2, D(2024, 1, 1), "DE"), (1, 10, 100, 2, D(2024, 1, 1), "DE"), (2, 11, 999, 1, D(2024, 1, 2), "FR")],
        "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, order_date date, country string")
    catalog = spark.createDataFrame([(100, "Mug", None, 5.0)],
                                    "product_id bigint, name string, category string, price double")
    lines = sales.sales_lines(orders_df, catalog)
    assert lines.count() == 2
    k = sales.sales_kpis(lines).first()
    assert (k.revenue, k.orders, k.customers, k.revenue_per_order) == (20.0, 1, 1, 20.0)
    assert sales.sales_by_category(lines).first().category is None


def _order_tables(spark):
    headers = spark.createDataFrame([
        (1, 7, D(2024, 1, 1), "delivered", D(2024, 1, 3)),     # one item, 2 days
        (2, 7, D(2024, 1, 5), "delivered", D(2024, 1, 15)),    # three items, 10 days
        (3, 999, D(2024, 1, 6), "delivered", D(2024, 1, 8)),   # unknown customer
        (4, 8, D(2024, 1, 7), "canceled", None),               # three cancelled items
        (5, 8, D(2024, 1, 9), "Delivered", None),              # stray spelling: neither
    ], "order_id bigint, customer_id bigint, order_date date, status string, delivery_date date")
    lines = spark.createDataFrame(
        [(1, 1, 100, 10.0, 1.0)] + [(10 + i, 2, 100, 10.0, 1.0) for i in range(3)]
        + [(20, 3, 100, 10.0, 1.0)] + [(30 + i, 4, 100, 10.0, None) for i in range(3)]
        + [(40, 5, 100, 10.0, 1.0)],
        "item_id bigint, order_id bigint, product_id bigint, price double, freight double")
    customers = spark.createDataFrame([(7, "x", "DE", "BE"), (8, "y", "DE", "SP")],
                                      "customer_id bigint, name string, country string, state string")
    catalog = spark.createDataFrame([(100, "Mug", "home", 10.0)],
                                    "product_id bigint, name string, category string, price double")
    return headers, lines, customers, catalog


def test_unknown_customer_counts_monthly_but_not_by_state(spark):
    headers, lines, customers, catalog = _order_tables(spark)
    monthly = orders.delivered_monthly(headers, lines).first()
    assert monthly.orders == 3 and monthly.revenue == pytest.approx(55.0)
    states = {r.state: r for r in orders.delivered_by_state(headers, lines, customers).collect()}
    assert set(states) == {"BE"}
    # Mean over item rows: (2 + 10 + 10 + 10) / 4 = 8.0, not the order mean 6.0.
    assert states["BE"].avg_delivery_days == 8.0
    detail = orders.order_detail(headers, lines, catalog, customers)
    assert detail.where("order_id = 3").count() == 0


def test_cancel_rates_by_orders_and_by_items(spark):
    headers = spark.createDataFrame([(1, 7, D(2024, 1, 1), "canceled", None), (2, 8, D(2024, 1, 2), "delivered", None)],
                                    "order_id bigint, customer_id bigint, order_date date, status string, delivery_date date")
    lines = spark.createDataFrame([(1, 1, 100, 1.0, 0.1), (2, 1, 100, 1.0, 0.1), (3, 1, 100, 1.0, 0.1),
                                   (4, 2, 100, 1.0, 0.1)],
                                  "item_id bigint, order_id bigint, product_id bigint, price double, freight double")
    customers = spark.createDataFrame([(7, "SP"), (8, "BE")], "customer_id bigint, state string")
    catalog = spark.createDataFrame([(100, "home")], "product_id bigint, category string")
    assert orders.cancellation_monthly(headers).first().cancel_rate == 50.0
    k = orders.order_kpis(orders.order_detail(headers, lines, catalog, customers)).first()
    assert k.cancelled_item_pct == 75.0
    assert k.one_time_pct == 100.0


def test_retention_ignores_repeated_rows_of_one_order(spark):
    headers = spark.createDataFrame([(1, 7, D(2024, 1, 1), "delivered", None)] * 2
                                    + [(2, 8, D(2024, 1, 1), "delivered", None), (3, 8, D(2024, 2, 1), "delivered", None)],
                                    "order_id bigint, customer_id bigint, order_date date, status string, delivery_date date")
    r = orders.retention(headers).first()
    assert (r.total_customers, r.repeat_customers) == (2, 1)
    empty = headers.where("false")
    r = orders.retention(empty).first()
    assert (r.total_customers, r.repeat_customers) == (0, 0)


def test_quintile_bins_follow_quantile_edges_not_ntile(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 8)], "id bigint, v double")
    got = [r.b for r in quantile_bins(df, "v", "b").orderBy("id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    expected = pd.qcut(pd.Series(range(1, 8)), 5, labels=False) + 1
    assert got == list(expected)


def test_quintile_bins_fail_on_repeated_edges(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 2, 3])], "id bigint, v double")
    with pytest.raises(Exception):
        quantile_bins(df, "v", "b").collect()
    allowed = quantile_bins(df, "v", "b", duplicates="allow").collect()
    assert len(allowed) == 7


def test_quintile_bins_match_pandas_on_random_data(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.gamma(2.0, 50.0, size=997), 2)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id bigint, v double").repartition(13)
    got = [r.b for r in quantile_bins(df, "v", "b").orderBy("id").collect()]
    assert got == list(pd.qcut(pd.Series(values), 5, labels=False) + 1)


def test_ordinal_rank_is_global_across_partitions(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 5, size=500)  # heavy ties: the tie-break decides
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(vals)], "id bigint, v bigint").repartition(11)
    got = {r.id: r.rank for r in ordinal_rank(df, ["v", "id"]).collect()}
    order = sorted(range(len(vals)), key=lambda i: (vals[i], i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}


def test_frequency_scores_split_ties_by_customer_id(spark):
    feats = spark.createDataFrame([(i, 10, 3, 100.0 + i) for i in range(1, 11)],
                                  "customer_id bigint, recency bigint, frequency bigint, monetary double")
    from merchlens.operators.windows import rank_score
    got = [r.f for r in rank_score(feats, ["frequency", "customer_id"], "f").orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_recency_counts_whole_days(spark):
    inv = spark.createDataFrame([("1", 1, "2024-01-01 23:00:00", 1, 1.0, "DE"),
                                 ("2", None, "2024-01-02 01:00:00", 1, 1.0, "DE")],
                                "invoice_no string, customer_id bigint, invoice_date string, quantity bigint, unit_price double, country string")
    f = rfm.rfm_features(rfm.parse_invoice_dates(inv)).first()
    # Snapshot = 3 January 01:00; 26 hours after the purchase is 1 whole day.
    assert f.customer_id == 1 and f.recency == 1


def test_returns_count_as_their_own_invoices(spark):
    inv = spark.createDataFrame([("100", 1, "2024-01-01 10:00:00", 2, 5.0, "DE"),
                                 ("100", 1, "2024-01-01 10:00:00", 2, 5.0, "DE"),
                                 ("C100", 1, "2024-01-02 10:00:00", -1, 5.0, "DE")],
                                "invoice_no string, customer_id bigint, invoice_date string, quantity bigint, unit_price double, country string")
    f = rfm.rfm_features(rfm.parse_invoice_dates(inv)).first()
    assert (f.frequency, f.monetary) == (2, 15.0)


def test_segment_rules_first_match_wins(spark):
    scores = spark.createDataFrame([(1, 4, 4, 4), (2, 5, 5, 3), (3, 2, 2, 5), (4, 1, 5, 5), (5, 5, 5, 1), (6, 3, 2, 5)],
                                   "customer_id bigint, r_score int, f_score int, m_score int")
    got = [r.s for r in scores.select(rfm.segment_label("r_score", "f_score", "m_score").alias("s"))
           .collect()]
    assert got == ["Champions", "Loyal", "Hibernating", "At Risk", "New", "Potential"]
    assert set(got) == set(rfm.SEGMENTS)


def test_grid_segments_cover_all_cells(spark):
    cells = spark.createDataFrame([(f"{r}{f}",) for r in range(1, 6) for f in range(1, 6)], "rfm_cell string")
    got = {r.rfm_cell: r.g for r in cells.select("rfm_cell", rfm.grid_segment_label().alias("g")).collect()}
    assert got["12"] == "Hibernating" and got["24"] == "At Risk" and got["15"] == "Can't Lose"
    assert got["32"] == "About to Sleep" and got["33"] == "Potential Loyal" and got["34"] == got["45"] == "Loyal"
    assert got["41"] == "New" and got["51"] == "New" and got["53"] == "Potential" and got["55"] == "Champions"
    assert len(set(got.values())) == 9


def test_least_squares_matches_numpy_and_min_norm(spark):
    rng = np.random.default_rng(11)
    rows = []
    for key, n in [(1, 60), (2, 2), (3, 1)]:
        t = np.arange(n, dtype=float)
        s, c = np.sin(t / 9), np.cos(t / 9)
        y = 5 + 0.3 * t + 2 * s - c + rng.normal(0, 0.1, n)
        rows += [(key, float(a), float(b), float(d), float(e)) for a, b, d, e in zip(t, s, c, y)]
    df = spark.createDataFrame(rows, "k bigint, t double, s double, c double, y double")
    fit = {r.k: r for r in demand.least_squares_by_key(df, "k", "y", ["t", "s", "c"]).collect()}
    for key in (1, 2, 3):
        sub = [r for r in rows if r[0] == key]
        x = np.array([[1.0, r[1], r[2], r[3]] for r in sub])
        y = np.array([r[4] for r in sub])
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        got = np.array([fit[key][f"beta{i}"] for i in range(4)])
        assert np.allclose(got, want, rtol=1e-6, atol=1e-6), (key, got, want)


def test_noise_free_seasonal_series_is_recovered(spark):
    start = D(2023, 1, 1)
    days = [(start + dt.timedelta(days=i), 1, 0, 10, 1.0, False) for i in range(400)]
    rows = []
    for d, pid, _, inv, price, promo in days:
        doy = d.timetuple().tm_yday
        t = (d - start).days
        rows.append((d, pid, 0, inv, price, promo, 50 + 0.5 * t + 8 * math.sin(2 * math.pi * doy / 365)))
    df = spark.createDataFrame([(r[0], r[1], int(round(r[6] * 1000)), r[3], r[4], r[5]) for r in rows],
                               "date date, product_id bigint, demand bigint, inventory bigint, price double, promo boolean")
    feats = demand.seasonal_features(df)
    fit = demand.fit_demand(feats).first()
    assert fit.b_t == pytest.approx(500.0, rel=1e-3) and fit.b_sin == pytest.approx(8000.0, rel=1e-3)
    mape = demand.demand_mape(demand.demand_fitted(feats, demand.fit_demand(feats))).first().mape
    assert mape == 0.0


def test_reorder_compares_unrounded_expectation(spark):
    forecast = spark.createDataFrame([(1, 100.3 / 1.2), (2, 50.0)], "product_id bigint, predicted double")
    inventory = spark.createDataFrame([(1, 100), (2, None)], "product_id bigint, inventory bigint")
    mape = spark.createDataFrame([(1, 5.0), (2, 6.0)], "product_id bigint, mape double")
    rows = {r.product_id: r for r in demand.reorder_plan(forecast, inventory, mape).collect()}
    assert rows[1].reorder is True and rows[1].reorder_qty == 0 and rows[1].expected_demand == 100.0
    assert rows[2].reorder is None and rows[2].reorder_qty is None


def test_sliding_sample_counts(spark):
    rows = []
    for pid, n in [(1, 36), (2, 37), (3, 40)]:
        rows += [(pid, D(2024, 1, 1) + dt.timedelta(days=i), i) for i in range(n)]
    df = spark.createDataFrame(rows, "product_id bigint, date date, demand bigint")
    got = {r.product_id: r["count"] for r in sliding_samples(df, ["product_id"], "date", "demand")
           .groupBy("product_id").count().collect()}
    assert got.get(1, 0) == 0 and got[2] == 1 and got[3] == 4
    s = sliding_samples(df, ["product_id"], "date", "demand").where("product_id = 2").first()
    assert s.inputs == list(range(30)) and s.targets == list(range(30, 37))


def _kpi(spark, revenues):
    start = D(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), float(v), 1, 1, dt.datetime(2024, 6, 1)) for i, v in enumerate(revenues)]
    return spark.createDataFrame(rows, "shop_id bigint, date date, revenue double, orders bigint, traffic bigint, "
                                       "loaded_at timestamp_ntz")


def test_zscore_short_and_constant_windows(spark):
    scored = anomaly.zscore_anomalies(_kpi(spark, [100.0] * 12)).orderBy("date").collect()
    assert all(r.z_score is None and r.anomaly == 0 for r in scored)


def test_zscore_spike_after_flat_window(spark):
    scored = anomaly.zscore_anomalies(_kpi(spark, [100.0] * 29 + [200.0])).orderBy("date").collect()
    assert scored[-1].z_score == 5.29 and scored[-1].anomaly == 1
    assert abs(scored[-1].z_score) <= 29 / math.sqrt(30) + 1e-9


def test_restatement_keeps_latest_load(spark):
    rows = [(1, D(2024, 1, 1), 10.0, 1, None, dt.datetime(2024, 1, 2, 9)),
            (1, D(2024, 1, 1), 12.0, 1, 5, dt.datetime(2024, 1, 20, 9)),
            (1, D(2024, 1, 2), 11.0, 1, 5, dt.datetime(2024, 1, 3, 9))]
    df = spark.createDataFrame(rows, "shop_id bigint, date date, revenue double, orders bigint, traffic bigint, "
                                     "loaded_at timestamp_ntz")
    got = {r.date: r.revenue for r in anomaly.kpi_restatement_merge(df).collect()}
    assert got == {D(2024, 1, 1): 12.0, D(2024, 1, 2): 11.0}


def test_stored_upsert_is_order_free_and_idempotent(spark, scratch):
    from merchlens.sources.schemas import KPI_DAILY
    from merchlens.sources.stored import read_stored, upsert_latest
    rows = [(1, D(2024, 1, 1), 10.0, 1, None, dt.datetime(2024, 1, 2, 9)),
            (1, D(2024, 1, 1), 12.0, 1, 5, dt.datetime(2024, 1, 20, 9)),
            (2, D(2024, 1, 1), 7.0, 1, 5, dt.datetime(2024, 1, 3, 9))]
    df = spark.createDataFrame(rows, KPI_DAILY)
    path = f"{scratch}/current"
    upsert_latest(spark, path, df.where("revenue = 12.0"), ["shop_id", "date"], "loaded_at", KPI_DAILY, version=1)
    upsert_latest(spark, path, df.where("revenue <> 12.0"), ["shop_id", "date"], "loaded_at", KPI_DAILY, version=2)
    upsert_latest(spark, path, df.where("revenue <> 12.0"), ["shop_id", "date"], "loaded_at", KPI_DAILY, version=2)
    got = {(r.shop_id, r.revenue) for r in read_stored(spark, path, KPI_DAILY).collect()}
    assert got == {(1, 12.0), (2, 7.0)}


def test_market_share_on_a_shared_last_date(spark):
    rows = [(D(2024, 1, 1), "A", "a", 100, 1.0, 1, 4.0), (D(2024, 1, 1), "B", "b", 300, 1.0, 1, 4.0),
            (D(2024, 1, 1), "B", "b", 300, 1.0, 1, 4.0)]
    df = spark.createDataFrame(rows, "date date, asin string, name string, bsr bigint, price double, "
                                     "reviews bigint, rating double")
    got = {r.asin: r.share_pct for r in competitors.market_share(df).collect()}
    assert got == {"A": 75.0, "B": 25.0}


def test_growth_is_null_from_zero_or_missing(spark):
    rows = [(D(2024, 1, 1), "A", "a", 100, None, 0, 4.0), (D(2024, 1, 5), "A", "a", 90, 12.0, 10, 4.0)]
    df = spark.createDataFrame(rows, "date date, asin string, name string, bsr bigint, price double, "
                                     "reviews bigint, rating double")
    g = competitors.listing_growth(competitors.listing_endpoints(df)).first()
    assert g.price_change_pct is None and g.review_growth_pct is None


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, None, 1.0), (3.0, 6.0, 2.0), (4.0, 8.0, 3.0), (5.0, 5.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in explore.correlation_matrix(df).collect()}
    pdf = pd.DataFrame({"a": [1, 2, 3, 4, 5], "b": [2, None, 6, 8, 5], "c": [None, 1, 2, 3, 5]}, dtype=float)
    want = pdf.corr()
    for (a, b), v in got.items():
        assert v == pytest.approx(want.loc[a, b]), (a, b)
    assert len(got) == 9 and got[("a", "a")] == 1.0


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,), (None,)], "x double")
    rows = explore.histogram(df, "x", bins=20).collect()
    assert len(rows) == 20 and rows[0]["count"] == 2 and rows[-1]["count"] == 1
    assert sum(r["count"] for r in rows) == 3 and rows[-1].bin_end == 10.0
    one = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert explore.histogram(one, "x").where("bin = 1").first()["count"] == 2


def test_box_stats_match_pandas(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, y double")
    r = explore.box_stats(df, "g", "y").first()
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    assert (r.q1, r.median, r.q3) == (q1, s.median(), q3)
    assert r.upper_whisker == 4.0 and r.outliers == 1 and r.lower_whisker == 1.0


def test_profile_counts_nulls_not_empty_text(spark):
    df = spark.createDataFrame([("a", 1), ("", None), (None, 1)], "s string, n bigint")
    rows = {r.column: r for r in explore.profile_table(df).collect()}
    assert rows["s"].missing_pct == 33.3 and rows["s"].distinct_values == 2 and rows["s"].type == "string"
    assert rows["n"].type == "bigint" and rows["n"].rows == 3
    approx = {r.column: r for r in explore.profile_table(df, approx_rsd=0.01).collect()}
    assert approx["s"].distinct_values == 2 and approx["s"].missing_pct == 33.3


def test_conform_upload_names_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 1, "2024-01-01")],
                               "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, order_date string")
    with pytest.raises(ValueError, match="country"):
        sales.conform_sales_upload(df)
    ok = spark.createDataFrame([(1, 2, 3, 2, "2024-01-01", "DE", 4.5), (2, 2, 3, 1, "bad", "DE", None)],
                               "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
                               "order_date string, country string, price double")
    rows = sales.conform_sales_upload(ok).orderBy("order_id").collect()
    assert rows[0].category == "uncategorised" and rows[0].product_label == "3" and rows[0].revenue == 9.0
    assert rows[1].order_date is None and rows[1].revenue is None


def test_lstm_gradients_match_finite_differences():
    from merchlens.operators.sequence import TinyLSTM
    rng = np.random.default_rng(0)
    model = TinyLSTM(4, 2, seed=1)
    x, y = rng.normal(size=(3, 5)), rng.normal(size=(3, 2))
    _, grads = model.gradients(x, y)
    for p, g in zip(model.params(), grads):
        idx = tuple(rng.integers(0, s) for s in p.shape)
        old = p[idx]
        p[idx] = old + 1e-6
        up = model.gradients(x, y)[0]
        p[idx] = old - 1e-6
        down = model.gradients(x, y)[0]
        p[idx] = old
        assert (up - down) / 2e-6 == pytest.approx(g[idx], rel=1e-4, abs=1e-8)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    from merchlens.sources.sinks import read_csv_folder, write_csv
    # Made-up catalog rows with commas, quotes, line breaks, accents and padding.
    rows = [(1, ' a, "quoted" \n name ', "cat", 1.1), (2, None, None, None), (3, "Crème – brûlée", "x ", 0.30000000000000004)]
    schema = "product_id bigint, name string, category string, price double"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/out")
    write_csv(df, f"{scratch}/out")  # a second write replaces the first
    back = sorted(read_csv_folder(spark, f"{scratch}/out", schema).collect())
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])


def test_tables_keep_their_names(spark):
    from merchlens.sources.catalog import list_tables, quoted, register_tables, run_sql, scan_table
    long = "x" * 63
    names = ["orders 2024 (1).csv", long + "a", long + "b", "a`b"]
    assert register_tables(spark, {n: spark.range(i + 1) for i, n in enumerate(names)}) == names
    assert set(names) <= set(list_tables(spark))
    assert [run_sql(spark, f"SELECT * FROM {quoted(n)}").count() for n in names] == [1, 2, 3, 4]
    assert [r.id for r in scan_table(spark, long + "b", limit=2, order_by=["id"]).collect()] == [0, 1]
    for clash in ({"a": spark.range(1), "A": spark.range(1)}, {"": spark.range(1)}):
        with pytest.raises(ValueError):
            register_tables(spark, clash)


def test_ranks_hold_on_many_rows_with_other_columns(spark):
    """Two sorts of the same rows may split differently; ranks must come from one."""
    from merchlens.operators.windows import ordinal_rank
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        n = 1_500_000
        rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("a"),
                                     F.repeat(F.lit("text "), 8).alias("b"))
        ranked = ordinal_rank(rows, ["v"])
        assert ranked.agg(F.count("*"), F.count_if(F.col("rank") != F.col("v") + 1)).first()[:] == (n, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_failed_write_keeps_the_earlier_output(spark, scratch):
    from merchlens.sources.sinks import write_parquet
    write_parquet(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception, match="stop here"):
        write_parquet(spark.range(3).select(F.when(F.col("id") > 1, F.raise_error(F.lit("stop here"))).otherwise("x").alias("x")),
                      f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3



def test_generic_preparation_steps(spark):
    from merchlens.operators.prepare import distinct_values, filter_equals, filter_members, line_amounts
    df = spark.createDataFrame([(1, "a", 2.0, None), (2, "b", 3.0, 1.0), (3, None, 4.0, 0.5)],
                               "id bigint, cat string, price double, freight double")
    assert [r.amount for r in line_amounts(df).orderBy("id").collect()] == [None, 4.0, 4.5]
    assert [r.amount for r in line_amounts(df.drop("freight")).orderBy("id").collect()] == [2.0, 3.0, 4.0]
    assert filter_equals(df, "cat", "a").count() == 1 and filter_equals(df, "cat").count() == 3
    assert filter_members(df, "id", []).count() == 3 and filter_members(df, "id", [1, 3]).count() == 2
    assert filter_members(df, "cat", spark.createDataFrame([("b",)], "v string")).count() == 1
    assert [r.cat for r in distinct_values(df, "cat", 1).collect()] == ["a"]


def test_endpoints_share_and_scatter(spark):
    from merchlens.operators.explore import scatter_points
    from merchlens.operators.windows import series_endpoints, share_of_total
    df = spark.createDataFrame([("x", 1, None), ("x", 2, 5.0), ("y", 1, 3.0)], "k string, t bigint, v double")
    ends = {r.k: r for r in series_endpoints(df, ["k"], "t").collect()}
    assert ends["x"].first.v is None and ends["x"].last.v == 5.0
    shares = {r.k: r.share_pct for r in share_of_total(df, "k", "v").collect()}
    assert shares == {"x": 62.5, "y": 37.5}
    a = [tuple(r) for r in scatter_points(df, "t", "v", key=["k", "t"], limit=2).collect()]
    b = [tuple(r) for r in scatter_points(df.repartition(3), "t", "v", key=["k", "t"], limit=2).collect()]
    assert a == b and len(a) == 2


def test_grouped_quantiles_match_pandas_with_a_hot_group(spark):
    from merchlens.operators.windows import grouped_quantiles
    rng = np.random.default_rng(9)
    # One group holds most rows, as a hot key would.
    rows = [("hot", float(v)) for v in rng.normal(100, 20, 3000)] + \
           [(g, float(v)) for g in ("a", "b") for v in rng.normal(10, 2, 25)] + [("c", 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    got = {r.g: (r.n, r.quantiles) for r in grouped_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        want = part["v"].quantile([0.25, 0.5, 0.75]).tolist()
        assert got[g][0] == len(part)
        assert np.allclose(got[g][1], want, rtol=1e-12, atol=1e-12), g


def test_rfm_job_writes_nothing_when_edges_repeat(spark, scratch):
    import os
    from merchlens.plans.rfm import rfm_segmentation_job
    from merchlens.sources.schemas import INVOICES
    # Made-up invoices where every customer spends the same: monetary edges repeat.
    rows = [(str(i), i, f"2024-01-{1 + i % 9:02d} 10:00:00", 1, 5.0, "DE") for i in range(1, 30)]
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, INVOICES).write.parquet(f"{folder}/invoices.parquet")
    with pytest.raises(Exception):
        rfm_segmentation_job(spark, folder, out_dir=f"{scratch}/out")
    written = [f for f in os.listdir(f"{scratch}/out")] if os.path.exists(f"{scratch}/out") else []
    assert not any(os.path.exists(f"{scratch}/out/{d}/_SUCCESS") for d in written)


def test_days_of_cover(spark):
    fc = spark.createDataFrame([(1, s, 10.0) for s in range(1, 8)] + [(2, s, -1.0) for s in range(1, 8)]
                               + [(3, s, 1e-12) for s in range(1, 8)],
                               "product_id bigint, step int, predicted double")
    days = spark.createDataFrame([(D(2024, 1, 1), 1, 5, 25, 1.0, False), (D(2024, 1, 2), 1, 5, 35, 1.0, False),
                                  (D(2024, 1, 2), 2, 5, 9, 1.0, False), (D(2024, 1, 2), 3, 0, 9, 1.0, False)],
                                 "date date, product_id bigint, demand bigint, inventory bigint, price double, promo boolean")
    got = {r.product_id: r for r in demand.days_of_cover(fc, days).collect()}
    assert got[1].days_of_cover == 3.5 and got[1].stockout_date == D(2024, 1, 5)
    assert got[2].days_of_cover is None and got[2].daily_demand == 0.0
    assert got[3].days_of_cover > 1e12 and got[3].stockout_date is None


def test_approximate_grouped_quantiles_are_close(spark):
    from merchlens.operators.windows import grouped_quantiles
    rng = np.random.default_rng(12)
    rows = [("g", float(v)) for v in rng.normal(50, 10, 5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    exact = grouped_quantiles(df, ["g"], "v", (0.25, 0.75)).first().quantiles
    approx = grouped_quantiles(df, ["g"], "v", (0.25, 0.75), approx_accuracy=1000).first().quantiles
    values = np.sort([v for _, v in rows])
    for e, a in zip(exact, approx):
        # Within 0.1% of the rank range (1/accuracy) of the exact value.
        assert abs(np.searchsorted(values, a) - np.searchsorted(values, e)) <= 0.001 * len(values) + 1
