"""Every table-level query against its SQL statement run in DuckDB, on the smallest tables."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from merchlens.operators import anomaly, customers, demand, orders, rfm
from merchlens.plans import rfm as rfm_plans
from tests.conftest import duck_over


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime, np.datetime64)):
        v = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (np.integer, np.floating, np.bool_)):
        return v.item()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    def key(row):
        return tuple((0, "") if x is None else (1, str(x)) for x in row)

    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def test_approximate_buyers_within_tolerance(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    got = {r.month: (r.buyers, r.lines) for r in rfm_plans.approx_monthly_buyers(spark, folder).collect()}
    sql = ("SELECT strftime(invoice_ts, '%Y-%m') AS month, COUNT(DISTINCT customer_id) AS buyers, "
           "COUNT(*) AS lines FROM (" + rfm.INVOICE_DATE_PARSE_SQL + ") "
           "WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1")
    want = {m: (b, n) for m, b, n in duck_over(folder).execute(sql).fetchall()}
    assert set(got) == set(want)
    for month, (buyers, lines) in want.items():
        assert got[month][1] == lines
        if buyers < 100:
            assert got[month][0] == buyers
        else:
            assert abs(got[month][0] - buyers) <= 0.05 * buyers


def test_approximate_scores_stay_within_one_bin(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.customer_id: r for r in rfm_plans.rfm_scores(spark, folder).collect()}
    approx = {r.customer_id: r for r in rfm_plans.rfm_scores_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for cid, e in exact.items():
        a = approx[cid]
        assert a.f_score == e.f_score
        assert abs(a.r_score - e.r_score) <= 1 and abs(a.m_score - e.m_score) <= 1
        assert a.rfm_cell == f"{a.r_score}{a.f_score}"
