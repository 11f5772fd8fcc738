"""Whole jobs write committed outputs a reader can use directly."""

from __future__ import annotations

import glob
import os

from merchlens.plans import anomaly, competitors, demand, orders, rfm, sales


def _committed(folder):
    return os.path.exists(os.path.join(folder, "_SUCCESS"))


def _header(folder):
    with open(sorted(glob.glob(os.path.join(folder, "part-*.csv")))[0], encoding="utf-8") as fh:
        return fh.readline().strip()


def test_job_outputs(spark, small_dir, scratch):
    out = {name: os.path.join(scratch, name) for name in
           ("sales", "bi", "rfm", "kpi", "competitors", "replenishment")}
    assert sales.sales_dashboard_job(spark, small_dir, out["sales"]).count() == 1
    assert orders.bi_export_job(spark, small_dir, out["bi"]).count() == 1
    assert rfm.rfm_segmentation_job(spark, small_dir, out["rfm"]).count() > 0
    assert anomaly.kpi_anomaly_job(spark, small_dir, out["kpi"]).count() > 0
    assert competitors.competitor_report_job(spark, small_dir, out["competitors"]).count() > 0
    assert demand.replenishment_job(spark, small_dir, out["replenishment"]).count() > 0

    for name in ("sales_lines", "monthly", "by_category", "by_country", "top_products", "top_countries"):
        assert _committed(os.path.join(out["sales"], name)), name
    for name in ("monthly_revenue", "category_sales", "state_sales", "retention", "cancellation", "order_detail"):
        assert _committed(os.path.join(out["bi"], name)), name
    assert _header(os.path.join(out["bi"], "monthly_revenue")) == "month,revenue,orders"
    assert _header(os.path.join(out["rfm"], "segment_summary")) == "segment,customers,revenue,revenue_share"
    assert _committed(os.path.join(out["rfm"], "date_quality"))
    assert _committed(os.path.join(out["kpi"], "scored")) and _committed(os.path.join(out["kpi"], "anomalies"))
    assert _header(os.path.join(out["competitors"], "trends")) == "asin,date,bsr,price"

    report = "".join(open(f, encoding="utf-8").read()
                     for f in sorted(glob.glob(os.path.join(out["replenishment"], "report", "part-*"))))
    lines = report.splitlines()
    assert lines[0] == "Replenishment recommendations" and lines[1] == "=" * 30
    assert all(line.startswith("Product ") and line.endswith(" units") for line in lines[2:])
