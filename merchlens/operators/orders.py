"""Fulfilment orders: delivered revenue, delivery times, retention, cancellations, BI tables.

Status values are matched exactly: 'delivered' and 'canceled'. Other spellings count
as neither, as a reporting pipeline over raw exports would. Each report joins only the
tables it needs: the customer join drops orders of unknown customers, so deriving the
monthly figures from the fully joined detail table would silently lose revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.columns import month_text, percent, round_half_up
from merchlens.session import materialize

DELIVERED = "delivered"
CANCELED = "canceled"


def _delivered_items(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered orders inner-joined to their items (filter pushed to the header scan)."""
    delivered = headers.where(F.col("status") == DELIVERED).select(
        "order_id", "customer_id", "order_date", "delivery_date")
    items = lines.select("order_id", "product_id", "price", "freight")
    return delivered.join(items, "order_id", "inner")


def delivered_monthly(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered price + freight and distinct delivered orders per 'YYYY-MM' month."""
    return (_delivered_items(headers, lines)
            .groupBy(month_text("order_date").alias("month"))
            .agg(F.sum(F.col("price") + F.col("freight")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"))
            .orderBy("month"))


def delivered_by_category(headers: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered revenue with freight and product revenue without it, per catalog category."""
    joined = _delivered_items(headers, lines).join(
        catalog.select("product_id", "category"), "product_id", "inner")
    return (joined.groupBy("category")
            .agg(F.sum(F.col("price") + F.col("freight")).alias("revenue"),
                 F.sum("price").alias("product_revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


def delivered_by_state(headers: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered revenue, distinct orders and mean delivery days per customer state.

    The mean is over joined item rows, not orders, rounded to 1 decimal half away from zero.
    """
    joined = _delivered_items(headers, lines).join(
        customers.select("customer_id", "state"), "customer_id", "inner")
    days = F.datediff("delivery_date", "order_date")
    return (joined.groupBy("state")
            .agg(F.sum(F.col("price") + F.col("freight")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 round_half_up(F.avg(days), 1).alias("avg_delivery_days"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("state")))


def _delivered_orders_per_customer(headers: DataFrame) -> DataFrame:
    return (headers.where(F.col("status") == DELIVERED)
            .groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders")))


def retention(headers: DataFrame) -> DataFrame:
    """One row: customers with a delivered order, and how many have more than one."""
    return _delivered_orders_per_customer(headers).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"))


def repeat_customers(headers: DataFrame) -> DataFrame:
    """Customers with more than one distinct delivered order, most orders first."""
    return (_delivered_orders_per_customer(headers).where(F.col("orders") > 1)
            .orderBy(F.desc("orders"), F.asc("customer_id")))


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Per month of first delivered order and months since: the cohort's customers who have one then."""
    months = (headers.where(F.col("status") == DELIVERED)
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort").cast("int")
    active = months.join(first, "customer_id").groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("customers"))
    return active.join(F.broadcast(sizes), "cohort").select(  # one row a month
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", "customers", "cohort_size",
        (100.0 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their shares of each product's orders and the lift.

    The pairs of one order number its products squared, and orders are small.
    """
    items = materialize(lines.select("order_id", "product_id").where("product_id IS NOT NULL").distinct())
    total = items.agg(F.count_distinct("order_id").alias("all_orders"))
    each = items.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (items.withColumnRenamed("product_id", "product_a").join(items.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    counted = (pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
               .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
               .crossJoin(F.broadcast(total)))
    return counted.select("product_a", "product_b", "orders", (F.col("orders") / F.col("n_a")).alias("share_of_a"),
                          (F.col("orders") / F.col("n_b")).alias("share_of_b"),
                          (F.col("orders").cast("double") * F.col("all_orders") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def cancellation_monthly(headers: DataFrame) -> DataFrame:
    """Per month: 'canceled' rows, all rows, and the percentage to 2 decimals."""
    canceled = F.count_if(F.col("status") == CANCELED)
    total = F.count(F.lit(1))
    return (headers.groupBy(month_text("order_date").alias("month"))
            .agg(canceled.alias("canceled"), total.alias("total"),
                 round_half_up(percent(canceled, total), 2).alias("cancel_rate"))
            .orderBy("month"))


def order_detail(headers: DataFrame, lines: DataFrame, catalog: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Flat item-level table for BI: every status, inner joins to catalog and customers."""
    return (headers.join(lines.select("order_id", "product_id", "price", "freight"), "order_id")
            .join(catalog.select("product_id", "category"), "product_id")
            .join(customers.select("customer_id", "state"), "customer_id")
            .select("order_id", "customer_id", "state", "order_date", "status", "category",
                    "price", "freight", (F.col("price") + F.col("freight")).alias("total")))


def order_kpis(detail: DataFrame) -> DataFrame:
    """Dashboard figures over item rows.

    Delivered revenue (sum of ``total``) and distinct delivered orders; the share of
    customers with exactly one order of any status; the share of item rows cancelled.
    An upload without ``status`` counts every row as delivered and none as cancelled;
    one without ``total`` uses price + freight, an absent freight column counting as 0.

    One aggregation per customer feeds every figure (an order id belongs to one
    customer), so the detail join runs once and a hot customer is reduced map-side.
    """
    has_status = "status" in detail.columns
    delivered = (F.col("status") == DELIVERED) if has_status else F.lit(True)
    canceled = (F.col("status") == CANCELED) if has_status else F.lit(False)
    freight = F.col("freight") if "freight" in detail.columns else F.lit(0.0)
    total = F.col("total") if "total" in detail.columns else F.col("price") + freight
    per_customer = detail.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders"),
        F.sum(F.when(delivered, total)).alias("delivered_revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(canceled).alias("canceled_rows"))
    cancelled_pct = percent(F.sum("canceled_rows"), F.sum("rows")) if has_status else F.lit(0.0)
    return per_customer.agg(
        F.coalesce(F.sum("delivered_revenue"), F.lit(0.0)).alias("delivered_revenue"),
        F.coalesce(F.sum("delivered_orders"), F.lit(0)).cast("long").alias("delivered_orders"),
        percent(F.count_if(F.col("orders") == 1), F.count(F.lit(1))).alias("one_time_pct"),
        cancelled_pct.alias("cancelled_item_pct"))


def order_upload_kpis(upload: DataFrame) -> DataFrame:
    """``order_kpis`` for an upload that may lack status and total, with upload column names."""
    return order_kpis(upload).select(
        F.col("delivered_revenue").alias("revenue"), F.col("delivered_orders").alias("orders"),
        "one_time_pct", "cancelled_item_pct")


def purchase_frequency(detail: DataFrame) -> DataFrame:
    """How many customers placed each number of distinct orders, ascending."""
    return (detail.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders_per_customer"))
            .groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("orders_per_customer"))


def bi_insights(monthly: DataFrame, by_state: DataFrame, kept: DataFrame,
                cancellations: DataFrame) -> DataFrame:
    """One row of headline insights from the four reporting tables (all small)."""
    # Highest revenue first (NULL revenue last), ties to the smaller state, NULL state last.
    order_key = F.struct(F.col("revenue").isNull(), -F.col("revenue"),
                         F.col("state").isNull(), F.col("state"))
    top = by_state.agg(F.min_by(F.struct("state", "revenue"), order_key).alias("top"),
                       F.avg("avg_delivery_days").alias("avg_delivery_days"))
    total = monthly.agg(F.sum("revenue").alias("total_revenue"))
    repeat = kept.select(percent(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_pct"))
    cancel = cancellations.agg(percent(F.sum("canceled"), F.sum("total")).alias("cancel_pct"))
    return (total.crossJoin(top).crossJoin(repeat).crossJoin(cancel)
            .select("total_revenue", F.col("top.state").alias("top_state"),
                    F.col("top.revenue").alias("top_state_revenue"), "repeat_pct",
                    "avg_delivery_days", "cancel_pct"))


def peak_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The n months with the highest delivered revenue, ranked 1..n."""
    top = monthly.orderBy(F.desc_nulls_last("revenue"), F.asc("month")).limit(n)
    # At most n rows remain, so a global window over them is bounded by n.
    w = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("month"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "month", "revenue", "orders")


STATUSES = ("delivered", "canceled", "shipped", "processing")
CLEAN_ITEM_COLUMNS = ["item_id", "order_id", "customer_id", "order_date", "status", "delivery_date",
                      "product_id", "price", "freight"]


def judged_orders(headers: DataFrame) -> DataFrame:
    """Every order once, its status cleaned, with ``reasons``: why it can't be right (none: it can)."""
    status = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", ""))
    orders = headers.distinct().withColumn("status", F.when(status == "cancelled", CANCELED).otherwise(status))
    return orders.withColumn("reasons", F.array_compact(F.array(
        F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "unknown status"),
        F.when(F.col("delivery_date") < F.col("order_date"), "delivered before ordered"))))


def judged_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every item once with its order of ``judged_orders``, and with ``reasons`` like these."""
    orders = orders.select("order_id", "customer_id", "order_date", "status", "delivery_date",
                           F.col("reasons").alias("order_reasons"))
    price = F.col("price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    reasons = F.array_compact(F.array(
        F.when(F.col("order_reasons").isNull(), "unknown order"),
        F.when(F.size("order_reasons") > 0, "bad order"),
        F.when(~finite, "price is no number"),
        F.when(price < 0, "negative price")))
    return (lines.distinct().join(orders, "order_id", "left")
            .select(*CLEAN_ITEM_COLUMNS, reasons.alias("reasons")))


def cleaning_report(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows read, repeated, clean and quarantined per table, from its (raw, judged) rows."""
    report = None
    for name, (raw, judged) in tables.items():
        counts = judged.agg(F.count("*").alias("once"), F.count_if(F.size("reasons") > 0).alias("quarantined"))
        row = raw.agg(F.count("*").alias("read")).crossJoin(counts).select(
            F.lit(name).alias("table"), "read", (F.col("read") - F.col("once")).alias("repeated"),
            (F.col("once") - F.col("quarantined")).alias("clean"), "quarantined")
        report = row if report is None else report.union(row)
    return report


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
_DELIVERED_ITEMS = """
(SELECT h.order_id, h.customer_id, h.order_date, h.delivery_date, l.product_id, l.price, l.freight
 FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
 WHERE h.status = 'delivered')
"""

DELIVERED_MONTHLY_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, SUM(price + freight) AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM {_DELIVERED_ITEMS} d GROUP BY 1 ORDER BY 1
"""

DELIVERED_BY_CATEGORY_SQL = f"""
SELECT c.category, SUM(d.price + d.freight) AS revenue, SUM(d.price) AS product_revenue
FROM {_DELIVERED_ITEMS} d JOIN product_catalog c ON d.product_id = c.product_id
GROUP BY c.category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
"""

DELIVERED_BY_STATE_SQL = f"""
SELECT s.state, SUM(d.price + d.freight) AS revenue, COUNT(DISTINCT d.order_id) AS orders,
       ROUND(AVG(d.delivery_date - d.order_date), 1) AS avg_delivery_days
FROM {_DELIVERED_ITEMS} d JOIN shoppers s ON d.customer_id = s.customer_id
GROUP BY s.state ORDER BY revenue DESC NULLS LAST, state ASC NULLS LAST
"""

RETENTION_SQL = """
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE n > 1) AS repeat_customers
FROM (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM order_headers
      WHERE status = 'delivered' GROUP BY customer_id)
"""

REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders FROM order_headers
WHERE status = 'delivered' GROUP BY customer_id HAVING COUNT(DISTINCT order_id) > 1
ORDER BY orders DESC, customer_id ASC
"""

CANCELLATION_MONTHLY_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       COUNT(*) FILTER (WHERE status = 'canceled') AS canceled,
       COUNT(*) AS total,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE status = 'canceled') / COUNT(*), 2) AS cancel_rate
FROM order_headers GROUP BY 1 ORDER BY 1
"""

ORDER_DETAIL_SQL = """
SELECT h.order_id, h.customer_id, s.state, h.order_date, h.status, c.category,
       l.price, l.freight, l.price + l.freight AS total
FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
JOIN product_catalog c ON l.product_id = c.product_id
JOIN shoppers s ON h.customer_id = s.customer_id
"""

ORDER_KPIS_SQL = f"""
WITH d AS ({ORDER_DETAIL_SQL}),
pc AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM d GROUP BY customer_id)
SELECT COALESCE(SUM(total) FILTER (WHERE status = 'delivered'), 0.0) AS delivered_revenue,
       COUNT(DISTINCT order_id) FILTER (WHERE status = 'delivered') AS delivered_orders,
       (SELECT 100.0::DOUBLE * COUNT(*) FILTER (WHERE n = 1) / NULLIF(COUNT(*), 0) FROM pc) AS one_time_pct,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE status = 'canceled') / NULLIF(COUNT(*), 0) AS cancelled_item_pct
FROM d
"""

PURCHASE_FREQUENCY_SQL = f"""
SELECT n AS orders_per_customer, COUNT(*) AS customers
FROM (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM ({ORDER_DETAIL_SQL}) d GROUP BY customer_id)
GROUP BY n ORDER BY n
"""

BI_INSIGHTS_SQL = f"""
WITH m AS ({DELIVERED_MONTHLY_SQL}), s AS ({DELIVERED_BY_STATE_SQL}), r AS ({RETENTION_SQL}),
c AS ({CANCELLATION_MONTHLY_SQL}),
top AS (SELECT state, revenue FROM s ORDER BY revenue DESC NULLS LAST, state ASC NULLS LAST LIMIT 1)
SELECT (SELECT SUM(revenue) FROM m) AS total_revenue,
       (SELECT state FROM top) AS top_state,
       (SELECT revenue FROM top) AS top_state_revenue,
       (SELECT 100.0::DOUBLE * repeat_customers / NULLIF(total_customers, 0) FROM r) AS repeat_pct,
       (SELECT AVG(avg_delivery_days) FROM s) AS avg_delivery_days,
       (SELECT 100.0::DOUBLE * SUM(canceled) / NULLIF(SUM(total), 0) FROM c) AS cancel_pct
"""

PEAK_MONTHS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, month ASC) AS INTEGER) AS rank,
       month, revenue, orders
FROM ({DELIVERED_MONTHLY_SQL}) m
ORDER BY revenue DESC NULLS LAST, month ASC LIMIT 3
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM order_headers WHERE status = 'delivered'),
f AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, cohort_size, 100.0 * COUNT(*) / cohort_size AS retention_pct
FROM m JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS n FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, orders / a.n AS share_of_a, orders / b.n AS share_of_b,
       orders * (SELECT COUNT(DISTINCT order_id) FROM i) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""

ORDER_CLEANING_SQL = """
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date, delivery_date,
                  replace(lower(trim(status, E' \\t\\n\\r')), 'cancelled', 'canceled') AS status FROM order_headers)
SELECT i.item_id, i.order_id, h.customer_id, h.order_date, h.status, h.delivery_date, i.product_id, i.price, i.freight
FROM (SELECT DISTINCT * FROM order_lines) i JOIN h ON i.order_id = h.order_id
WHERE h.status IN ('delivered', 'canceled', 'shipped', 'processing')
  AND (h.delivery_date IS NULL OR h.delivery_date >= h.order_date) AND isfinite(i.price) AND i.price >= 0
"""
