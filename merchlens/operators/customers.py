"""Customers across all their tables: who they are, what they bought and when they were seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import exact_money_sum
from merchlens.operators.orders import DELIVERED
from merchlens.operators.rfm import INVOICE_DATE_PARSE_SQL

# Column -> (type, how the tables' figures for one customer combine, value without any figure).
FIGURES: dict[str, tuple] = {
    "known": ("boolean", F.max, False),
    "name": ("string", F.max, None),
    "country": ("string", F.max, None),
    "state": ("string", F.max, None),
    "web_order_count": ("bigint", F.max, 0),
    "web_revenue": ("double", F.max, 0.0),
    "delivered_orders": ("bigint", F.max, 0),
    "delivered_revenue": ("double", F.max, 0.0),
    "invoice_count": ("bigint", F.max, 0),
    "invoice_spend": ("double", F.max, 0.0),
    "first_seen": ("date", F.min, None),
    "last_seen": ("date", F.max, None),
}


def _figures(customers: DataFrame, **known: Column) -> DataFrame:
    """One table's figures in the common columns; those it doesn't have are null."""
    return customers.where(F.col("customer_id").isNotNull()).select("customer_id", *[
        known.get(name, F.lit(None)).cast(kind).alias(name) for name, (kind, _, _) in FIGURES.items()])


def customer_view(shoppers: DataFrame, web_orders: DataFrame, catalog: DataFrame, headers: DataFrame,
                  lines: DataFrame, parsed_invoices: DataFrame) -> DataFrame:
    """One row per customer that any table names, with profile, orders, invoices and days seen.

    Every table is added up per customer first, so the tables meet as one small row per
    customer each, and a hot customer's rows are combined before they are shuffled. Exact
    repeated orders and items count once; repeated invoice lines each count.
    """
    c = F.col
    profile = _figures(shoppers, known=F.lit(True), name=c("name"), country=c("country"), state=c("state"))
    web = web_orders.distinct().join(catalog.select("product_id", "price"), "product_id", "left").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(c("quantity") * c("price")).alias("revenue"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    orders = headers.distinct()
    placed = orders.groupBy("customer_id").agg(
        F.count_distinct(F.when(c("status") == DELIVERED, c("order_id"))).alias("delivered"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    paid = (orders.where(c("status") == DELIVERED).select("order_id", "customer_id").distinct()
            .join(lines.distinct().select("order_id", "price", "freight"), "order_id")
            .groupBy("customer_id").agg(F.sum(c("price") + c("freight")).alias("revenue")))
    invoiced = parsed_invoices.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("invoices"), exact_money_sum(c("quantity"), c("unit_price")).alias("spend"),
        F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
    seen = {"first_seen": c("first"), "last_seen": c("last")}
    tables = [profile, _figures(web, web_order_count=c("orders"), web_revenue=c("revenue"), **seen),
              _figures(placed, delivered_orders=c("delivered"), **seen), _figures(paid, delivered_revenue=c("revenue")),
              _figures(invoiced, invoice_count=c("invoices"), invoice_spend=c("spend"), **seen)]
    combined = [combine(name).alias(name) if empty is None else F.coalesce(combine(name), F.lit(empty)).alias(name)
                for name, (_, combine, empty) in FIGURES.items()]
    return reduce(DataFrame.union, tables).groupBy("customer_id").agg(*combined)


CUSTOMER_VIEW_SQL = f"""
WITH w AS (SELECT o.customer_id, COUNT(DISTINCT order_id) AS n, SUM(quantity * price) AS revenue,
                  MIN(order_date) AS first, MAX(order_date) AS last
           FROM (SELECT DISTINCT * FROM web_orders) o LEFT JOIN product_catalog p ON o.product_id = p.product_id GROUP BY 1),
h AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT customer_id, COUNT(DISTINCT order_id) FILTER (WHERE status = 'delivered') AS n,
             MIN(order_date) AS first, MAX(order_date) AS last FROM h GROUP BY 1),
r AS (SELECT customer_id, SUM(price + freight) AS revenue
      FROM h JOIN (SELECT DISTINCT * FROM order_lines) l ON h.order_id = l.order_id WHERE status = 'delivered' GROUP BY 1),
i AS (SELECT customer_id, COUNT(DISTINCT invoice_no) AS n, SUM(quantity * unit_price) AS spend,
             CAST(MIN(invoice_ts) AS DATE) AS first, CAST(MAX(invoice_ts) AS DATE) AS last
      FROM ({INVOICE_DATE_PARSE_SQL}) GROUP BY 1),
ids AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM w UNION SELECT customer_id FROM d
        UNION SELECT customer_id FROM i)
SELECT ids.customer_id, s.customer_id IS NOT NULL AS known, s.name, s.country, s.state,
       COALESCE(w.n, 0) AS web_order_count, COALESCE(w.revenue, 0.0::DOUBLE) AS web_revenue,
       COALESCE(d.n, 0) AS delivered_orders, COALESCE(r.revenue, 0.0::DOUBLE) AS delivered_revenue,
       COALESCE(i.n, 0) AS invoice_count, COALESCE(i.spend, 0.0::DOUBLE) AS invoice_spend,
       LEAST(w.first, d.first, i.first) AS first_seen, GREATEST(w.last, d.last, i.last) AS last_seen
FROM ids LEFT JOIN shoppers s USING (customer_id) LEFT JOIN w USING (customer_id) LEFT JOIN d USING (customer_id)
LEFT JOIN r USING (customer_id) LEFT JOIN i USING (customer_id) WHERE ids.customer_id IS NOT NULL
"""
