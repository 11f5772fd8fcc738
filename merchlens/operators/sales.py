"""Storefront sales: order lines joined to the catalog, headline figures and rankings.

Every operator takes the sales lines of ``sales_lines`` and groups them once. Groups
are aggregated map-side (partial aggregation) before the shuffle, so a hot product or
country only sends one partial row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.columns import month_text

SALES_LINE_COLUMNS = ["order_id", "customer_id", "product_id", "product_name", "category",
                      "quantity", "price", "revenue", "order_date", "country"]


def sales_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders inner-joined to the catalog, with catalog name, category, price and line revenue.

    Orders of unknown products drop out; repeated order rows stay repeated. The country is
    the order's own. The catalog is a dimension, so Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and sort-merges otherwise.
    """
    cat = catalog.select("product_id", F.col("name").alias("product_name"), "category", "price")
    return (orders.join(cat, "product_id", "inner")
            .withColumn("revenue", F.col("quantity") * F.col("price"))
            .select(*SALES_LINE_COLUMNS))


def _headline(lines: DataFrame) -> list:
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
    orders = F.count_distinct("order_id")
    return [revenue.alias("revenue"), orders.alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.try_divide(revenue, orders), F.lit(0.0)).alias("revenue_per_order")]


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row: revenue (0.0 with no lines), distinct orders, distinct customers, revenue per order."""
    return lines.agg(*_headline(lines))


def sales_monthly(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per 'YYYY-MM' month with lines, in month order."""
    return (lines.groupBy(month_text("order_date").alias("month"))
            .agg(F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
            .orderBy("month"))


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Revenue per exact category text (NULL its own group), largest first."""
    return (lines.groupBy("category").agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


def sales_by_country(lines: DataFrame) -> DataFrame:
    """Revenue and distinct customers per exact order-country text, largest revenue first."""
    return (lines.groupBy("country")
            .agg(F.sum("revenue").alias("revenue"), F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("country")))


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n product names with the highest revenue, with units sold.

    Several products may share a name; they are one group. The limit after the sort is
    planned as a top-k (TakeOrderedAndProject), so no full sort is shuffled.
    """
    return (lines.groupBy("product_name")
            .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product_name"))
            .limit(n))


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n order countries with the highest revenue."""
    return sales_by_country(lines).limit(n)


def top_customers(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest spend, with their distinct order counts."""
    return (lines.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("spend"))
            .orderBy(F.desc_nulls_last("spend"), F.asc("customer_id"))
            .limit(n))


def best_seller(lines: DataFrame) -> DataFrame:
    """One row: the non-null product name with the highest revenue; first name on a tie."""
    ranked = (lines.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
              .orderBy(F.desc_nulls_last("revenue"), F.asc("product_name")).limit(1))
    # A global aggregate over at most one row: one row, NULL when there is no name.
    return ranked.agg(F.first("product_name").alias("best_seller"))


def first_categories(lines: DataFrame, n: int = 6) -> DataFrame:
    """One row holding the first n distinct non-null categories in ascending order."""
    firsts = (lines.select("category").where(F.col("category").isNotNull()).distinct()
              .orderBy("category").limit(n))
    return firsts.agg(F.array_sort(F.collect_list("category")).alias("selection"))


def sales_kpis_by_selection(lines: DataFrame, n: int = 6) -> DataFrame:
    """Headline figures over the lines of the first n categories; all lines if there are none.

    The selection has at most n values, so attaching it to every line as a broadcast
    one-row table is bounded by n, not by the data.
    """
    selection = first_categories(lines, n)
    kept = (lines.crossJoin(F.broadcast(selection))
            .where((F.size("selection") == 0) | F.array_contains("selection", F.col("category"))))
    figures = kept.agg(*_headline(kept))
    return selection.crossJoin(figures).select(
        "selection", "revenue", "orders", "customers", "revenue_per_order")


# The same results stated in SQL (DuckDB dialect) over views named after the tables;
# the tests compare the two.
SALES_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, c.name AS product_name, c.category,
       o.quantity, c.price, o.quantity * c.price AS revenue, o.order_date, o.country
FROM web_orders o JOIN product_catalog c ON o.product_id = c.product_id
"""

_LINES = "(" + SALES_LINES_SQL + ")"

SALES_KPIS_SQL = f"""
SELECT COALESCE(SUM(revenue), 0.0) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0
            ELSE COALESCE(SUM(revenue), 0.0) / COUNT(DISTINCT order_id) END AS revenue_per_order
FROM {_LINES} l
"""

SALES_MONTHLY_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, SUM(revenue) AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM {_LINES} l GROUP BY 1 ORDER BY 1
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category, SUM(revenue) AS revenue FROM {_LINES} l
GROUP BY category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
"""

SALES_BY_COUNTRY_SQL = f"""
SELECT country, SUM(revenue) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM {_LINES} l GROUP BY country ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_name, SUM(quantity) AS quantity, SUM(revenue) AS revenue
FROM {_LINES} l GROUP BY product_name
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""

TOP_COUNTRIES_SQL = SALES_BY_COUNTRY_SQL + " LIMIT 10"

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS spend
FROM {_LINES} l GROUP BY customer_id
ORDER BY spend DESC NULLS LAST, customer_id ASC LIMIT 20
"""

SALES_KPIS_BY_SELECTION_SQL = f"""
WITH lines AS {_LINES},
sel AS (SELECT COALESCE(list_sort(list(category)), []::VARCHAR[]) AS selection FROM (
          SELECT DISTINCT category FROM lines WHERE category IS NOT NULL
          ORDER BY category LIMIT 6)),
kept AS (SELECT l.* FROM lines l, sel
         WHERE len(sel.selection) = 0 OR list_contains(sel.selection, l.category))
SELECT (SELECT selection FROM sel) AS selection,
       COALESCE(SUM(revenue), 0.0) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0
            ELSE COALESCE(SUM(revenue), 0.0) / COUNT(DISTINCT order_id) END AS revenue_per_order
FROM kept
"""

SALES_DASHBOARD_SQL = f"""
WITH lines AS {_LINES},
best AS (SELECT product_name FROM lines WHERE product_name IS NOT NULL GROUP BY product_name
         ORDER BY SUM(revenue) DESC NULLS LAST, product_name ASC LIMIT 1)
SELECT COALESCE(SUM(revenue), 0.0) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0
            ELSE COALESCE(SUM(revenue), 0.0) / COUNT(DISTINCT order_id) END AS revenue_per_order,
       (SELECT product_name FROM best) AS best_seller
FROM lines
"""


UPLOAD_REQUIRED = ("order_id", "customer_id", "product_id", "quantity", "order_date", "country", "price")


def conform_sales_upload(upload: DataFrame) -> DataFrame:
    """Bring an uploaded storefront table to the sales-line shape.

    Required columns are checked before anything runs and missing ones are named.
    Optional columns: a missing ``category`` becomes 'uncategorised' on every row (a
    present one is kept as is); ``product_label`` is ``product_name`` when present, else
    the product id as text. ``order_date`` text is parsed as a date (NULL if unreadable)
    and revenue = quantity x price.
    """
    from merchlens.functions.columns import require_columns
    require_columns(upload, UPLOAD_REQUIRED, "sales upload")
    cols = upload.columns
    category = F.col("category") if "category" in cols else F.lit("uncategorised")
    label = (F.col("product_name") if "product_name" in cols
             else F.col("product_id").cast("string"))
    return upload.select(
        F.col("order_id").cast("long").alias("order_id"), F.col("customer_id").cast("long").alias("customer_id"),
        F.col("product_id").cast("long").alias("product_id"), label.alias("product_label"),
        category.alias("category"), F.col("quantity").cast("long").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        (F.col("quantity") * F.col("price")).cast("double").alias("revenue"),
        F.trim(F.col("order_date").cast("string")).try_cast("date").alias("order_date"),
        F.col("country"))
