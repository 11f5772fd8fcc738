"""Declared schemas of the retailer's tables, as Spark DDL.

Jobs read with these instead of trusting file footers, so a producer that changes a
column type fails fast at the scan instead of deep inside an aggregate.
"""

PRODUCT_CATALOG = "product_id BIGINT, name STRING, category STRING, price DOUBLE"
SHOPPERS = "customer_id BIGINT, name STRING, country STRING, state STRING"
WEB_ORDERS = ("order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity BIGINT, "
              "order_date DATE, country STRING")
ORDER_HEADERS = ("order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, "
                 "delivery_date DATE")
ORDER_LINES = "item_id BIGINT, order_id BIGINT, product_id BIGINT, price DOUBLE, freight DOUBLE"
INVOICES = ("invoice_no STRING, customer_id BIGINT, invoice_date STRING, quantity BIGINT, "
            "unit_price DOUBLE, country STRING")
PRODUCT_DAYS = ("date DATE, product_id BIGINT, demand BIGINT, inventory BIGINT, price DOUBLE, "
                "promo BOOLEAN")
PRODUCT_SUPPLY = "product_id BIGINT, supplier_id BIGINT, lead_time_days BIGINT"
KPI_DAILY = ("shop_id BIGINT, date DATE, revenue DOUBLE, orders BIGINT, traffic BIGINT, "
             "loaded_at TIMESTAMP_NTZ")
LISTINGS = ("date DATE, asin STRING, name STRING, bsr BIGINT, price DOUBLE, reviews BIGINT, "
            "rating DOUBLE")

TABLES = {
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "web_orders": WEB_ORDERS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "invoices": INVOICES,
    "product_days": PRODUCT_DAYS,
    "product_supply": PRODUCT_SUPPLY,
    "kpi_daily": KPI_DAILY,
    "listings": LISTINGS,
}
