"""merchlens: commerce analytics on Spark.

Composable DataFrame-in, DataFrame-out operators for storefront sales, order
fulfilment reporting, RFM customer segmentation, clustering, demand regression
and replenishment, stock-out forecasting, KPI anomaly detection, competitor
tracking and ad-hoc exploration. Everything is expressed with the DataFrame and
SQL APIs so Catalyst plans it and the same calls run on a laptop or a cluster.

Layout:
    sources/    readers and writers: declared table schemas, CSV, workbooks,
                embedded database files, JDBC, temp-view catalog
    functions/  column-expression helpers shared by the operators
    operators/  the analyses, one module per area
    plans/      table-level entry points and the whole jobs that chain them
    streaming/  incremental versions of the KPI alerts and RFM features
"""

__version__ = "0.1.0"
