"""Writers: CSV folders that read back unchanged, and plain-text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.session import materialize

# Quotes are doubled inside quoted fields (RFC 4180) and blanks are kept, so text with
# commas, quotes, line breaks and surrounding blanks survives a round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _unless_replacing(df: DataFrame, path: str) -> DataFrame:
    """``df``, computed beforehand if there is earlier output at ``path``, which a failure must not cost.

    A new folder has nothing to lose, so its rows are written once.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return materialize(df) if exists else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV part files with a header, replacing earlier output.

    If computing the rows fails, the earlier output stays.
    """
    _unless_replacing(df, path).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any field of the CSV files at ``path`` holds a line break.

    Quotes come in pairs, so the first line of such a record, and no line of a file without
    one, has an odd number of them. Spark must read files with such fields whole; it splits
    all others over tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_folder(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a folder written by ``write_csv``; with no schema, types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", has_line_breaks(spark, path))
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def run_concurrently(writes, parallelism: int = 4) -> None:
    """Run independent write actions as concurrent Spark jobs (each is distributed itself).

    Small outputs then share the cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    writes = list(writes)
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(writes))) as pool:
        for _ in pool.map(lambda w: w(), writes):
            pass


def export_csv(tables: dict[str, DataFrame], directory: str, parallelism: int = 4) -> dict[str, str]:
    """Write each named table to ``<directory>/<name>`` as CSV; returns the folders written."""
    written = {name: f"{directory.rstrip('/')}/{name}" for name in tables}
    run_concurrently([(lambda df=df, path=written[name]: write_csv(df, path))
                      for name, df in tables.items()], parallelism)
    return written


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing earlier output; a failure to compute it leaves that as it is."""
    _unless_replacing(df, path).write.mode("overwrite").parquet(path)


def write_text_lines(lines: DataFrame, path: str, order_col: str = "line_no",
                     text_col: str = "line") -> None:
    """Write a numbered report as UTF-8 text, one line per row, in ``order_col`` order.

    The rows are range-partitioned by line number, so part files in name order hold
    consecutive lines: reading the folder's parts in order gives the report.
    """
    lines.orderBy(order_col).select(text_col).write.mode("overwrite").text(path)
