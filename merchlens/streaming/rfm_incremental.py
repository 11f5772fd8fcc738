"""Per-customer RFM features kept current as invoice lines stream in.

Stored state, all versioned or partitioned by batch id so a replayed batch changes
nothing:

* ``invoices/batch_id=B`` - batch B summed up by customer and invoice number, and whether an
  earlier batch had that pair; frequency counts each pair once however many batches repeat it.
* ``customers`` (versioned) - per customer: latest parsed timestamp, distinct invoices,
  summed quantity x unit price (every line, repeats included).
* ``snapshot`` (versioned) - the latest parsed timestamp seen, guests included.

Recency is derived when the table is read, from the stored snapshot, so every
customer's recency moves when a later line arrives anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchlens.functions.columns import MONEY_DECIMAL
from merchlens.operators.rfm import parse_invoice_dates
from merchlens.sources.schemas import INVOICES
from merchlens.sources.stored import committed_versions, drop_superseded, read_stored, version_path

STATE_SCHEMA = "customer_id BIGINT, last_purchase TIMESTAMP_NTZ, frequency BIGINT, monetary DECIMAL(38,8)"
SNAPSHOT_SCHEMA = "latest TIMESTAMP_NTZ"
INVOICE_SCHEMA = "customer_id BIGINT, invoice_no STRING, last_purchase TIMESTAMP_NTZ, monetary DECIMAL(38,8), repeated BOOLEAN"
PAIRS_SCHEMA = f"{INVOICE_SCHEMA}, batch_id BIGINT"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _process(spark: SparkSession, state_dir: str):
    customers_path = f"{state_dir}/customers"
    snapshot_path = f"{state_dir}/snapshot"
    pairs_path = f"{state_dir}/invoices"
    written: dict[str, list[int]] = {customers_path: [], snapshot_path: []}

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in committed_versions(spark, customers_path):
            return
        # The lines are read and parsed once, and stored by invoice; all guests share one row.
        known = F.col("customer_id").isNotNull()
        invoices = (parse_invoice_dates(batch).withColumn("invoice_no", F.when(known, F.col("invoice_no")))
                    .groupBy("customer_id", "invoice_no")
                    .agg(F.max("invoice_ts").alias("last_purchase"),
                         F.sum(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price").cast(MONEY_DECIMAL))
                         .cast("decimal(38,8)").alias("monetary")))
        if _fs_exists(spark, pairs_path):
            earlier = (spark.read.schema(PAIRS_SCHEMA).parquet(pairs_path)
                       .where((F.col("batch_id") < batch_id) & known & ~F.coalesce("repeated", F.lit(False)))
                       .select("customer_id", "invoice_no", F.lit(True).alias("repeated")))
            invoices = invoices.join(earlier, ["customer_id", "invoice_no"], "left")
        else:
            invoices = invoices.withColumn("repeated", F.lit(False))
        # As text, since a timestamp without a zone doesn't reach Python as one.
        seen = Observation()
        (invoices.observe(seen, F.max("last_purchase").cast("string").alias("latest"))
         .write.mode("overwrite").parquet(f"{pairs_path}/batch_id={batch_id}"))
        invoices = spark.read.schema(INVOICE_SCHEMA).parquet(f"{pairs_path}/batch_id={batch_id}")

        partial = (invoices.where(known).groupBy("customer_id")
                   .agg(F.max("last_purchase").alias("last_purchase"),
                        F.count_if(~F.coalesce("repeated", F.lit(False))).alias("frequency"),
                        F.sum("monetary").cast("decimal(38,8)").alias("monetary")))
        old = read_stored(spark, customers_path, STATE_SCHEMA, before=version)
        merged = (old.unionByName(partial).groupBy("customer_id")
                  .agg(F.max("last_purchase").alias("last_purchase"),
                       F.sum("frequency").cast("long").alias("frequency"),
                       F.sum("monetary").cast("decimal(38,8)").alias("monetary")))

        old_snap = read_stored(spark, snapshot_path, SNAPSHOT_SCHEMA, before=version)
        latest = F.lit(seen.get["latest"]).cast("timestamp_ntz").alias("latest")
        snap = old_snap.unionByName(spark.range(1).select(latest)).agg(F.max("latest").alias("latest"))
        snap.write.mode("overwrite").parquet(version_path(snapshot_path, version))
        merged.write.mode("overwrite").parquet(version_path(customers_path, version))
        for path, versions in written.items():
            versions.append(version)
            drop_superseded(spark, path, versions)

    return process


def start_rfm_features(spark: SparkSession, source_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the incremental RFM stream over Parquet invoice files arriving in ``source_dir``."""
    reader = spark.readStream.schema(INVOICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(_process(spark, state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored features with recency measured to the latest timestamp seen + 1 day."""
    state = read_stored(spark, f"{state_dir}/customers", STATE_SCHEMA)
    snap = read_stored(spark, f"{state_dir}/snapshot", SNAPSHOT_SCHEMA).select(
        (F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    return (state.crossJoin(F.broadcast(snap))
            .select("customer_id", "last_purchase",
                    F.expr("timestampdiff(DAY, last_purchase, snapshot)").cast("long").alias("recency"),
                    "frequency", F.col("monetary").cast("double").alias("monetary")))


def features_from_stream(spark: SparkSession, source_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over everything available, then return the feature table."""
    query = start_rfm_features(spark, source_dir, state_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_features(spark, state_dir)
