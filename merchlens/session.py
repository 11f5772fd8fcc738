"""Session helpers: building a session and locating the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "merchlens",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC session zone and AQE on.

    On a cluster, pass the real shuffle partition count (roughly input bytes / 128 MB)
    and set ``spark.checkpoint.dir`` to a shared folder in the cluster's defaults.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the whole heap).
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Checkpoints, stored tables and job outputs live below it. When the setting is
    missing on a local master (tests, a laptop) a private folder is created once per
    application; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="merchlens-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_FALLBACK[app] = folder
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Default output folder of a job or stored table: ``<shared dir>/merchlens/<name>``."""
    return f"{shared_dir(spark)}/merchlens/{name}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where one intermediate table feeds several branches of a plan (edges, ranks and
    scores all read the per-customer table, say): the branches then read the small
    checkpoint instead of each re-running the aggregation over the raw data, and the
    lineage is cut, so a lost executor does not force recomputation from the source.
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)
