"""Session helpers: a configured SparkSession and the shared folder for stored state."""

from __future__ import annotations

import atexit
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders written by ``materialize``, by application.
_scratch: dict[str, list[str]] = {}


def build_session(
    master: str | None = None,
    app_name: str = "panelrank",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the panel jobs rely on.

    Timestamps are UTC, adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time, and the web UI stays off.  On a cluster pass
    ``master=None`` and size ``shuffle_partitions`` to the data (AQE coalesces the
    small ones), so that each reduce task holds a few hundred MB at most.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session.

    It is ``spark.checkpoint.dir`` when the session names one.  A local session
    without it uses a folder under its SQL warehouse; on a cluster that would be one
    machine's disk, so there a missing setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(
                f"{CHECKPOINT_KEY} is not set: name a folder that all machines of {master} share"
            )
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_panelrank_scratch"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared folder
    and return a DataFrame reading it back.

    This cuts the lineage like a reliable checkpoint (a lost executor re-reads the
    table instead of recomputing the plan), but computes the plan only once: an
    eager ``checkpoint()`` of an unpersisted plan runs it twice, once to count and
    once to write.  The table stays until ``clear_scratch`` or the end of the
    process, since lazy results may still read it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    _scratch.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` wrote in this session.

    Call it when results that read them have been written or collected; it also
    runs when the Python process ends.
    """
    context = spark.sparkContext
    for path in _scratch.pop(context.applicationId, []):
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _clear_at_exit() -> None:
    spark = SparkSession.getActiveSession() if _scratch else None
    if spark is not None:
        clear_scratch(spark)
