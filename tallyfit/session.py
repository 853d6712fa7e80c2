"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library should run with. AQE coalesces the small
# aggregated outputs and splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Lineage cuts written with checkpoint() are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running word totals, the latest row of every listing) can
    # outgrow executor memory; RocksDB keeps it on local disk and checkpoints
    # only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyfit",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write (exports, models, stream state, lineage cuts) put their
    folders under it, never in a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
        if context_dir:
            base = context_dir
        elif base:
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass  # a Spark Connect session has no local context; the setting above is used
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder under :func:`shared_dir` for one job run."""
    return "/".join([shared_dir(spark), "tallyfit", *parts, uuid.uuid4().hex])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under :func:`shared_dir` and read back.

    Cuts the lineage as ``checkpoint()`` does, but computes the rows once instead of
    twice, lets later steps read only the columns they need, and tells Spark the
    size, so that joins with small tables need no shuffle. Use it as
    ``df.transform(stored)``. Column names must differ in more than case."""
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
