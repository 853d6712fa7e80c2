"""Per-batch output folders and the readers that resolve them into current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"
BATCH_BYTES = 4 << 30


def source_path(folder: str, name: str | None = None) -> str:
    """``folder``, or the table ``name`` in it as a pattern.

    A stream over a pattern reads the table whether it is one file or a folder of
    part files; a plain path to one file is refused as a stream source."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]" if name else folder


def table_schema(spark: SparkSession, folder: str, name: str | None = None) -> T.StructType:
    """The schema of the Parquet files already there (one footer is read)."""
    return spark.read.parquet(source_path(folder, name)).schema


def read_stream(spark: SparkSession, folder: str, schema: T.StructType | None, name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder``, or of the table ``name`` in it. A micro-batch
    takes files of ``BATCH_BYTES`` in all, so that many small files give few batches, or
    ``max_files_per_trigger`` files if that is given. Without ``schema`` the schema of
    the files already there is used."""
    schema = schema or table_schema(spark, folder, name)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    return reader.parquet(source_path(folder, name))


def write_batch(df: DataFrame, table: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into ``<table>/epoch=<id>``, replacing a partial
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch_id}")


COMPACTED = "_compacted"


def _read_folder(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())]))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` with their ``epoch`` column: the newest compacted
    snapshot (its rows carry the epoch it covers) plus every batch folder after
    it, found by partition pruning. Column types come from the files; ``schema``
    only shapes the empty result before the first batch."""
    changes = _read_folder(spark, table)
    snapshots = _read_folder(spark, table + COMPACTED)
    upto = snapshots.agg(F.max(EPOCH)).first()[0] if snapshots is not None else None
    if changes is None and upto is None:
        return _empty(spark, schema)
    parts = []
    if upto is not None:
        parts.append(snapshots.where(F.col(EPOCH) == F.lit(upto)).withColumn(EPOCH, F.col(EPOCH).cast("long")))
    if changes is not None:
        later = changes if upto is None else changes.where(F.col(EPOCH) > F.lit(upto))
        parts.append(later.withColumn(EPOCH, F.col(EPOCH).cast("long")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def compact(spark: SparkSession, table: str, schema: T.StructType, resolve) -> int | None:
    """Write a snapshot of ``table`` covering every batch written so far, so later
    reads skip the older batch folders. ``resolve`` turns rows with their
    ``epoch`` into the current table (as the table's reader does).

    The last batch id is read first and only rows up to it are resolved, so a
    batch written meanwhile is never claimed. Nothing is deleted; a snapshot
    that already exists for the same batch is left as it is. Returns the last
    batch id covered."""
    changes = _read_folder(spark, table)
    if changes is None:
        return None
    upto = changes.agg(F.max(EPOCH)).first()[0]
    target = f"{table}{COMPACTED}/{EPOCH}={upto}"
    if _read_folder(spark, target) is None:
        rows = read_batches(spark, table, schema).where(F.col(EPOCH) <= F.lit(upto))
        resolve(rows).write.mode("errorifexists").parquet(target)
    return upto


def start(stream: DataFrame, on_batch, checkpoint: str, output_mode: str = "append",
          processing_time: str | None = None):
    """Run ``on_batch(batch_df, epoch_id)`` on every micro-batch.

    Without ``processing_time`` the query processes everything available now,
    in batches, and stops; with it, it keeps running on that interval."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query
