"""Streaming highest life expectancy per country, with a quarantine of bad lines.

Each micro-batch is parsed as the batch report parses it. Rejected lines go
to ``rejects`` with their reason; the batch's maximum per country goes to the
``maxima`` changelog. A maximum is idempotent and order-free, so the current
table is the maximum over all batches and repeated lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfit.plans.life import accepted, parse_lines, rejected
from tallyfit.sources.tables import LIFE_LINES_SCHEMA
from tallyfit.streaming import changelog as C

MAX_SCHEMA = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("max_life_expect", T.LongType())])
REJECT_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                              T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def run_life_max_stream(spark: SparkSession, source: str, out: str, checkpoint: str, table: str | None = None,
                        max_files_per_trigger: int | None = None, processing_time: str | None = None):
    lines = C.read_stream(spark, source, LIFE_LINES_SCHEMA, table, max_files_per_trigger)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        C.write_batch(rejected(parsed), f"{out}/rejects", epoch_id)
        maxima = accepted(parsed).groupBy("country").agg(F.max("life_expect").alias("max_life_expect"))
        C.write_batch(maxima, f"{out}/maxima", epoch_id)
        parsed.unpersist()

    return C.start(lines, on_batch, checkpoint, "append", processing_time)


def _resolve_max(maxima: DataFrame) -> DataFrame:
    return maxima.groupBy("country").agg(F.max("max_life_expect").alias("max_life_expect"))


def current_life_max(spark: SparkSession, out: str) -> DataFrame:
    """country, max_life_expect over every line processed so far."""
    return _resolve_max(C.read_batches(spark, f"{out}/maxima", MAX_SCHEMA))


def compact_life_max(spark: SparkSession, out: str):
    """Snapshot the current maxima so later reads skip older batch folders."""
    return C.compact(spark, f"{out}/maxima", MAX_SCHEMA, _resolve_max)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return C.read_batches(spark, f"{out}/rejects", REJECT_SCHEMA).drop(C.EPOCH)


def streaming_life_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the life-expectancy lines of ``data_dir`` and return those that were rejected, with the reason:
    source_file, line_no, value, reason."""
    from tallyfit.session import fresh_dir
    out = fresh_dir(spark, "streaming_life_quarantine")
    run_life_max_stream(spark, data_dir, out, f"{out}/_checkpoint", table="life_lines.parquet")
    return quarantined_lines(spark, out)


def streaming_life_max_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the life-expectancy lines of ``data_dir`` and return the current maxima."""
    from tallyfit.session import fresh_dir
    out = fresh_dir(spark, "streaming_life_max_per_country")
    run_life_max_stream(spark, data_dir, out, f"{out}/_checkpoint", table="life_lines.parquet")
    return current_life_max(spark, out)
