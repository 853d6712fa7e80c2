"""Streaming listing jobs: the latest snapshot per listing, and scoring with a saved model.

**Latest-snapshot merge.** A streaming aggregation keyed by listing_id keeps,
in the query's state store, the row with the greatest last_scraped seen so
far (``max_by``), so a late or repeated row never replaces a newer one and a
new listing is inserted. In update mode each batch emits the rows it changed,
which are appended to the ``changes`` folder; the target table is each
listing's newest change.

**Scoring.** Stateless: every arriving row is scored by the saved price model
and appended, per batch, to the ``scores`` folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfit.operators.snapshots import latest_per_key
from tallyfit.plans.listings import score_listings
from tallyfit.sources.tables import LISTING_COLUMN_NAMES, LISTING_SCHEMA
from tallyfit.streaming import changelog as C

SCORE_SCHEMA = T.StructType([T.StructField("listing_id", T.LongType()),
                             T.StructField("last_scraped", T.TimestampNTZType()),
                             T.StructField("prediction", T.DoubleType())])


def run_latest_merge_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            table: str | None = None, schema: T.StructType | None = LISTING_SCHEMA,
                            max_files_per_trigger: int | None = None, processing_time: str | None = None):
    rows = C.read_stream(spark, source, schema, table, max_files_per_trigger)
    latest = rows.groupBy("listing_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in LISTING_COLUMN_NAMES]), "last_scraped").alias("row"))

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        C.write_batch(batch.select("row.*"), f"{out}/changes", epoch_id)

    return C.start(latest, on_batch, checkpoint, "update", processing_time)


def _resolve_latest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes.drop(C.EPOCH), "listing_id", "last_scraped")


def current_latest(spark: SparkSession, out: str, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """The target table: one row per listing, its latest snapshot's 27 columns."""
    return _resolve_latest(C.read_batches(spark, f"{out}/changes", schema))


def compact_latest(spark: SparkSession, out: str):
    """Snapshot the current target table so later reads skip older batch folders."""
    return C.compact(spark, f"{out}/changes", LISTING_SCHEMA, _resolve_latest)


def run_scoring_stream(spark: SparkSession, model: PipelineModel, source: str, out: str, checkpoint: str,
                       table: str | None = None, schema: T.StructType | None = LISTING_SCHEMA,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None):
    rows = C.read_stream(spark, source, schema, table, max_files_per_trigger)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        C.write_batch(score_listings(model, batch, keep=("listing_id", "last_scraped")), f"{out}/scores", epoch_id)

    return C.start(rows, on_batch, checkpoint, "append", processing_time)


def scored_rows(spark: SparkSession, out: str, schema: T.StructType = SCORE_SCHEMA) -> DataFrame:
    return C.read_batches(spark, f"{out}/scores", schema).drop(C.EPOCH)


def listing_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing rows of ``data_dir`` through the merge, write the target
    table as a snapshot (one row per listing, all 27 columns) and return it."""
    from tallyfit.session import fresh_dir
    out = fresh_dir(spark, "listing_latest_merge")
    run_latest_merge_stream(spark, data_dir, out, f"{out}/_checkpoint", table="listings.parquet", schema=None)
    compact_latest(spark, out)
    return current_latest(spark, out)


def streaming_listing_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the listing rows of ``data_dir`` as a stream with a saved price model
    (trained and saved first when no ``model_dir`` is given) and return every
    scored row: listing_id, last_scraped, prediction."""
    from tallyfit.plans.listings import _latest, load_price_model, train_price_model
    from tallyfit.session import fresh_dir
    out = fresh_dir(spark, "streaming_listing_scoring")
    if model_dir is None:
        model_dir = f"{out}/model"
        train_price_model(spark, _latest(spark, data_dir), model_dir)
    model = load_price_model(model_dir)
    run_scoring_stream(spark, model, data_dir, out, f"{out}/_checkpoint", table="listings.parquet", schema=None)
    return scored_rows(spark, out)
