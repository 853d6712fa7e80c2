"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its distinct words, word pairs and pairs that skip one
word, hashed to 2**20 places. FTRL-proximal learns with a rate per place and an
L1 penalty, which leaves most weights at zero: the model that is sent to all
tasks has at most 2**20 weights, in practice a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyfit.llm.mixing import uniform
from tallyfit.llm.tokens import PUNCTUATION, column, find_words, mix, multipliers, slices
from tallyfit.sources.tables import table_path

PLACES = 1 << 20
SAMPLE = 15_000  # labelled texts that the fit reads, about; more are thinned by a hash of their id
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.0
THRESHOLD = 0.3
BIAS = 0  # the place of the feature that every text has

_PAIR, _SKIP = (multipliers(2, seed) for seed in (61, 67))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature places of all texts, and the text each belongs to. Repeats are left in."""
    words = find_words(texts, PUNCTUATION, lower=True)
    hashes, text = words.hashes(), words.text_of
    found, owner = [hashes], [text]
    for gap, (left, right) in ((1, _PAIR), (2, _SKIP)):
        inside = text[:-gap] == text[gap:]
        found.append(mix(hashes[:-gap] * left + hashes[gap:] * right)[inside])
        owner.append(text[:-gap][inside])
    places = (np.concatenate(found) % np.uint64(PLACES - 1)).astype(np.int32) + 1
    return places, np.concatenate(owner)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        places, owner = text_features(column(batch, "text"))
        order = np.argsort(owner, kind="stable")
        parts = np.split(places[order], np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1])
        yield pa.RecordBatch.from_arrays([column(batch, "rank"), column(batch, "label"), pa.array([np.unique(p) for p in parts], pa.list_(pa.int32()))],
                                         names=["rank", "label", "places"])


def fit_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the non-zero weights after ``epochs`` passes over (places, label) in the given order."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(epochs):
        for places, label in examples:
            at = np.append(places, BIAS)
            own, seen = z[at], n[at]
            w = weights(own, seen)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / ALPHA
            z[at], n[at] = own + slope - rate * w, seen + slope * slope
    w = weights(z, n)
    return np.flatnonzero(w), w[np.flatnonzero(w)]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        places = column(batch, "places")
        examples += zip(column(batch, "rank").to_pylist(), (places[i].values.to_numpy() for i in range(len(places))), column(batch, "label").to_pylist(), strict=True)
    examples.sort(key=lambda e: e[0])
    places, values = fit_ftrl([(p, y) for _, p, y in examples])
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(values, pa.float64())], names=["place", "weight"])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``labels`` (``doc_id, toxic``) on the texts of ``docs``; null labels are left out.

    At most about ``sample`` labelled documents are read, chosen by a hash of their
    id, so the fit is one small task of bounded memory. Without labels there is no
    weight, and every text scores 0.5."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("label"),
                                                                       F.xxhash64("doc_id", F.lit(71)).alias("rank")).distinct()
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(uniform(F.col("rank"), 71) <= share)
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").select("rank", "label", "text").mapInArrow(_examples, "rank long, label long, places array<int>")
    model = examples.repartition(1).mapInArrow(_fit, "place long, weight double").toPandas()
    return model.place.to_numpy(), model.weight.to_numpy()


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(PLACES)
        weights[model.value[0]] = model.value[1]
        for batch in slices(batches):
            places, owner = text_features(column(batch, "text"))
            used = weights[places] != 0
            once = np.unique(owner[used] * PLACES + places[used])
            total = weights[BIAS] + np.bincount(once // PLACES, weights[once % PLACES], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(column(batch, c) for c in batch.schema.names), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                                             names=[*batch.schema.names, "score"])
    return run


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score``, the chance that ``text`` is toxic, to every row; a null text scores as an empty one."""
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_score(sent), StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from the fit, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()))
    return score(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score",
                                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
