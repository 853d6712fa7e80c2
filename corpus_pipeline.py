"""Prepare a document corpus for training: five stages, each on what the one before kept.

A stage takes the session, the documents so far and the folder with the other tables,
and returns documents. Between stages the documents are written and read again, so a
lost executor repeats one stage at most.

The first stage gives every row an id of its own in an additional last column, and later
stages find rows again by it alone: a doc_id may be null or stand in several rows. The last
stage drops it. Within a stage a row's columns stay packed in one, so documents may have any
further columns. Names must differ in more than case.

Nulls: a null text is empty, and a null source is a source. Without documents a stage returns none.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import mixing, near_duplicates, personal_data, phrases, toxicity
from tallyfit.session import fresh_dir, stored
from tallyfit.sources.tables import table_path


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    while name in (column.lower() for column in docs.columns):
        name += "_"
    return name


def _packed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns``, the text, and all other columns of ``docs`` in one column ``row``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*columns, "text", F.struct(*others).alias("row"))


def _unpacked(names: list[str], **changed: Column) -> list[Column]:
    """The columns ``names`` of packed rows, some of them changed."""
    changed = {"text": F.col("text")} | changed
    return [changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in names]


def _by_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The row id of ``docs``, under the name doc_id, with ``columns``."""
    return docs.select(F.col(f"`{docs.columns[-1]}`").alias("doc_id"), *columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose row id is the doc_id of ``dropped``."""
    rows = _packed(docs, F.col(f"`{docs.columns[-1]}`").alias("doc_id"))
    return rows.join(phrases.small(dropped.select("doc_id").checkpoint()), "doc_id", "left_anti").select(*_unpacked(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, fitted on their labels, rejects; add the row id.

    Documents without a label, or with a null one, are scored all the same."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~toxicity.held_out())
    scored = toxicity.score(_packed(docs, "doc_id"), toxicity.fit(docs.select("doc_id", "text"), labels))
    kept = scored.where(F.col("score") < toxicity.THRESHOLD)
    return kept.select(*_unpacked(docs.columns), F.monotonically_increasing_id().alias(_free_name("row_id", docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, that with the smallest doc_id; a null one comes last, and of equal ones the first row stays."""
    groups = near_duplicates.near_duplicates(_by_row(docs, "text")).select("doc_id", "component_id").transform(stored)
    several = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    own = _by_row(docs, F.col("doc_id").alias("own_id"))
    members = groups.join(several, "component_id").join(own, "doc_id").transform(stored)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"].alias("first"))
    return _without(docs, members.join(first, "component_id").where("doc_id != first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat benchmark items in at least 5% of their words; without items all stay."""
    found = phrases.contamination(_by_row(docs, "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
    return _without(docs, found.where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind, and count ``n_chars`` again if there is such a column; every document stays."""
    found = personal_data.find_personal_data(_by_row(docs, "text"))
    clean = personal_data.redact(_packed(docs, F.col(f"`{docs.columns[-1]}`").alias("doc_id")), found)
    return clean.select(*_unpacked(docs.columns, n_chars=F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the training mix: the documents taken, with how many ``copies`` of each (``copies_`` if documents have a column ``copies``)."""
    copies = mixing.mix(_by_row(docs, "text", "source")).where("copies > 0").select("doc_id", "copies")
    taken = _packed(docs, F.col(f"`{docs.columns[-1]}`").alias("doc_id")).join(copies, "doc_id")
    return taken.select(*_unpacked(docs.columns[:-1]), F.col("copies").alias(_free_name("copies", docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mix."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
