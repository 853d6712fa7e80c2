"""Benchmark decontamination with a positional inverted index.

The index has a row per occurrence of a term: ``term, doc_id, position``. A phrase is
found by its rarest terms: their posting lists are shifted by each term's
offset in the phrase and intersected, which leaves (document, start) pairs. All
steps are joins and aggregates over postings, so a frequent term is spread over
tasks, and only the starting terms' postings are stored when phrases are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.sources.tables import table_path

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between terms, after lower-casing: all ASCII but digits and a-z
WINDOW = 13
START_TERMS = 2  # posting lists intersected per phrase
SMALL_ROWS, SMALL_BYTES = 200_000, 64 << 20  # a side is sent to all tasks only if it has no more rows and bytes than this
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Plain ASCII text takes the faster built-in function."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def terms(text: Column) -> Column:
    """The terms of a text in order; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAK), "")


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its rows and their size as text allow it; else Spark joins by shuffle."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(SMALL_ROWS + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= SMALL_ROWS and size <= SMALL_BYTES else df


def build_index(docs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Postings ``term, doc_id, position`` (from 0) of ``docs``, for all terms or for those of ``only``."""
    postings = docs.select("doc_id", F.posexplode_outer(terms(F.col("text"))).alias("position", "term"))
    return (postings.where("term is not null") if only is None else postings.join(only, "term")).select("term", "doc_id", "position")


def phrase_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct runs of ``size`` consecutive item terms, or the whole of a shorter item: ``phrase_id, words``, with ``item_ids``."""
    words = items.select("item_id", terms(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
    return runs.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).select(F.xxhash64("words").alias("phrase_id"), "words", "item_ids")


def starting_terms(phrases: DataFrame, counts: DataFrame, n: int = START_TERMS) -> DataFrame:
    """The ``n`` rarest places of each phrase by corpus frequency: ``term, phrase_id, offset, needed``.

    ``needed``: how many places were chosen. A phrase with a term that the corpus lacks has none."""
    places = phrases.select("phrase_id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term")).join(counts, "term")
    by_phrase = Window.partitionBy("phrase_id")
    ranked = places.withColumns({"found": F.count(F.lit(1)).over(by_phrase), "rarity": F.row_number().over(by_phrase.orderBy("n", "offset"))})
    chosen = ranked.where((F.col("found") == F.col("size")) & (F.col("rarity") <= n))
    return chosen.select("term", "phrase_id", "offset", F.least("size", F.lit(n)).alias("needed"))


def intersect(index: DataFrame, starts: DataFrame) -> DataFrame:
    """Where all starting terms of a phrase stand at their offsets: ``doc_id, phrase_id, start``."""
    shifted = index.join(starts, "term").withColumn("start", F.col("position") - F.col("offset")).where("start >= 0")
    lists = shifted.groupBy("doc_id", "phrase_id", "start").agg(F.count_distinct("offset").alias("lists"), F.first("needed").alias("needed"))
    return lists.where("lists = needed").select("doc_id", "phrase_id", "start")


def exact_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every occurrence of every phrase in a full index: ``doc_id, phrase_id, start``."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 0
    return intersect(index, starting_terms(phrases, counts, longest))


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Places where all different terms of a phrase stand, in any order, within ``span`` positions: ``doc_id, phrase_id, start``.

    Each occurrence of the phrase's rarest term looks at the postings around it, so
    only documents with that term are read further. ``start`` is the first position of a
    shortest run that holds all terms; one row per rarest-term occurrence that has such a run."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarest = starting_terms(phrases, counts, 1).select("term", "phrase_id")
    anchors = index.join(rarest, "term").select("doc_id", "phrase_id", F.col("position").alias("anchor"))
    wanted = phrases.select("phrase_id", F.size(F.array_distinct("words")).alias("needed"), F.explode(F.array_distinct("words")).alias("term"))
    near = (anchors.join(wanted, "phrase_id").join(index, ["doc_id", "term"])
            .where(F.abs(F.col("position") - F.col("anchor")) < span))
    lists = near.groupBy("doc_id", "phrase_id", "anchor").agg(F.first("needed").alias("needed"), F.collect_list(F.struct("position", "term")).alias("places"))

    def run(first: Column) -> Column:
        inside = F.filter("places", lambda p: (p["position"] >= first["position"]) & (p["position"] < first["position"] + span))
        last = F.array_max(F.transform(F.array_distinct(F.transform(inside, lambda p: p["term"])), lambda t: F.array_min(
            F.transform(F.filter(inside, lambda p: p["term"] == t), lambda p: p["position"]))))
        holds = F.size(F.array_distinct(F.transform(inside, lambda p: p["term"]))) == F.col("needed")
        return F.when(holds, F.struct((last - first["position"]).alias("length"), first["position"].alias("start")))

    best = F.array_min(F.transform("places", run))
    return lists.select("doc_id", "phrase_id", best["start"].alias("start")).where("start is not null").distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, percent: int = 5) -> DataFrame:
    """How much of each document repeats benchmark items: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    A word is hit if it lies in a run of ``size`` words (A-Z lower-cased, punctuation
    left out) that an item has too; an item with fewer words is one run. A document is
    contaminated if at least ``percent`` of its words are hit. ``item_ids`` are the items
    with such a run, in string order. Null texts have no words. One row per row of
    ``docs``; rows that repeat a doc_id should repeat its text. In a row without
    doc_id words are counted, but none is hit. Without items nothing is hit."""
    phrases = phrase_windows(items, size).checkpoint()
    vocabulary = small(phrases.select(F.explode("words").alias("term")).distinct().checkpoint())
    counts = build_index(docs, vocabulary).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    starts = starting_terms(phrases, counts).checkpoint()
    index = build_index(docs, small(starts.select("term").distinct()))
    found = intersect(index, small(starts)).join(small(phrases.select("phrase_id", F.size("words").alias("length"), "item_ids")), "phrase_id")
    per_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "phrase_id", "item_ids")).alias("found")).checkpoint()

    # The remaining words of each place are compared by a hash of the whole run.
    joined = docs.select("doc_id", terms(F.col("text")).alias("words")).join(small(per_doc), "doc_id", "left")
    hits = F.filter("found", lambda f: F.xxhash64(F.slice("words", f["start"] + 1, f["length"])) == f["phrase_id"])
    counted = joined.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("found").isNotNull(), hits).alias("hits"))
    places = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    item_ids = F.array_sort(F.array_distinct(F.transform(F.flatten(F.transform("hits", lambda h: h["item_ids"])), lambda i: i.cast("string"))))
    result = counted.select("doc_id", "n_words", F.when(F.col("hits").isNull(), 0).otherwise(F.size(places)).cast("long").alias("n_hit"),
                            F.coalesce(item_ids, F.array().cast("array<string>")).alias("item_ids"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contamination of every document by the benchmark items."""
    found = contamination(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
