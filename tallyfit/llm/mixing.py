"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over the source's size, times a priority that favours
longer texts, which teach a model longer context. The whole part is taken for certain, and the rest is the document's inclusion probability p in an
unequal-probability sample: documents are ranked by random odds over inclusion
odds, (u / (1 - u)) / (p / (1 - p)), and taken from the front of their source
until the target is reached. u is a hash of the id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm.phrases import small
from tallyfit.operators.ranking import global_rank
from tallyfit.sources.tables import table_path

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # given to the sources in code-point order, repeating
MAX_COPIES = 3
CORRECTIONS = 3
FAVOUR, HALFWAY = 10, 300  # percent by which empty texts fall short of, and very long ones exceed, a text of so many words


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The total size is shared by weight. No target exceeds ``max_copies`` times its
    source's size; what is cut off is shared again by weight among the others until
    none is above. Only sums reach the driver, once per resharing."""
    sources = sources.checkpoint()
    cap = F.col("source_size") * max_copies
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (total or 0) / (weight or 1), 0
    while True:
        above = cap < F.col("weight") * level
        n, cut, free = sources.agg(F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, cap)), F.lit(0)),
                                   F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not free:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))
        level, capped = (total - cut) / free, n


def uniform(column: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the value and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(column, F.lit(seed)), 11) + 0.5) / float(1 << 53)


def sample_copies(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = 29) -> DataFrame:
    """Add ``copies`` to rows of ``doc_id, source, size, source_size, target``.

    A ``priority`` column, if there is one, scales a document's expected copies
    within its source (1 for all without it). The sample of a source ends where its
    words come nearest to the target; up to ``CORRECTIONS`` documents then close what is left. Every row counts as a
    document of its own, also repeated ones; a null source is a source.

    A source may hold any share of the rows: they are sorted over all partitions,
    and each partition's words of each source give the offset of the next."""
    priority = F.coalesce(F.col("priority").cast("double"), F.lit(1.0)) if "priority" in docs.columns else F.lit(1.0)
    expected = F.least(F.lit(float(max_copies)), priority * F.col("target") / F.greatest("source_size", F.lit(1)))
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    u = uniform(F.col("doc_id"), seed)
    drawn = (docs.withColumn("_key", key).withColumn("_expected", expected)
             .withColumn("_whole", F.floor("_expected")).withColumn("_p", F.col("_expected") - F.col("_whole"))
             .withColumn("_rank", F.when(F.col("_p") > 0, F.log(u / (1 - u)) - F.log(F.col("_p") / (1 - F.col("_p"))))
                         .otherwise(F.lit(float("inf"))))
             .withColumn("_size", F.when(F.col("_whole") < max_copies, F.col("size")).otherwise(0)))
    order = ["_rank", "doc_id", "size"]
    drawn = drawn.repartitionByRange("_key", *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    sums = drawn.groupBy("_key", "_part").agg(F.sum("_size").alias("_words"), F.sum(F.col("_whole") * F.col("size")).alias("_certain"))
    source = Window.partitionBy("_key")
    sums = sums.select("_key", "_part", F.sum("_certain").over(source).alias("_certain"),
                       F.coalesce(F.sum("_words").over(source.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_offset"))
    before = F.coalesce(F.sum("_size").over(Window.partitionBy("_key", "_part").orderBy(*order)
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = ((F.col("_whole") < max_copies)
             & (F.col("_offset") + F.col("_before") + F.col("_size") / 2 <= F.col("target") - F.col("_certain")))
    drawn = (drawn.withColumn("_before", before).join(sums, ["_key", "_part"]).withColumn("_taken", taken)
             .select(*docs.columns, "_key", "_whole", "_taken", "_size", F.monotonically_increasing_id().alias("_row")).checkpoint())

    # The document at the cut may be long. In each source, take or leave the documents that close most of the gap.
    # There is a row per source in these tables, so no source is moved as a whole.
    for _ in range(CORRECTIONS):
        change = F.when(F.col("_taken"), -F.col("_size")).otherwise(F.col("_size"))
        words = (F.col("_whole") + F.col("_taken").cast("int")) * F.col("size")
        gaps = drawn.groupBy("_key").agg((F.max("target") - F.sum(words)).alias("_gap"))
        closer = drawn.join(small(gaps.checkpoint()), "_key").where(F.abs(F.col("_gap") - change) < F.abs("_gap"))
        last = closer.groupBy("_key").agg(F.min_by("_row", F.struct(F.abs(F.col("_gap") - change), "doc_id", "_row")).alias("_last"))
        taken = F.col("_taken") != F.coalesce(F.col("_row") == F.col("_last"), F.lit(False))
        drawn = drawn.join(small(last.checkpoint()), "_key", "left").withColumn("_taken", taken).drop("_last")
    return drawn.withColumn("copies", (F.col("_whole") + F.col("_taken").cast("int")).cast("int")).select(*docs.columns, "copies")


def length_priority(size: Column) -> Column:
    """How much a text of ``size`` words is favoured, in thousandths.

    Whole numbers, so that their sums don't depend on the order of the rows. The range is
    narrow enough for a source to reach any target up to ``MAX_COPIES`` times its size."""
    return 1000 - 10 * FAVOUR + F.floor(F.lit(20 * FAVOUR) * size / (size + HALFWAY))


def mix(docs: DataFrame) -> DataFrame:
    """Copies of each document of ``documents`` in the mix: ``doc_id, source, size,
    source_size, target, copies``, one row per document.

    Sizes are words; a null text has none. Within a source, longer texts have higher
    inclusion odds (``length_priority``), scaled so that its expected words equal its target. Sources in code-point order, null last,
    weigh 5, 2, 1, 5, ... An empty table gives no rows."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACES), "")
    sized = docs.select("doc_id", "source", F.size(words).cast("long").alias("size")).checkpoint()
    favoured = length_priority(F.col("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(favoured * F.col("size")).alias("_favoured"))
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "_n")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("_n") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    targets = source_targets(ranked.select(F.col("source").alias("_source"), "source_size", "_favoured", weight.alias("weight")))
    joined = sized.join(small(targets.drop("weight").checkpoint()), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    priority = favoured * F.col("source_size") / F.greatest("_favoured", F.lit(1))
    return sample_copies(joined.withColumn("priority", priority).drop("_favoured")).drop("priority")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources takes from it, repeats counted."""
    mixed = mix(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
