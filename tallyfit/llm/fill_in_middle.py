"""Fill-in-the-middle training texts.

A text is cut at two of its unit borders into prefix, middle and suffix, and the middle
is moved to the end, so that a model learns to write it from both sides. One full match of
``(unit)*`` keeps every repetition of the unit: the ends of the captures are all
borders, which gives their number and both cuts without a search through the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.tokens import column, slices
from tallyfit.sources.tables import table_path

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Settings:
    """``unit``: pattern of a unit; texts are cut between units. ``rate``: percent of texts
    that are rearranged; ``suffix_first``: percent of those that begin with the suffix."""

    unit: str = LINES
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7


def unit_ends(text: str, unit: regex.Pattern) -> list[int]:
    """Where each unit of ``text`` ends. A text that units do not fill has none."""
    match = unit.fullmatch(text)
    return match.ends(1) if match else []


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _rearranged(settings: Settings):
    """Batches of (text, drawn, ...) to the same rows with their number of units, form, output and lengths."""
    def one(text: str, drawn: list[int], unit: regex.Pattern) -> tuple:
        ends = [0, *unit_ends(text, unit)]
        n, (first, second, chance, order) = len(ends) - 1, drawn
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= settings.rate:
            return n, "plain", text, None, None
        a, b = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < settings.suffix_first:
            return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", a, b - a
        return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", a, b - a

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = regex.compile(f"({settings.unit})*")
        for batch in slices(batches, text="fim_text"):
            rows = [one(text or "", drawn, unit) for text, drawn in zip(column(batch, "fim_text").to_pylist(), column(batch, "fim_draws").to_pylist(), strict=True)]
            n, form, output, prefix, middle = zip(*rows, strict=True)
            made = [pa.array(n, pa.int64()), pa.array(form), pa.array(output, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["row", "fim_units", "fim_form", "fim_text", "fim_prefix_chars", "fim_middle_chars"])
    return run


def fill_in_middle(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rearrange every ``text``: the rows of ``docs`` with ``fim_units, fim_form, fim_text, fim_prefix_chars, fim_middle_chars``.

    ``fim_form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``. Empty texts and texts that hold one of the marks stay plain, and then both
    lengths are null. A null text is empty. Where a text is cut depends on its doc_id
    and the seed, so reruns agree and rows that repeat a doc_id and text give the same; a null
    doc_id counts as empty. Input columns with the names of new ones are replaced."""
    names = ["fim_units", "fim_form", "fim_text", "fim_prefix_chars", "fim_middle_chars"]
    kept = [name for name in docs.columns if name.lower() not in names]
    row = F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row")
    rows = docs.select(row, F.col("text").alias("fim_text"), F.array(*draws(F.col("doc_id"), settings.seed)).alias("fim_draws"))
    schema = rows.select("row").schema
    for name in names:
        schema = schema.add(name, "string" if name in ("fim_form", "fim_text") else "long")
    return rows.mapInArrow(_rearranged(settings), schema).select("row.*", *names)


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    joined = {name: F.concat(*(F.get(parts, F.lit(i)) for i in order)) for name, order in (("psm", (1, 3, 2)), ("spm", (2, 3, 1)))}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut at line ends: form and lengths, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return made.select("doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), F.col("fim_prefix_chars").alias("prefix_chars"),
                       F.col("fim_middle_chars").alias("middle_chars"), F.sha2("fim_text", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))
