"""File sinks and sources: single-file CSV exports, CSV reports, Parquet with a
set number of files, and plain text files read as lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make Spark's CSV writer follow the common spreadsheet dialect:
# quote only fields holding a comma, quote or line break, double embedded
# quotes, keep surrounding spaces, write empty strings as nothing.
REPORT_CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "quoteAll": "false",
    "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

# Options under which a table is written as CSV and read back unchanged. Spaces are kept, nothing
# stands for null and two quotes for empty text. Spark's reader takes text that equals its
# nullValue for null, so that is set to a text that the writer never leaves unquoted.
_TABLE_CSV = {"sep": ",", "quote": '"', "escape": '"', "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TABLE_CSV_WRITE = {**_TABLE_CSV, "nullValue": "", "emptyValue": '""'}
TABLE_CSV_READ = {**_TABLE_CSV, "nullValue": "\n", "emptyValue": ""}


def write_single_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> str:
    """Write all rows, unsorted, as one comma-separated part file in the new folder ``path``.

    The rows are moved to one writer task by a shuffle, so the work that
    produced them stays parallel. The default mode fails if ``path`` exists."""
    df.repartition(1).write.mode(mode).option("header", str(header).lower()).csv(path)
    return path


def write_csv_report(df: DataFrame, path: str, order: Sequence[Column], header: bool = True,
                     line_sep: str = "\r\n", mode: str = "overwrite") -> str:
    """Write ``df`` as one CSV file in ``order``: header line, minimal quoting with
    doubled quotes, ``line_sep`` line ends. The default replaces an earlier report."""
    (df.repartition(1).sortWithinPartitions(*order)
       .write.mode(mode).options(**REPORT_CSV_OPTIONS).option("header", str(header).lower())
       .option("lineSep", line_sep).csv(path))
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
                    multi_line: bool = False) -> DataFrame:
    """Read CSV written by the sinks above. ``multi_line`` is needed only when
    quoted fields hold line breaks; it stops a file from being split across tasks."""
    return (spark.read.schema(schema).options(**REPORT_CSV_OPTIONS).option("header", str(header).lower())
                 .option("multiLine", str(multi_line).lower()).csv(path))


def read_csv_table(spark: SparkSession, path: str, names: Sequence[str] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header line. With ``schema`` no inference pass is
    made; otherwise types are inferred. ``names`` renames the columns by
    position and the read fails unless the count matches."""
    reader = spark.read.option("header", "true").option("sep", ",")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return rename_by_position(df, names) if names else df


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns of ``df`` by position; fail unless there are exactly ``len(names)``."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected exactly {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def write_parquet_files(df: DataFrame, path: str, files: int, mode: str = "errorifexists",
                        compression: str = "snappy") -> str:
    """Write ``df`` as Parquet into the new folder ``path`` as exactly ``files`` data files.

    A round-robin ``repartition(files)`` spreads the rows evenly; it is never
    coalesced by AQE. A single file has one writer task, which reads the table's own
    compressed columns instead of shuffled rows, several times their size. Spark writes no file for an empty partition, so the
    table must hold at least ``files`` rows; the count is checked after the
    write."""
    dealt = df.coalesce(1) if files == 1 else df.repartition(files)
    (dealt.write.mode(mode).option("compression", compression)
       .option("maxRecordsPerFile", 0).parquet(path))
    written = df.sparkSession.read.parquet(path).inputFiles()
    if len(written) != files:
        raise RuntimeError(f"{path}: wrote {len(written)} data files, expected {files}")
    return path


def read_text_lines(spark: SparkSession, glob: str, path_col: str = "path", line_sep: str | None = None) -> DataFrame:
    """Read every line of the text files matching ``glob`` (blank lines kept),
    with the file each line came from. By default a line ends at LF, CR LF or
    CR; with ``line_sep`` only that separator ends a line, so a CR inside a
    line is kept."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(glob).select(F.input_file_name().alias(path_col), "value")
