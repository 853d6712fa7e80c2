"""Jobs that start from text and CSV files."""

import os

import pytest

from tallyfit.plans import books, cars
from tallyfit.sources import files


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_words_of_matching_files(spark, scratch):
    write(scratch, "books/a.txt", "Don't  stop\rcafé 42nd\r\nstop „tak\n\n")
    write(scratch, "books/b.txt", "Stop\tnow")
    write(scratch, "books/archive/c.txt", "never")
    write(scratch, "books/d.md", "never")
    got = books.word_count_from_files(spark, f"{scratch}/books/*.txt", f"{scratch}/out")
    assert {tuple(r) for r in got.collect()} == {("don", 1), ("stop", 3), ("caf", 1)}
    with pytest.raises(Exception, match="(?i)exist"):
        books.word_count_from_files(spark, f"{scratch}/books/*.txt", f"{scratch}/out")


def test_car_job_from_csv(spark, odd, scratch):
    table = cars.car_records_load(spark, odd)
    table.write.options(**files.TABLE_CSV_WRITE).csv(f"{scratch}/cars")
    got = cars.car_price_from_csv(spark, f"{scratch}/cars")
    assert got.columns == [*table.columns, "prediction"] and got.count() > 100
    assert got.drop("prediction").exceptAll(table).count() == 0
    table.drop("price").write.options(**files.TABLE_CSV_WRITE).csv(f"{scratch}/short")
    with pytest.raises(ValueError):
        cars.car_price_from_csv(spark, f"{scratch}/short")


def test_csv_keeps_null_and_empty_text_apart(spark, scratch):
    rows = [(None, "", " a ", 'say "b", c\\'), ("", None, "N/A", "")]
    spark.createDataFrame(rows, "a string, b string, c string, d string").write.options(**files.TABLE_CSV_WRITE).csv(f"{scratch}/t")
    got = spark.read.options(**files.TABLE_CSV_READ).csv(f"{scratch}/t")
    assert {tuple(r) for r in got.collect()} == set(rows)
