"""Physical-plan properties that keep the jobs efficient on large inputs."""

import pytest

from tallyfit.plans import books, cars, listings


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_top_words_is_a_partial_count_and_a_top_k(spark, sf001, capsys):
    plan = _plan(books.top_words(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_latest_snapshot_reduces_hot_keys_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(listings.listing_latest_snapshot(spark, sf001), capsys)
    assert "partial_max_by" in plan and "partial_count" in plan
    # rows move by key and time, never by all of their columns
    assert "room_type" not in " ".join(line for line in plan.splitlines() if "hashpartitioning" in line)


def test_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = _plan(cars.car_price_by_year(spark, sf001), capsys)
    assert "ReadSchema: struct<year:int,price:double>" in plan
    assert "PushedFilters: [IsNotNull(price)]" in plan
    # the ranked job stores its sorted rows, so the scan shows in the step before
    raw = spark.read.parquet(f"{sf001}/listings.parquet")
    plan = _plan(listings.latest_snapshots(raw, columns=["neighbourhood_cleansed", "price"]), capsys)
    assert "ReadSchema: struct<listing_id:bigint,last_scraped:timestamp_ntz,neighbourhood_cleansed:string,price:double>" in plan


@pytest.mark.parametrize("job", [books.bigram_counts, books.vocabulary_size_per_book,
                                 cars.car_duplicate_rows,
                                 listings.listing_category_index])
def test_no_cartesian_products_or_python_in_hot_paths(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert bad not in plan
