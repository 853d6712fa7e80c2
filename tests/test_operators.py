import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.operators import regression as R
from tallyfit.operators.counting import top_k, top_k_per_group
from tallyfit.operators.profiles import column_profile, duplicate_rows
from tallyfit.operators.ranking import global_rank, rank_within
from tallyfit.operators.sketches import frequent_items
from tallyfit.operators.splits import hash_bucket


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "price double, prediction double")
    m = R.regression_metrics(df).first()
    assert (m.rows_used, m.rmse, m.r2) == (3, 1.0, -0.5)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "price double, prediction double")
    assert R.regression_metrics(flat).first().r2 is None


def test_ols_drops_invalid_rows(spark):
    rows = [(0.0, 0.0, 5.0), (1.0, 0.0, 7.0), (0.0, 1.0, 2.0), (1.0, 1.0, 4.0), (2.0, 1.0, 6.0),
            (None, 1.0, 99.0), (float("nan"), 0.0, 99.0), (3.0, 3.0, None), (3.0, 3.0, float("inf"))]
    df = spark.createDataFrame(rows, "a double, b double, price double")
    model = R.fit_numeric_ols(df, ["a", "b"], "price")
    coef = {r.term: r.coefficient for r in R.coefficient_table(spark, model, ["a", "b"]).collect()}
    assert math.isclose(coef["a"], 2, abs_tol=1e-9) and math.isclose(coef["b"], -3, abs_tol=1e-9)
    assert math.isclose(coef["intercept"], 5, abs_tol=1e-9)
    assert df.where(R.valid_for_fit(["a", "b"], "price")).count() == 5


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    rows = global_rank(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    assert [r.v for r in ranked] == sorted((r.v for r in rows), reverse=True)


def test_ranks_of_many_rows_and_of_one_large_group(spark):
    n = 200_000
    df = spark.range(0, n, numPartitions=9).select((F.col("id") * 7919 % n).alias("v"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("g"))
    ranked = global_rank(df, [F.col("v").desc()])
    assert ranked.where(F.col("rank") == n - F.col("v")).count() == n
    rows = rank_within(df, ["g"], [F.col("v").asc()]).toPandas()
    assert len(rows) == n and (rows.groupby("g", dropna=False).v.rank() == rows["rank"]).all()


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 2), ("g", "c", 1), ("h", "z", 5)], "g string, word string, n long")
    order = [F.col("n").desc(), F.col("word").asc()]
    assert [(r.word, r["rank"]) for r in top_k(df, 2, order).orderBy("rank").collect()] == [("z", 1), ("a", 2)]
    got = sorted((r.g, r["rank"], r.word) for r in top_k_per_group(df, ["g"], 2, order).collect())
    assert got == [("g", 1, "a"), ("g", 2, "b"), ("h", 1, "z")]


def test_profile_and_duplicates(spark):
    df = spark.createDataFrame([("N/A", float("nan"), 1), (None, None, 1), ("N/A", float("nan"), 1)],
                               "t string, d double, i int")
    prof = {r.column_name: r for r in column_profile(df, text_markers={"na_text": "N/A"}).collect()}
    assert (prof["t"].nulls, prof["t"].nans, prof["t"].na_text) == (1, 0, 2)
    assert (prof["d"].nulls, prof["d"].nans, prof["d"].na_text) == (1, 2, 0)
    dups = duplicate_rows(df).collect()
    assert len(dups) == 1 and dups[0].copies == 2


def test_hash_bucket_known_value(spark):
    import hashlib
    expected = int(hashlib.md5(b"42:1000017").hexdigest()[:8], 16) % 100
    got = spark.range(1).select(hash_bucket(F.lit(1000017))).first()[0]
    assert got == expected


def test_frequent_items_against_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{int(x)}" for x in rng.zipf(1.5, 20000) if x < 5000]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    counts = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    n = len(words)
    got = {r.item: r.est_count for r in frequent_items(df, "word", 0.005, 0.0005).collect()}
    assert {w for w, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[w] >= 0.004 * n and abs(got[w] - counts[w]) <= 0.0005 * n for w in got)


def test_rank_within_groups_spanning_partitions(spark):
    df = spark.range(0, 3000, numPartitions=5).select(
        F.when(F.col("id") < 2500, "big").otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 3000).alias("v"))
    rows = rank_within(df, ["g"], [F.col("v").desc()]).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append((r["rank"], r.v))
    for g, items in by_group.items():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted((v for _, v in items), reverse=True)


def test_hash_split_ignores_partitioning_and_order(spark):
    from tallyfit.operators.splits import hash_split
    ids = spark.range(5000).withColumnRenamed("id", "listing_id")
    a = {r.listing_id: (r.bucket, r.split) for r in hash_split(ids.repartition(1), "listing_id").collect()}
    b = {r.listing_id: (r.bucket, r.split) for r in
         hash_split(ids.repartition(13).orderBy(F.rand(7)), "listing_id").collect()}
    assert a == b
    share = sum(1 for bucket, _ in a.values() if bucket < 80) / len(a)
    assert 0.77 < share < 0.83
