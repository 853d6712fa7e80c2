import glob
import math
import os
import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tallyfit.session import stored
from tallyfit.plans import listings as L
from tallyfit.plans import listings_sql
from tests.oracle import assert_matches, duck

EXACT = [
    ("listing_latest_snapshot", L.listing_latest_snapshot, listings_sql.LISTING_LATEST_SNAPSHOT),
    ("listing_hash_split", L.listing_hash_split, listings_sql.LISTING_HASH_SPLIT),
    ("listing_null_profile", L.listing_null_profile, listings_sql.LISTING_NULL_PROFILE),
    ("listing_category_index", L.listing_category_index, listings_sql.LISTING_CATEGORY_INDEX),
    ("listing_category_levels", L.listing_category_levels, listings_sql.LISTING_CATEGORY_LEVELS),
    ("listing_max_price_per_neighbourhood_ranked", L.listing_max_price_per_neighbourhood_ranked,
     listings_sql.LISTING_MAX_PRICE_PER_NEIGHBOURHOOD_RANKED),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_independent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_one_hot(spark, odd):
    got = L.listing_one_hot(spark, odd)
    assert_matches(got.select("listing_id", "room_type", "idx"), odd, listings_sql.LISTING_ONE_HOT_INDEX)
    m = got.agg(F.max("idx")).first()[0] + 1
    for r in got.collect():
        assert len(r.slots) == m - 1
        assert r.slots == [1.0 if i == r.idx else 0.0 for i in range(m - 1)]


def test_latest_snapshot_ignores_order_and_copies(spark):
    rows = [(1, "2019-01-02", 10.0), (1, "2019-01-01", 20.0), (1, "2019-01-02", 10.0), (2, "2019-01-01", 5.0)]
    df = spark.createDataFrame(rows, "listing_id long, last_scraped string, price double")
    got = sorted(tuple(r) for r in L.latest_snapshots(df, with_count=True).collect())
    assert got == [(1, "2019-01-02", 10.0, 2), (2, "2019-01-01", 5.0, 1)]


def test_impute_flags_laws(spark, odd):
    raw = {r[0]: r for r in duck(odd, "SELECT * FROM (" + listings_sql.LISTING_LATEST_SNAPSHOT + ")")[1]}
    cols = duck(odd, listings_sql.LISTING_LATEST_SNAPSHOT + " LIMIT 0")[0]
    got = L.listing_impute_flags(spark, odd).collect()
    assert len(got) == len(raw)
    fills = {}
    for r in got:
        src = raw[r.listing_id]
        for c in L.FLAGGED:
            v = src[cols.index(c)]
            missing = v is None or (isinstance(v, float) and math.isnan(v))
            assert r[f"{c}_na"] == (1.0 if missing else 0.0)
            if missing:
                assert fills.setdefault(c, r[c]) == r[c]
            else:
                assert r[c] == v
    for c, f in fills.items():
        present = [s[cols.index(c)] for s in raw.values() if s[cols.index(c)] is not None
                   and not math.isnan(s[cols.index(c)])]
        assert min(present) <= f <= max(present)


def test_median_impute_bounds(spark, odd):
    cols, rows = duck(odd, listings_sql.LISTING_LATEST_SNAPSHOT)
    for r in L.listing_median_impute_approx(spark, odd).collect():
        values = sorted(x[cols.index(r.column_name)] for x in rows if x[cols.index(r.column_name)] is not None
                        and not math.isnan(x[cols.index(r.column_name)]))
        assert r.present == len(values) and r.missing == len(rows) - len(values)
        pos = [i + 1 for i, v in enumerate(values) if v == r.median]
        assert any(abs(p - r.present / 2) <= 0.01 * r.present + 1 for p in pos)


def _design(spark, rows, model):
    out = model.transform(rows).select("listing_id", vector_to_array("features").alias("f"), "price").toPandas()
    x = np.hstack([np.array(out.f.tolist()), np.ones((len(out), 1))])
    return out, x


def test_feature_vector_layout(spark, odd):
    got = L.listing_feature_vector(spark, odd).collect()
    n_slots = None
    for r in got:
        n_slots = n_slots or len(r.features)
        assert len(r.features) == n_slots
        flags = r.features[-10:]
        assert all(v in (0.0, 1.0) for v in flags)


def test_feature_lists_are_dealt_evenly_over_tasks(spark, odd):
    tasks = L.listing_feature_vector(spark, odd).groupBy(F.spark_partition_id()).count().collect()
    sizes = [r["count"] for r in tasks]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 1.5 * min(sizes)


def test_regression_metrics_match_numpy(spark, odd):
    rows, model = L._model_on_all_eligible(spark, odd)
    out, x = _design(spark, rows, model)
    beta, *_ = np.linalg.lstsq(x, out.price.values, rcond=None)
    err = x @ beta - out.price.values
    m = L.listing_regression_metrics(spark, odd).first()
    assert m.rows_used == len(out)
    assert math.isclose(m.rmse, math.sqrt(np.mean(err ** 2)), rel_tol=1e-6)
    assert math.isclose(m.r2, 1 - np.mean(err ** 2) / np.var(out.price.values), rel_tol=1e-6)


def test_unseen_categories_get_null_predictions(spark, odd, scratch):
    path = os.path.join(scratch, "model")
    L.listing_price_model(spark, odd, model_dir=path)
    model = L.load_price_model(path)
    latest = L.latest_snapshots(spark.read.parquet(f"{odd}/listings.parquet")).limit(3)
    odd_rows = latest.withColumn("room_type", F.lit("Castle (made up for the test)"))
    got = L.score_listings(model, odd_rows.unionByName(latest.withColumn("latitude", F.lit(None).cast("double"))))
    assert got.count() == 6
    assert got.where(F.col("prediction").isNotNull()).count() == 0


def test_parquet_rewrite_file_counts(spark, odd, scratch):
    out = os.path.join(scratch, "rewrite")
    back = L.listing_parquet_rewrite(spark, odd, file_counts=(1, 100), out_dir=out)
    for n in (1, 100):
        parts = glob.glob(os.path.join(out, f"files={n}", "part-*.parquet"))
        assert len(parts) == n and all(".snappy." in p for p in parts)
    raw = spark.read.parquet(f"{odd}/listings.parquet")
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        L.listing_parquet_rewrite(spark, odd, file_counts=(1,), out_dir=out)


def test_price_drift_against_numpy(spark, odd):
    rows, model = L._model_on_all_eligible(spark, odd)
    out = model.transform(rows).select("last_scraped", vector_to_array("features").alias("f"), "price").toPandas()
    x = np.hstack([np.array(out.f.tolist()), np.ones((len(out), 1))])
    beta, *_ = np.linalg.lstsq(x, out.price.values, rcond=None)
    out["r"] = out.price.values - x @ beta
    out["month"] = out.last_scraped.dt.to_period("M").dt.start_time.dt.date
    got = {r.month: r for r in L.listing_price_drift(spark, odd).collect()}
    assert sum(r.rows for r in got.values()) == len(out)
    for month, part in out.groupby("month"):
        r = got[month]
        assert r.rows == len(part)
        assert math.isclose(r.rmse, float(np.sqrt(np.mean(part.r ** 2))), rel_tol=1e-5)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_hot_matches_independent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(L.listing_one_hot(spark, data_dir), data_dir, listings_sql.LISTING_ONE_HOT)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_vector_positions_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, listings_sql.LISTING_LATEST_SNAPSHOT)
    at = {c: cols.index(c) for c in cols}

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    labels = {}
    for c in L.CATEGORIES:
        counts = {}
        for r in rows:
            if r[at[c]] is not None:
                counts[r[at[c]]] = counts.get(r[at[c]], 0) + 1
        labels[c] = sorted(counts, key=lambda v: (-counts[v], v))
    expected = {}
    for r in rows:
        if any(r[at[c]] is None for c in L.CATEGORIES) or any(missing(r[at[c]]) for c in L.SPEC.unflagged):
            continue
        vec = []
        for c in L.CATEGORIES:
            k, m = labels[c].index(r[at[c]]), len(labels[c])
            vec += [1.0 if i == k else 0.0 for i in range(m - 1)]
        vec += [None if missing(r[at[c]]) else float(r[at[c]]) for c in L.NUMBERS]  # None: a filled value
        vec += [1.0 if missing(r[at[c]]) else 0.0 for c in L.FLAGGED]
        expected[r[at["listing_id"]]] = vec
    got = {r.listing_id: r.features for r in L.listing_feature_vector(spark, data_dir).collect()}
    assert set(got) == set(expected)
    fills = {}
    for key, vec in expected.items():
        assert len(got[key]) == len(vec)
        for i, (g, e) in enumerate(zip(got[key], vec)):
            if e is None:
                assert fills.setdefault(i, g) == g  # one fill value per column
            else:
                assert g == e, (key, i, g, e)


@pytest.mark.parametrize("values", [["Flat"], ["Flat", ""], ["", ""]])
def test_categories_of_one_value_or_empty_text(spark, odd, scratch, values):
    # The room types are made up for the test.
    path = os.path.join(scratch, "tables")
    raw = spark.read.parquet(f"{odd}/listings.parquet")
    kinds = F.array(*[F.lit(v) for v in values])
    raw.withColumn("room_type", F.get(kinds, F.pmod("listing_id", F.lit(len(values))).cast("int"))).write.parquet(f"{path}/listings.parquet")
    slots = L.listing_one_hot(spark, path).collect()
    assert slots and all(r.slots == [float(r.idx == i) for i in range(len(set(values)) - 1)] for r in slots)
    assert L.listing_feature_vector(spark, path).count() > 0
    model_dir = os.path.join(scratch, "model")
    assert L.listing_price_model(spark, path, model_dir=model_dir).where("prediction is not null").count() > 0
    assert L.load_price_model(model_dir)


def test_held_out_listings_do_not_depend_on_partitions(spark, odd, scratch):
    latest = L.latest_snapshots(spark.read.parquet(f"{odd}/listings.parquet")).transform(stored)
    held_out = [{r.listing_id for r in L.train_price_model(spark, latest.repartition(n), os.path.join(scratch, f"m{n}"))[1].collect()} for n in (2, 8)]
    assert held_out[0] and held_out[0] == held_out[1]


@pytest.mark.parametrize("job", [L.listing_regression_metrics, L.listing_price_drift, L.listing_saved_model_scoring])
def test_scoring_code_is_short_enough_for_the_jvm_to_compile(spark, odd, capsys, job):
    scored = job(spark, odd)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the generated code is shown for final plans only
    try:
        scored.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods are interpreted
