import math

import numpy as np
import pytest

from tallyfit.plans import cars, cars_sql
from tallyfit.sources import files
from tests.oracle import assert_matches, duck

EXACT = [
    ("car_records_load", cars.car_records_load, cars_sql.CAR_RECORDS_LOAD),
    ("car_table_preview", cars.car_table_preview, cars_sql.CAR_TABLE_PREVIEW),
    ("car_feature_assembly", cars.car_feature_assembly, cars_sql.CAR_FEATURE_ASSEMBLY),
    ("car_log_price_histogram", cars.car_log_price_histogram, cars_sql.CAR_LOG_PRICE_HISTOGRAM),
    ("car_null_profile", cars.car_null_profile, cars_sql.CAR_NULL_PROFILE),
    ("car_duplicate_rows", cars.car_duplicate_rows, cars_sql.CAR_DUPLICATE_ROWS),
    ("car_max_price_per_make_ranked", cars.car_max_price_per_make_ranked, cars_sql.CAR_MAX_PRICE_PER_MAKE_RANKED),
    ("car_price_by_year", cars.car_price_by_year, cars_sql.CAR_PRICE_BY_YEAR),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_independent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_preview_is_ordered(spark, odd):
    assert_matches(cars.car_table_preview(spark, odd), odd, cars_sql.CAR_TABLE_PREVIEW, ordered=True)


def test_load_refuses_other_column_counts(spark, odd):
    df = spark.read.parquet(f"{odd}/car_records.parquet")
    with pytest.raises(ValueError):
        cars.load_cars(df.drop("price"))
    with pytest.raises(ValueError):
        files.rename_by_position(df.withColumn("extra", df.price), ["a"] * 16)


def _valid_rows(data_dir):
    cols, rows = duck(data_dir, "SELECT * FROM car_records")
    idx = [cols.index(f) for f in cars.FEATURES]
    p = cols.index("price")

    def ok(r):
        return (all(r[i] is not None and not (isinstance(r[i], float) and math.isnan(r[i])) for i in idx)
                and r[p] is not None and math.isfinite(r[p]))
    return cols, rows, [r for r in rows if ok(r)], idx, p


def _lstsq(rows, idx, p):
    x = np.array([[float(r[i]) for i in idx] + [1.0] for r in rows])
    y = np.array([r[p] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, x @ beta, y


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ols_against_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, _, valid, idx, p = _valid_rows(data_dir)
    beta, fitted, y = _lstsq(valid, idx, p)
    coef = {r.term: r for r in cars.car_ols_coefficients(spark, data_dir).collect()}
    for i, name in enumerate(cars.FEATURES + ["intercept"]):
        assert coef[name].position == i
        assert math.isclose(coef[name].coefficient, beta[i], rel_tol=1e-6, abs_tol=1e-6)
        assert coef[name].rounded == round(coef[name].coefficient, 2) or abs(coef[name].rounded - coef[name].coefficient) <= 0.005 + 1e-9
    preds = sorted(r.prediction for r in cars.car_predictions(spark, data_dir).collect())
    assert len(preds) == len(valid)
    assert np.allclose(preds, sorted(fitted), rtol=1e-6)
    m = cars.car_regression_metrics(spark, data_dir).first()
    mse = float(np.mean((fitted - y) ** 2))
    assert m.rows_used == len(valid)
    assert math.isclose(m.rmse, math.sqrt(mse), rel_tol=1e-6)
    assert math.isclose(m.r2, 1 - mse / float(np.var(y)), rel_tol=1e-6)


def test_residuals_by_make_balance(spark, sf001):
    rows = cars.car_residuals_by_make(spark, sf001).collect()
    total = sum(r.cars * r.mean_residual for r in rows)
    scale = sum(r.cars * r.rmse for r in rows)
    assert abs(total) <= 1e-6 * scale


def test_price_histogram_uses_predictions(spark, sf001):
    _, _, valid, idx, p = _valid_rows(sf001)
    _, fitted, y = _lstsq(valid, idx, p)
    actual = np.log(y[y > 0])
    predicted = np.log(fitted[fitted > 0])
    lo, hi = min(actual.min(), predicted.min()), max(actual.max(), predicted.max())
    edges = np.linspace(lo, hi, 31)
    got = {(r.series, r.bin): r["count"] for r in cars.car_price_histogram(spark, sf001).collect()}
    assert len(got) == 60
    for name, values in [("actual", actual), ("predicted", predicted)]:
        counts, _ = np.histogram(values, bins=edges)
        mine = [got[(name, b)] for b in range(30)]
        assert sum(mine) == len(values)
        assert max(abs(a - b) for a, b in zip(mine, counts)) <= 2


def test_split_sizes(spark, odd):
    rows = {r.split: r.row_count for r in cars.car_split_sizes(spark, odd).collect()}
    n = len(duck(odd, "SELECT 1 FROM car_records")[1])
    assert rows["train"] + rows["test"] == n
    assert abs(rows["test"] - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_held_out_regression_refits_on_the_rest(spark, sf001):
    cols, rows, _, idx, p = _valid_rows(sf001)
    scored = cars.car_price_regression(spark, sf001).collect()
    remaining = {}
    for r in rows:
        remaining[_key(r)] = remaining.get(_key(r), 0) + 1
    for r in scored:
        k = _key(tuple(r)[:16])
        remaining[k] -= 1
    train = [k for k, c in remaining.items() for _ in range(c)]
    valid_train = [r for r in train if all(r[i] is not None and r[i] != "nan" for i in idx)
                   and r[p] is not None and r[p] != "nan" and math.isfinite(r[p])]
    beta, _, _ = _lstsq(valid_train, idx, p)
    for r in scored:
        expected = float(np.dot([float(r[i]) for i in idx] + [1.0], beta))
        assert math.isclose(r.prediction, expected, rel_tol=1e-6, abs_tol=1e-6)


def test_quantiles_rank_error(spark, odd):
    _, rows = duck(odd, "SELECT price FROM car_records WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)")
    prices = sorted(r[0] for r in rows)
    n = len(prices)
    got = cars.car_price_quantiles_approx(spark, odd).collect()
    assert [r.q for r in got] == cars.QUANTILES
    for r in got:
        pos = [i + 1 for i, v in enumerate(prices) if v == r.price]
        assert any(abs(q - r.q * n) <= 0.01 * n + 1 for q in pos)
