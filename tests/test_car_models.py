"""Tree models and price ranges of cars, and residuals against numpy."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyfit.plans import cars
from tests.test_cars import _lstsq, _valid_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trees_beat_the_straight_line(spark, request, which):
    data_dir = request.getfixturevalue(which)
    valid = cars.valid_positive(cars.car_records_load(spark, data_dir)).toPandas()
    held = cars.car_price_nonlinear_model(spark, data_dir).toPandas()
    assert 0.1 < len(held) / len(valid) < 0.3 and (held.prediction > 0).all()
    key = lambda frame: frame[valid.columns].astype(object).where(frame[valid.columns].notna(), None).apply(tuple, axis=1)
    seen = set(key(held))
    fitted = valid[[row not in seen for row in key(valid)]]
    assert len(fitted) + len(held) == len(valid)  # equal rows are on the same side
    design = lambda frame: np.column_stack([frame[cars.FEATURES].astype(float), np.ones(len(frame))])
    weights, *_ = np.linalg.lstsq(design(fitted), np.log(fitted.price), rcond=None)
    error = lambda logs: math.sqrt(np.mean((logs - np.log(held.price)) ** 2))
    assert error(np.log(held.prediction)) <= 0.6 * error(design(held) @ weights)


def test_ranges_hold_most_prices(spark, data_root, scratch):
    got = cars.car_price_ranges(spark, f"{data_root}/sf0.1", model_dir=f"{scratch}/model").toPandas()
    assert ((0 < got.low) & (got.low <= got.high)).all()
    assert 0.87 <= ((got.low <= got.price) & (got.price <= got.high)).mean() <= 0.93
    assert np.log(got.high / got.low).mean() <= 0.4 * np.log(got.price.quantile(0.95) / got.price.quantile(0.05))


def test_residuals_of_every_make(spark, odd):
    cols, _, rows, idx, p = _valid_rows(odd)
    _, fitted, prices = _lstsq(rows, idx, p)
    by_make = defaultdict(list)
    for row, off in zip(rows, prices - fitted):
        by_make[row[cols.index("make")]].append(off)
    got = {r.make: r for r in cars.car_residuals_by_make(spark, odd).collect()}
    assert got.keys() == by_make.keys()
    for make, off in by_make.items():
        assert got[make].cars == len(off)
        assert math.isclose(got[make].mean_residual, np.mean(off), rel_tol=1e-6, abs_tol=1e-4)
        assert math.isclose(got[make].rmse, math.sqrt(np.mean(np.square(off))), rel_tol=1e-6)
