"""Price history, market by month, nearby prices and model tuning against plain Python and numpy."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from tallyfit.plans import listings as L
from tests.oracle import duck


def snapshots(data_dir, *columns):
    """Per listing, its distinct snapshots in order of time."""
    found = defaultdict(list)
    for row in duck(data_dir, f"SELECT DISTINCT ON (listing_id, last_scraped) listing_id, last_scraped, {', '.join(columns)} FROM listings ORDER BY listing_id, last_scraped")[1]:
        found[row[0]].append(row[1:])
    return found


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_history(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wanted = set()
    for listing, rows in snapshots(data_dir, "price").items():
        starts = [i for i, (_, price) in enumerate(rows) if i == 0 or plain(price) != plain(rows[i - 1][1])] + [len(rows)]
        for a, b in zip(starts, starts[1:]):
            wanted.add((listing, rows[a][0], rows[b][0] if b < len(rows) else None, plain(rows[a][1]), b - a))
    got = [(*r[:3], plain(r.price), r.snapshots) for r in L.listing_price_history(spark, data_dir).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_market_by_month(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = snapshots(data_dir, "neighbourhood_cleansed", "price")
    times = [time for own in rows.values() for time, *_ in own]
    month, last, prices, new = min(times).date().replace(day=1), max(times).date().replace(day=1), defaultdict(list), Counter()
    while month <= last:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        for own in rows.values():
            before = [r for r in own if r[0].date() < end]
            if before:
                prices[month, before[-1][1]].append(before[-1][2])
                new[month, before[-1][1]] += before[0][0].date() >= month
        month = end
    finite = {key: [p for p in own if p is not None and math.isfinite(p)] for key, own in prices.items()}
    wanted = {(*key, len(own), new[key], median(finite[key]) if finite[key] else None) for key, own in prices.items()}
    assert {tuple(r) for r in L.listing_market_by_month(spark, data_dir).collect()} == wanted


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_nearby_prices(spark, odd):
    latest = {i: own[-1][1:] for i, own in snapshots(odd, "price", "latitude", "longitude", "room_type", "accommodates").items()}
    fit = {i: r for i, r in latest.items() if None not in r[:3] and math.isfinite(r[0]) and r[0] > 0 and abs(r[1]) <= 90 and abs(r[2]) <= 180}
    wanted = {}
    for i, r in fit.items():
        near = [o[0] for j, o in fit.items() if j != i and o[3:] == r[3:] and metres(r[1:3], o[1:3]) <= 500]
        wanted[i] = (i, r[0], len(near), median(near) if near else None, r[0] / median(near) if near else None)
    assert any(w[2] > 1 for w in wanted.values())
    assert {r.listing_id: tuple(r) for r in L.listing_nearby_prices(spark, odd).collect()} == wanted


def test_price_histogram_values(spark, odd):
    rows, model = L._model_on_all_eligible(spark, odd)
    scored = model.transform(rows).select("price", "prediction").toPandas()
    logs = {name: np.log(scored[column][scored[column] > 0]) for name, column in (("actual", "price"), ("predicted", "prediction"))}
    low, high = min(v.min() for v in logs.values()), max(v.max() for v in logs.values())
    got = {(r.series, r.bin): r["count"] for r in L.listing_price_histogram(spark, odd).collect()}
    for name, values in logs.items():
        counts, _ = np.histogram(values, bins=30, range=(low, high))
        assert sum(abs(got[name, i] - n) for i, n in enumerate(counts)) <= 2  # a value on an edge may fall either way
