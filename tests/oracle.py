"""Compare a Spark result with independent SQL run by DuckDB over the same tables."""

import math
import os

import duckdb

TABLES = ["book_lines", "life_lines", "car_records", "listings"]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) and not math.isnan(v) else
                                                   (str(v) if isinstance(v, float) else v))) for v in row)


def _same(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_matches(df, data_dir, sql, rel=1e-9, ordered=False):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(_same(x, y, rel) for x, y in zip(g, e)), (g, e)
    return got
