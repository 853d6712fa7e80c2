"""Independent SQL (DuckDB dialect) stating the results for the car jobs that need no model, over a view ``car_records``."""

_FINITE = "price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)"

CAR_RECORDS_LOAD = "SELECT * FROM car_records"

CAR_TABLE_PREVIEW = """
SELECT make, model, year, engine_hp, number_of_doors, highway_mpg, city_mpg, popularity, price
FROM car_records
ORDER BY make NULLS FIRST, model NULLS FIRST, year NULLS FIRST, engine_hp NULLS FIRST, number_of_doors NULLS FIRST,
         highway_mpg NULLS FIRST, city_mpg NULLS FIRST, popularity NULLS FIRST, price NULLS FIRST
LIMIT 5"""

CAR_FEATURE_ASSEMBLY = """
SELECT year::DOUBLE AS year, engine_hp::DOUBLE AS engine_hp, number_of_doors::DOUBLE AS number_of_doors,
       highway_mpg::DOUBLE AS highway_mpg, city_mpg::DOUBLE AS city_mpg, popularity::DOUBLE AS popularity, price
FROM car_records
WHERE year IS NOT NULL AND engine_hp IS NOT NULL AND NOT isnan(engine_hp) AND number_of_doors IS NOT NULL
  AND highway_mpg IS NOT NULL AND city_mpg IS NOT NULL AND popularity IS NOT NULL"""

CAR_LOG_PRICE_HISTOGRAM = f"""
WITH v AS (SELECT ln(price) AS x FROM car_records WHERE {_FINITE} AND price > 0),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
counts AS (SELECT least(floor((x - lo) / ((hi - lo) / 30)), 29)::INTEGER AS bin, count(*) AS n
           FROM v, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 30 AS lo_edge,
       CASE WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 30 END AS hi_edge,
       coalesce(n, 0)::BIGINT AS count
FROM range(30) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin"""


def _profile_row(i, name, kind):
    nans = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
    na = f"count(*) FILTER (WHERE {name} = 'N/A')" if kind == "text" else "0"
    return (f"SELECT '{name}' AS column_name, {i}::INTEGER AS position, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, ({nans})::BIGINT AS nans, "
            f"({na})::BIGINT AS na_text FROM car_records")


_KINDS = ["text", "text", "int", "text", "double", "int", "text", "text", "int", "text", "text", "text",
          "int", "int", "int", "double"]
_NAMES = ["make", "model", "year", "engine_fuel_type", "engine_hp", "engine_cylinders", "transmission_type",
          "driven_wheels", "number_of_doors", "market_category", "vehicle_size", "vehicle_style", "highway_mpg",
          "city_mpg", "popularity", "price"]

CAR_NULL_PROFILE = "\nUNION ALL\n".join(_profile_row(i, n, k) for i, (n, k) in enumerate(zip(_NAMES, _KINDS)))

CAR_DUPLICATE_ROWS = f"""
SELECT {", ".join(_NAMES)}, count(*)::BIGINT AS copies FROM car_records
GROUP BY ALL HAVING count(*) >= 2"""

CAR_MAX_PRICE_PER_MAKE_RANKED = f"""
WITH m AS (SELECT make, max(price) AS max_price, count(*)::BIGINT AS cars FROM car_records
           WHERE {_FINITE} GROUP BY make)
SELECT make, max_price, cars, (row_number() OVER (ORDER BY max_price DESC, make))::INTEGER AS rank FROM m"""

CAR_PRICE_BY_YEAR = f"""
SELECT year, count(*)::BIGINT AS cars, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM car_records WHERE {_FINITE} GROUP BY year"""
