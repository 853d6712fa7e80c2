"""Independent SQL (DuckDB dialect) stating the results for the listing jobs that need no model, over a view ``listings``."""

_COLUMNS = ["listing_id", "last_scraped", "host_is_superhost", "cancellation_policy", "instant_bookable",
            "host_total_listings_count", "neighbourhood_cleansed", "zipcode", "latitude", "longitude",
            "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "bed_type",
            "minimum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
            "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
            "review_scores_location", "review_scores_value", "price"]
_TEXT = {"host_is_superhost", "cancellation_policy", "instant_bookable", "neighbourhood_cleansed", "zipcode",
         "property_type", "room_type", "bed_type"}
_CATEGORIES = ["host_is_superhost", "cancellation_policy", "instant_bookable", "neighbourhood_cleansed",
               "zipcode", "property_type", "room_type", "bed_type"]

# For each listing the row with the greatest last_scraped, after removing rows sent twice.
_LATEST = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped DESC) AS rn,
           count(*) OVER (PARTITION BY listing_id) AS snapshots
    FROM (SELECT DISTINCT * FROM listings))
  WHERE rn = 1)"""

LISTING_LATEST_SNAPSHOT = f"""WITH {_LATEST}
SELECT {", ".join(_COLUMNS)}, snapshots::BIGINT AS snapshots FROM latest"""

LISTING_LATEST_MERGE = f"""WITH {_LATEST}
SELECT {", ".join(_COLUMNS)} FROM latest"""

LISTING_HASH_SPLIT = """
SELECT listing_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT listing_id, ((('0x' || substr(md5('42:' || listing_id::VARCHAR), 1, 8))::BIGINT) % 100)::INTEGER AS bucket
  FROM (SELECT DISTINCT listing_id FROM listings))"""


def _null_row(i, name):
    nans = f"count(*) FILTER (WHERE isnan({name}))" if name not in _TEXT and name not in (
        "listing_id", "last_scraped") else "0"
    empties = f"count(*) FILTER (WHERE {name} = '')" if name in _TEXT else "0"
    return (f"SELECT '{name}' AS column_name, {i}::INTEGER AS position, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, ({nans})::BIGINT AS nans, "
            f"({empties})::BIGINT AS empties FROM listings")


LISTING_NULL_PROFILE = "\nUNION ALL\n".join(_null_row(i, n) for i, n in enumerate(_COLUMNS))

_CELLS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM latest" for c in _CATEGORIES)

LISTING_CATEGORY_INDEX = f"""WITH {_LATEST},
counts AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM ({_CELLS}) WHERE value IS NOT NULL
           GROUP BY 1, 2)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::INTEGER AS idx, rows
FROM counts"""

LISTING_CATEGORY_LEVELS = f"""WITH {_LATEST},
cells AS ({_CELLS}),
counts AS (SELECT column_name, value, count(*)::BIGINT AS n FROM cells GROUP BY 1, 2),
top AS (SELECT column_name, value AS top_value, n AS top_rows FROM (
          SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
          FROM counts WHERE value IS NOT NULL) WHERE rn = 1)
SELECT c.column_name, count(value)::BIGINT AS levels,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(n) FILTER (WHERE value = ''), 0)::BIGINT AS empties,
       count(*) FILTER (WHERE value IS NOT NULL AND n = 1)::BIGINT AS singletons,
       any_value(top_value) AS top_value, any_value(top_rows) AS top_rows
FROM counts c LEFT JOIN top t USING (column_name) GROUP BY c.column_name"""

LISTING_MAX_PRICE_PER_NEIGHBOURHOOD_RANKED = f"""WITH {_LATEST},
m AS (SELECT neighbourhood_cleansed, max(price) AS max_price, count(*)::BIGINT AS listings FROM latest
      WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) GROUP BY 1)
SELECT neighbourhood_cleansed, max_price, listings,
       (row_number() OVER (ORDER BY max_price DESC, neighbourhood_cleansed))::INTEGER AS rank FROM m"""

LISTING_ONE_HOT_INDEX = f"""WITH {_LATEST},
counts AS (SELECT room_type, count(*) AS n FROM latest WHERE room_type IS NOT NULL GROUP BY 1),
idx AS (SELECT room_type, (row_number() OVER (ORDER BY n DESC, room_type) - 1)::INTEGER AS idx FROM counts)
SELECT listing_id, room_type, idx FROM latest JOIN idx USING (room_type)"""

LISTING_ONE_HOT = f"""WITH {_LATEST},
counts AS (SELECT room_type, count(*) AS n FROM latest WHERE room_type IS NOT NULL GROUP BY 1),
idx AS (SELECT room_type, (row_number() OVER (ORDER BY n DESC, room_type) - 1)::INTEGER AS idx,
               count(*) OVER () AS m FROM counts)
SELECT listing_id, room_type, idx,
       list_transform(range(m - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS slots
FROM latest JOIN idx USING (room_type)"""

LISTING_PARQUET_REWRITE = "SELECT * FROM listings"
