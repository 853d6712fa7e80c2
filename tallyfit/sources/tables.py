"""The four raw tables this library works on, with their schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``book_lines``  - text files read as lines: ``book_path, line_no, value``.
* ``life_lines``  - raw comma-separated life-expectancy lines: ``source_file, line_no, value``.
* ``car_records`` - car specifications with list prices, 16 columns.
* ``listings``    - scraped rental-listing snapshots, 27 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES = "book_lines"
LIFE_LINES = "life_lines"
CAR_RECORDS = "car_records"
LISTINGS = "listings"

BOOK_LINES_SCHEMA = T.StructType([
    T.StructField("book_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LIFE_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# The car table's 16 columns in file order, with their types.
CAR_COLUMNS = [
    ("make", T.StringType()), ("model", T.StringType()), ("year", T.IntegerType()),
    ("engine_fuel_type", T.StringType()), ("engine_hp", T.DoubleType()),
    ("engine_cylinders", T.IntegerType()), ("transmission_type", T.StringType()),
    ("driven_wheels", T.StringType()), ("number_of_doors", T.IntegerType()),
    ("market_category", T.StringType()), ("vehicle_size", T.StringType()),
    ("vehicle_style", T.StringType()), ("highway_mpg", T.IntegerType()),
    ("city_mpg", T.IntegerType()), ("popularity", T.IntegerType()), ("price", T.DoubleType()),
]
CAR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CAR_COLUMNS])
CAR_COLUMN_NAMES = [n for n, _ in CAR_COLUMNS]

# The listing table's 27 columns in table order, with their types.
LISTING_COLUMNS = [
    ("listing_id", T.LongType()), ("last_scraped", T.TimestampNTZType()),
    ("host_is_superhost", T.StringType()), ("cancellation_policy", T.StringType()),
    ("instant_bookable", T.StringType()), ("host_total_listings_count", T.DoubleType()),
    ("neighbourhood_cleansed", T.StringType()), ("zipcode", T.StringType()),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("property_type", T.StringType()), ("room_type", T.StringType()),
    ("accommodates", T.DoubleType()), ("bathrooms", T.DoubleType()),
    ("bedrooms", T.DoubleType()), ("beds", T.DoubleType()), ("bed_type", T.StringType()),
    ("minimum_nights", T.DoubleType()), ("number_of_reviews", T.DoubleType()),
    ("review_scores_rating", T.DoubleType()), ("review_scores_accuracy", T.DoubleType()),
    ("review_scores_cleanliness", T.DoubleType()), ("review_scores_checkin", T.DoubleType()),
    ("review_scores_communication", T.DoubleType()), ("review_scores_location", T.DoubleType()),
    ("review_scores_value", T.DoubleType()), ("price", T.DoubleType()),
]
LISTING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LISTING_COLUMNS])
LISTING_COLUMN_NAMES = [n for n, _ in LISTING_COLUMNS]

SCHEMAS = {
    BOOK_LINES: BOOK_LINES_SCHEMA,
    LIFE_LINES: LIFE_LINES_SCHEMA,
    CAR_RECORDS: CAR_SCHEMA,
    LISTINGS: LISTING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOK_LINES)


def life_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LIFE_LINES)


def car_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAR_RECORDS)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)
