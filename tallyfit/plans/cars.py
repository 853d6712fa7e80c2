"""Car-price jobs over ``car_records`` (16 specification columns and a list price).

The regression jobs fit ordinary least squares with an intercept and no
regularisation on six numeric features, in this order: year, engine_hp,
number_of_doors, highway_mpg, city_mpg, popularity; the label is price. A row
is valid when no feature is null or NaN and the price is finite; only valid
rows are fitted, scored and measured, and repeated rows count again.
"""

from __future__ import annotations

from math import exp

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators import regression as R
from tallyfit.operators import trees as T
from tallyfit.operators.histogram import compare_distributions, histogram
from tallyfit.operators.profiles import column_profile, duplicate_rows
from tallyfit.operators.ranking import max_per_key_ranked
from tallyfit.operators.sketches import approx_quantiles
from tallyfit.operators.splits import random_split
from tallyfit.plans.reporting import note, show
from tallyfit.session import fresh_dir, stored
from tallyfit.sources import files, tables

FEATURES = ["year", "engine_hp", "number_of_doors", "highway_mpg", "city_mpg", "popularity"]
LABEL = "price"
PREVIEW = ["make", "model", "year", "engine_hp", "number_of_doors", "highway_mpg", "city_mpg", "popularity", "price"]
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
SPLIT_WEIGHTS = (0.8, 0.2)
SEED = 42


def load_cars(df: DataFrame) -> DataFrame:
    """Name the 16 columns by position and give them their types; fails unless
    ``df`` has exactly 16 columns. Values are unchanged (the text N/A stays text)."""
    named = files.rename_by_position(df, tables.CAR_COLUMN_NAMES)
    return named.select(*[F.col(n).cast(t).alias(n) for n, t in tables.CAR_COLUMNS])


def car_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car table under its 16 fixed names and types; fails on any other column count."""
    return load_cars(tables.car_records(spark, data_dir))


def _finite_price(df: DataFrame) -> DataFrame:
    return df.where(R.is_finite(F.col(LABEL)))


def _valid(df: DataFrame) -> DataFrame:
    return df.where(R.valid_for_fit(FEATURES, LABEL))


def car_table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cars' main columns, ordered by those columns (nulls first)."""
    cars = car_records_load(spark, data_dir).select(*PREVIEW)
    return cars.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW]).limit(n)


def car_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seeded 80/20 random split of all rows."""
    train, test = random_split(car_records_load(spark, data_dir), SPLIT_WEIGHTS, SEED)
    return car_split_sizes_of(train, test)


def car_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose six features are all present (not null, not NaN), features as
    doubles, with the price unchanged - what the model's assembler keeps."""
    cars = car_records_load(spark, data_dir)
    present = F.lit(True)
    for f in FEATURES:
        present = present & ~R.is_missing(F.col(f).cast("double"))
    return cars.where(present).select(*[F.col(f).cast("double").alias(f) for f in FEATURES], LABEL)


def fit_price_model(cars: DataFrame) -> PipelineModel:
    """OLS of price on the six features over the valid rows of ``cars``."""
    return R.fit_numeric_ols(_valid(cars), FEATURES, LABEL)


def score(model: PipelineModel, cars: DataFrame) -> DataFrame:
    """Valid rows of ``cars`` with their 16 columns and ``prediction``."""
    return model.transform(_valid(cars)).select(*tables.CAR_COLUMN_NAMES, "prediction")


def _fitted_on_all(spark: SparkSession, data_dir: str):
    cars = car_records_load(spark, data_dir)
    return cars, fit_price_model(cars)


def car_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """term, position, coefficient and rounded (2 places) of the fit on all valid cars."""
    _, model = _fitted_on_all(spark, data_dir)
    return R.coefficient_table(spark, model, FEATURES)


def car_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid car scored by the fit on all valid cars."""
    cars, model = _fitted_on_all(spark, data_dir)
    return score(model, cars)


def car_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows_used, rmse and r2 of the fit on all valid cars, measured on them."""
    cars, model = _fitted_on_all(spark, data_dir)
    return R.regression_metrics(score(model, cars), LABEL)


def car_residuals_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make: valid cars, mean residual (price - prediction) and its RMSE."""
    cars, model = _fitted_on_all(spark, data_dir)
    resid = score(model, cars).withColumn("_r", F.col(LABEL) - F.col("prediction"))
    return resid.groupBy("make").agg(
        F.count(F.lit(1)).alias("cars"), F.avg("_r").alias("mean_residual"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"))


def car_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted log prices of valid cars in 30 shared bins (fit on all valid cars)."""
    cars, model = _fitted_on_all(spark, data_dir)
    return compare_distributions(score(model, cars), LABEL)


def car_log_price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """ln(price) of rows with a finite positive price, in 30 equal-width bins."""
    cars = car_records_load(spark, data_dir)
    logs = _finite_price(cars).where(F.col(LABEL) > 0).select(F.log(LABEL).alias("log_price"))
    return histogram(logs, "log_price", bins)


def car_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls, NaN values and values equal to the text N/A."""
    return column_profile(car_records_load(spark, data_dir), text_markers={"na_text": "N/A"})


def car_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once (all 16 columns equal), with ``copies``."""
    return duplicate_rows(car_records_load(spark, data_dir))


def car_max_price_per_make_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """make, max_price, cars and rank (by max_price descending, then make)."""
    cars = _finite_price(car_records_load(spark, data_dir))
    return max_per_key_ranked(cars, "make", LABEL, "max_price", "cars").select("make", "max_price", "cars", "rank")


def car_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: cars with a finite price and their average, lowest and highest price."""
    cars = _finite_price(car_records_load(spark, data_dir))
    return cars.groupBy("year").agg(
        F.count(F.lit(1)).alias("cars"), F.avg(LABEL).alias("avg_price"),
        F.min(LABEL).alias("min_price"), F.max(LABEL).alias("max_price"))


def car_price_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles and quartiles of finite prices; each is an input price whose rank
    is within n / accuracy of q * n."""
    cars = _finite_price(car_records_load(spark, data_dir))
    q = approx_quantiles(cars, LABEL, QUANTILES, accuracy=accuracy)
    qs = F.array(*[F.lit(x) for x in QUANTILES])
    return q.select(F.posexplode("_q").alias("i", "price")).select(F.element_at(qs, F.col("i") + 1).alias("q"),
                                                                    "price")


def car_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all cars 80/20 (seed 42), fit on the valid training rows, score the
    valid held-out rows and measure them.

    Logged along the way: the split sizes (before invalid rows are dropped),
    the fitted formula, RMSE, R² and the scored row count, and previews of the
    input, features and predictions. Returns the scored held-out rows."""
    return run_regression(car_records_load(spark, data_dir))


def car_price_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The whole price job from headed CSV files: as :func:`car_price_regression`, with the log prices compared in shared bins.

    The 16 columns are taken by position; any other number of columns is refused. Nothing stands for
    null and two quotes for empty text. A value that does not fit its column's type fails the job."""
    scored = run_regression(load_cars(spark.read.options(**files.TABLE_CSV_READ).csv(path)))
    bins = compare_distributions(scored, LABEL).orderBy("series", "bin")
    show(bins, 60, "log prices in shared bins")
    return scored


def run_regression(cars: DataFrame) -> DataFrame:
    """Split, fit, score and report ``cars`` (see :func:`car_price_regression`); returns the scored held-out rows."""
    show(cars.select(*PREVIEW), 5, "input preview")
    train, test = random_split(cars, SPLIT_WEIGHTS, SEED)
    sizes = car_split_sizes_of(train, test)
    note("split sizes: %s", {r.split: r.row_count for r in sizes.collect()})
    model = fit_price_model(train)
    show(model.stages[0].transform(_valid(train)).select("features", LABEL), 10, "features preview")
    note("fitted formula: %s", R.formula(model, FEATURES, LABEL))
    scored = score(model, test)
    show(scored.select(*FEATURES, LABEL, "prediction"), 10, "predictions preview")
    m = R.regression_metrics(scored, LABEL).first()
    note("held-out RMSE = %.1f, R2 = %s over %d scored rows", float("nan") if m.rmse is None else m.rmse, m.r2, m.rows_used)
    return scored


def car_split_sizes_of(train: DataFrame, test: DataFrame) -> DataFrame:
    return (train.select(F.lit("train").alias("split")).unionByName(test.select(F.lit("test").alias("split")))
                 .groupBy("split").agg(F.count(F.lit(1)).alias("row_count")))


def valid_positive(cars: DataFrame) -> DataFrame:
    """Valid cars with a price above 0, whose logarithm can be modelled."""
    return _valid(cars).where(F.col(LABEL) > 0)


def split_copies_together(cars: DataFrame, share: int = 20, seed: int = SEED) -> list[DataFrame]:
    """Training and held-out rows, ``share`` percent of all distinct rows held out; equal rows fall in the same part."""
    draw = F.pmod(F.xxhash64(*cars.columns, F.lit(seed)), F.lit(100))
    return [cars.where(draw >= share), cars.where(draw < share)]


def fit_log_price_trees(train: DataFrame) -> PipelineModel:
    """Boosted trees of ln(price) on the six numbers, the cylinders and the categories."""
    categories = ["make", "model", "engine_fuel_type", "transmission_type", "driven_wheels", "market_category", "vehicle_size", "vehicle_style"]
    return T.fit_log_trees(train, categories, [*FEATURES, "engine_cylinders"], LABEL)


def car_price_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out valid cars with the price that boosted trees predict, fitted on the other valid cars.

    Logged: the root mean square error of ln(price), beside that of a straight-line fit of
    ln(price) on the six numbers."""
    train, test = split_copies_together(valid_positive(car_records_load(spark, data_dir)))
    train = train.transform(stored)
    scored = T.predict(fit_log_price_trees(train), test).select(*tables.CAR_COLUMN_NAMES, "prediction")
    logs = lambda rows: rows.withColumn("_log", F.log(LABEL))
    line = R.fit_numeric_ols(logs(train), FEATURES, "_log").transform(logs(test))
    note("held-out error of ln(price): trees %s, straight line %s",
         R.regression_metrics(scored.select(F.log(LABEL).alias("price"), F.log("prediction").alias("prediction"))).first().rmse,
         R.regression_metrics(line, "_log").first().rmse)
    return scored


def car_price_ranges(spark: SparkSession, data_dir: str, inside: float = 0.9, model_dir: str | None = None) -> DataFrame:
    """A price range for every held-out valid car that holds its price in ``inside`` of all cases: make, model, year, price, low, high.

    The trees are fitted on four fifths of the other cars. How far the prices of the last fifth lie from
    their predictions gives the range, as factors below and above. The model is saved to
    ``model_dir``, and the share of held-out prices inside their range is logged."""
    train, test = split_copies_together(valid_positive(car_records_load(spark, data_dir)))
    fitting, kept_back = (part.transform(stored) for part in split_copies_together(train, seed=SEED + 1))
    model = fit_log_price_trees(fitting)
    path = model_dir or fresh_dir(spark, "car_price_ranges")
    model.write().save(path)
    off = F.log(F.col(LABEL) / F.col("prediction"))
    low, high = T.predict(model, kept_back).agg(F.percentile_approx(off, [(1 - inside) / 2, (1 + inside) / 2], 10_000)).first()[0] or (0.0, 0.0)
    ranges = T.predict(model, test).select("make", "model", "year", LABEL, (F.col("prediction") * exp(low)).alias("low"), (F.col("prediction") * exp(high)).alias("high"))
    held = ranges.agg(F.avg(F.col(LABEL).between(F.col("low"), F.col("high")).cast("int"))).first()[0]
    note("%s of the held-out prices lie inside their range; model saved to %s", held, path)
    return ranges
