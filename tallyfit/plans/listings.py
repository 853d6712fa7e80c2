"""Nightly-price jobs over ``listings`` (scraped snapshots of rental listings).

Most jobs work on the **latest snapshots**: for each listing_id the row with
the greatest last_scraped; rows sent twice count once, and late rows count
like any other. The price model is ordinary least squares with an intercept
over, in order, 8 one-hot categories, 16 numbers (10 of them filled where
missing) and the 10 missing-value flags.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.operators import features as FT
from tallyfit.operators.histogram import compare_distributions
from tallyfit.operators.nearby import within_distance
from tallyfit.operators.periods import value_periods
from tallyfit.operators.profiles import column_profile
from tallyfit.operators.ranking import max_per_key_ranked, rank_within
from tallyfit.operators.regression import is_finite, is_missing, regression_metrics
from tallyfit.operators.snapshots import latest_per_key
from tallyfit.operators.splits import hash_bucket, hash_split
from tallyfit.plans.reporting import note
from tallyfit.session import fresh_dir, stored
from tallyfit.sources import files, tables

CATEGORIES = ["host_is_superhost", "cancellation_policy", "instant_bookable", "neighbourhood_cleansed",
              "zipcode", "property_type", "room_type", "bed_type"]
NUMBERS = ["host_total_listings_count", "latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds",
           "minimum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
           "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
           "review_scores_location", "review_scores_value"]
FLAGGED = ["bedrooms", "bathrooms", "beds", "review_scores_rating", "review_scores_accuracy",
           "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
           "review_scores_location", "review_scores_value"]
SPEC = FT.FeatureSpec(CATEGORIES, NUMBERS, FLAGGED, label="price", fill_strategy="median")
SEED = 42


def latest_snapshots(raw: DataFrame, with_count: bool = False, columns=None) -> DataFrame:
    """Latest snapshot per listing. With ``columns``, only those (plus the key and
    scrape time) are carried: a (listing_id, last_scraped) pair names one row,
    so projecting first keeps the result and lets the scan read fewer columns."""
    if columns is not None:
        raw = raw.select("listing_id", "last_scraped", *[c for c in columns if c not in ("listing_id", "last_scraped")])
    return latest_per_key(raw, "listing_id", "last_scraped", "snapshots" if with_count else None)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshots, written once to the shared checkpoint folder so that
    the several passes of a model fit neither repeat the shuffle nor depend on
    a long lineage if an executor is lost."""
    return latest_snapshots(tables.listings(spark, data_dir)).transform(stored)


def eligible(rows: DataFrame) -> DataFrame:
    """Rows with a finite price, no null category and no missing unflagged number."""
    cond = is_finite(F.col("price"))
    for c in CATEGORIES:
        cond = cond & F.col(c).isNotNull()
    for c in SPEC.unflagged:
        cond = cond & ~is_missing(F.col(c))
    return rows.where(cond)


def listing_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id, bucket (MD5 of '42:<id>', first 8 hex digits, mod 100) and split."""
    ids = tables.listings(spark, data_dir).select("listing_id").distinct()
    return hash_split(ids, "listing_id").select("listing_id", "bucket", "split")


def listing_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 columns of each listing's latest row and its number of distinct scrape times."""
    return latest_snapshots(tables.listings(spark, data_dir), with_count=True)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of unchanged price of each listing: listing_id, valid_from, valid_to, price, snapshots.

    ``valid_to`` is the next period's start, null for the period that still holds. Late and
    repeated rows change nothing."""
    scraped = tables.listings(spark, data_dir).select("listing_id", "last_scraped", "price").dropDuplicates(["listing_id", "last_scraped"])
    return value_periods(scraped, "listing_id", "last_scraped", "price").select(
        "listing_id", F.col("since").alias("valid_from"), F.col("until").alias("valid_to"), F.col("value").alias("price"),
        F.col("observations").alias("snapshots"))


def listing_market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market month by month: month, neighbourhood, listings, new_listings, median_price.

    A listing counts in every month from its first snapshot on, as its newest snapshot before the
    month's end shows it. New listings are those whose first snapshot lies in the month. Months
    without scrapes are included; late and repeated rows change nothing."""
    scraped = tables.listings(spark, data_dir).select("listing_id", "last_scraped", "neighbourhood_cleansed", "price", F.trunc("last_scraped", "month").alias("month"))
    newest = F.max_by(F.struct("neighbourhood_cleansed", "price"), "last_scraped").alias("state")
    monthly = scraped.groupBy("listing_id", "month").agg(newest)
    last = scraped.agg(F.max("month")).first()[0]
    by_month = Window.partitionBy("listing_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    spans = monthly.withColumns({"until": until, "is_first": F.row_number().over(by_month) == 1})
    states = spans.select("state.*", "is_first", F.col("month").alias("since"), F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))
    return states.groupBy("month", F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("is_first") & (F.col("since") == F.col("month"))).alias("new_listings"),
        F.median(F.when(is_finite(F.col("price")), F.col("price"))).alias("median_price"))


def listing_nearby_prices(spark: SparkSession, data_dir: str, metres: float = 500.0) -> DataFrame:
    """Each latest listing's price beside the median of like listings within ``metres``: listing_id, price, nearby, median_price, ratio.

    Listings are alike if room type and number of guests are equal. Without any, ``nearby`` is 0 and
    the last two are null. Left out are listings without a price above 0 or a place on the globe."""
    latest = latest_snapshots(tables.listings(spark, data_dir), columns=["price", "latitude", "longitude", "room_type", "accommodates"])
    rows = latest.where(is_finite(F.col("price")) & (F.col("price") > 0) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).transform(stored)
    places = rows.select(F.col("listing_id").alias("id"), "latitude", "longitude", "room_type", "accommodates", F.col("price").alias("other_price"))
    near = within_distance(places, metres, same=["room_type", "accommodates"], keep=["other_price"])
    around = near.groupBy(F.col("id").alias("listing_id")).agg(F.count(F.lit(1)).alias("nearby"), F.median("other_price").alias("median_price"))
    return rows.join(around.hint("merge"), "listing_id", "left").select("listing_id", "price", F.coalesce("nearby", F.lit(0)).cast("bigint").alias("nearby"), "median_price",
                                                          (F.col("price") / F.col("median_price")).alias("ratio"))


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls, NaN values and empty strings."""
    return column_profile(tables.listings(spark, data_dir), text_markers={"empties": ""})


def _latest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshots(tables.listings(spark, data_dir), columns=CATEGORIES)


def _category_values(latest: DataFrame) -> DataFrame:
    """(column_name, value) for every category cell of ``latest``, nulls kept."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORIES])
    return latest.select(F.inline(cells))


def _category_counts(latest: DataFrame) -> DataFrame:
    return _category_values(latest).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def listing_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column and value: idx (0 = most frequent, ties by value) and rows."""
    counts = _category_counts(_latest_categories(spark, data_dir)).where(F.col("value").isNotNull())
    ranked = rank_within(counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], "_rank")
    return ranked.select("column_name", "value", (F.col("_rank") - 1).alias("idx"), "rows")


def listing_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column: levels, nulls, empties, singletons, top_value, top_rows."""
    counts = _category_counts(_latest_categories(spark, data_dir))
    v, n = F.col("value"), F.col("rows")
    return counts.groupBy("column_name").agg(
        F.count("value").alias("levels"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", n)), F.lit(0)).cast("bigint").alias("empties"),
        F.count_if(v.isNotNull() & (n == 1)).alias("singletons"),
        F.min_by("value", F.when(v.isNotNull(), F.struct((-n).alias("r"), v.alias("v")))).alias("top_value"),
        F.max(F.when(v.isNotNull(), n)).alias("top_rows"))


def listing_impute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id, the ten flagged columns filled with their median over all latest
    snapshots (present values unchanged), and their ``_na`` flags."""
    latest = latest_snapshots(tables.listings(spark, data_dir), columns=FLAGGED).transform(stored)
    prep = FT.index_stages(FT.FeatureSpec([], FLAGGED, FLAGGED, fill_strategy=SPEC.fill_strategy))
    model = Pipeline(stages=prep).fit(latest)
    note("fill values: %s", FT.fill_values(model))
    out = model.transform(latest)
    return out.select("listing_id", *[F.col(f"{c}_filled").alias(c) for c in FLAGGED],
                      *[f"{c}_na" for c in FLAGGED])


def listing_median_impute_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per flagged column: exact present and missing counts and an approximate
    median of the present values (null when none), from one aggregate."""
    latest = latest_snapshots(tables.listings(spark, data_dir), columns=FLAGGED)
    aggs = []
    for i, c in enumerate(FLAGGED):
        col = F.col(c)
        aggs += [F.count_if(~is_missing(col)).alias(f"p{i}"), F.count_if(is_missing(col)).alias(f"m{i}"),
                 F.percentile_approx(F.when(~is_missing(col), col), 0.5, accuracy).alias(f"q{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("present"),
                     F.col(f"m{i}").alias("missing"), F.col(f"q{i}").cast("double").alias("median"))
            for i, c in enumerate(FLAGGED)]
    return latest.agg(*aggs).select(F.inline(F.array(*rows)))


def listing_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id, room_type, idx and slots (m-1 doubles, the last index all zeros)
    for each latest snapshot with a room type."""
    latest = latest_snapshots(tables.listings(spark, data_dir), columns=["room_type"]).select("listing_id", "room_type")
    model = StringIndexer(inputCol="room_type", outputCol="idx", stringOrderType="frequencyDesc", handleInvalid="skip").fit(latest)
    zeros = F.array_repeat(F.lit(0.0), max(len(model.labels) - 1, 0))
    slots = F.transform(zeros, lambda _, i: (i == F.col("idx")).cast("double"))
    return model.transform(latest).select("listing_id", "room_type", F.col("idx").cast("int"), slots.alias("slots"))


def listing_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id and the ordered feature list (one-hot slots, filled numbers,
    flags) of each latest snapshot that can be encoded.

    A stored row is small but its list holds thousands of numbers. Rows are therefore dealt evenly over
    all shuffle partitions first; by stored size, a few tasks would write most of the lists."""
    latest = _latest(spark, data_dir)
    model = FT.fit_features(SPEC, latest)
    dealt = latest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "listing_id")
    return FT.transform_fitted(model, SPEC, dealt).select("listing_id", vector_to_array("features").alias("features"))


def _model_on_all_eligible(spark: SparkSession, data_dir: str):
    rows = eligible(latest_snapshots(tables.listings(spark, data_dir))).transform(stored)
    return rows, FT.fit_price_pipeline(SPEC, rows)


def listing_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows_used, rmse and r2 of the price model fitted and measured on all eligible latest snapshots."""
    rows, model = _model_on_all_eligible(spark, data_dir)
    return regression_metrics(FT.transform_fitted(model, SPEC, rows), "price")


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted log nightly prices of eligible latest snapshots, 30 shared bins."""
    rows, model = _model_on_all_eligible(spark, data_dir)
    scored = FT.transform_fitted(model, SPEC, rows).select("price", "prediction").transform(stored)  # read for the bounds, then for the bins
    return compare_distributions(scored, "price")


def train_price_model(spark: SparkSession, latest: DataFrame, model_dir: str):
    """Split the latest snapshots 80/20 by a seeded hash of their id (the same
    listings are held out on every cluster), fit the price model on the
    training rows with a finite price and save it, all stages in order, to
    ``model_dir``. Returns (model, held-out rows)."""
    parts = hash_split(latest, "listing_id", seed=SEED)
    train, test = (parts.where(F.col("split") == name).select(*latest.columns) for name in ("train", "test"))
    fitting = train.where(is_finite(F.col("price"))).transform(stored)
    model = FT.fit_price_pipeline(SPEC, fitting)
    model.write().save(model_dir)
    note("fill values: %s", FT.fill_values(model))
    note("price model saved to %s", model_dir)
    return model, test


def load_price_model(model_dir: str) -> PipelineModel:
    """Load a saved price model; fails if the folder is missing or incomplete."""
    model = PipelineModel.load(model_dir)
    if not model.stages or not isinstance(model.stages[-1], LinearRegressionModel):
        raise ValueError(f"{model_dir}: not a complete price model ({len(model.stages)} stages)")
    return model


def score_listings(model: PipelineModel, rows: DataFrame, keep=("listing_id", "price")) -> DataFrame:
    """``keep`` and ``prediction`` for every row; null where it cannot be encoded."""
    return FT.score_all(model, SPEC, rows, list(keep))


def listing_price_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the price model on the training split, then score every
    held-out latest snapshot: listing_id, price, prediction.

    Logged: the fill values, the model folder, held-out RMSE, R² and scored
    row count, and the held-out rows left unscored for missing or unseen values."""
    latest = _latest(spark, data_dir)
    path = model_dir or fresh_dir(spark, "listing_price_model")
    model, test = train_price_model(spark, latest, path)
    scored = score_listings(model, test).transform(stored)
    m = regression_metrics(scored.where(is_finite(F.col("price"))), "price").first()
    dropped = scored.where(F.col("prediction").isNull()).count()
    note("held-out RMSE = %s, R2 = %s over %d scored rows; %d rows not scored (missing or unseen values)",
         m.rmse, m.r2, m.rows_used, dropped)
    return scored


def listing_price_model_tuning(spark: SparkSession, data_dir: str, strengths=(0.001, 0.01, 0.1, 1.0), folds: int = 5,
                               model_dir: str | None = None) -> DataFrame:
    """Choose how strongly the price model's weights are held small, by cross-validation over the eligible
    latest snapshots: strength, rows_scored, rmse, best.

    A listing's fold is its hash bucket modulo ``folds``. The best strength has the lowest error, the smaller
    one if two are equal; the model refitted with it on all rows is saved, all stages in order, to ``model_dir``."""
    rows = eligible(_latest(spark, data_dir))
    spec = replace(SPEC, fill_strategy="mean")
    errors = FT.cross_validated_errors(spec, rows, hash_bucket("listing_id", SEED) % folds, folds, strengths)
    table = [(s, n, (square / n) ** 0.5 if n else None) for s, (n, square) in errors.items()]
    best = min((rmse, s) for s, _, rmse in table if rmse is not None)[1] if any(n for _, n, _ in table) else None
    if best is not None:
        path = model_dir or fresh_dir(spark, "listing_price_model_tuning")
        FT.fit_price_pipeline(spec, rows, best).write().save(path)
        note("best strength %s; model saved to %s", best, path)
    return spark.createDataFrame([(*row, row[0] == best) for row in table], "strength double, rows_scored bigint, rmse double, best boolean")


def listing_saved_model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every latest snapshot with a saved price model: listing_id, price, prediction.

    With no ``model_dir``, the model is first trained and saved as
    :func:`listing_price_model` does; either way it is then loaded from its
    folder as a later job would."""
    latest = _latest(spark, data_dir)
    if model_dir is None:
        model_dir = fresh_dir(spark, "listing_price_model")
        train_price_model(spark, latest, model_dir)
    return score_listings(load_price_model(model_dir), latest)


def listing_parquet_rewrite(spark: SparkSession, data_dir: str, file_counts=(1, 100),
                            out_dir: str | None = None) -> DataFrame:
    """Store the raw listing table as Snappy Parquet once per entry of
    ``file_counts`` (exactly that many data files, in a new folder each) and
    read each back. Returns the last copy as read back."""
    raw = tables.listings(spark, data_dir)
    base = out_dir or fresh_dir(spark, "listing_parquet_rewrite")
    back = None
    for n in file_counts:
        path = f"{base}/files={n}"
        files.write_parquet_files(raw, path, n)
        back = spark.read.schema(raw.schema).parquet(path)
        note("wrote %d files to %s", n, path)
    return back


def listing_max_price_per_neighbourhood_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """neighbourhood_cleansed, max_price, listings and rank over latest snapshots with a finite price."""
    latest = latest_snapshots(tables.listings(spark, data_dir), columns=["neighbourhood_cleansed", "price"])
    latest = latest.where(is_finite(F.col("price")))
    return max_per_key_ranked(latest, "neighbourhood_cleansed", "price", "max_price", "listings").select(
        "neighbourhood_cleansed", "max_price", "listings", "rank")


def listing_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape month of the latest snapshots, how well the price model fitted
    on all eligible latest snapshots fits that month: month, rows, rmse and
    mean_residual (price - prediction). A month whose error stands out suggests
    prices moved and the model needs refitting."""
    rows, model = _model_on_all_eligible(spark, data_dir)
    scored = FT.transform_fitted(model, SPEC, rows).withColumn("_r", F.col("price") - F.col("prediction"))
    return scored.groupBy(F.date_trunc("month", "last_scraped").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"),
        F.avg("_r").alias("mean_residual"))
