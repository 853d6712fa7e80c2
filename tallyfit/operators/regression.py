"""Least-squares regression on MLlib: fitting, scoring, coefficient reports and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings of an ordinary least-squares fit: intercept, no regularisation.
# Up to 4,096 features MLlib solves the normal equations in one pass over the data
# and beyond that iterates over it; if the normal
# matrix is singular (collinear one-hot columns) MLlib falls back to a
# quasi-Newton solve of the same aggregated matrix, which maxIter and tol steer
# without further passes over the data.
OLS_PARAMS = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True,
                  solver="auto", maxIter=1000, tol=1e-12)


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def is_finite(c: Column) -> Column:
    """Neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_for_fit(features: Sequence[str], label: str) -> Column:
    """A row can be fitted and scored when no feature is null or NaN and the label is finite."""
    cond = is_finite(F.col(label).cast("double"))
    for f in features:
        cond = cond & ~is_missing(F.col(f).cast("double"))
    return cond


def linear_regression(features_col: str = "features", label: str = "price") -> LinearRegression:
    return LinearRegression(featuresCol=features_col, labelCol=label, predictionCol="prediction", **OLS_PARAMS)


def fit_numeric_ols(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Assemble ``features`` (rows with a null or NaN feature are skipped) and fit
    OLS of ``label``. Rows whose label is not finite are dropped before fitting."""
    rows = train.where(is_finite(F.col(label).cast("double")))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[assembler, linear_regression("features", label)]).fit(rows)


def linear_model(model: PipelineModel):
    return model.stages[-1]


def coefficient_table(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """``term``, ``position``, ``coefficient`` (full precision) and ``rounded`` (2
    places, halves to even) of each feature, then the intercept. The table has
    one row per model weight, so it is built from the fitted model directly."""
    lr = linear_model(model)
    rows = [(name, i, float(w)) for i, (name, w) in enumerate(zip(features, lr.coefficients.toArray()))]
    rows.append(("intercept", len(features), float(lr.intercept)))
    df = spark.createDataFrame(rows, "term string, position int, coefficient double")
    return df.withColumn("rounded", F.bround("coefficient", 2))


def formula(model: PipelineModel, features: Sequence[str], label: str) -> str:
    """The fitted formula with coefficients rounded to 2 places, for reports."""
    lr = linear_model(model)
    terms = " + ".join(f"{round(float(w), 2)}*{n}" for n, w in zip(features, lr.coefficients.toArray()))
    return f"{label} = {terms} + {round(float(lr.intercept), 2)}"


def regression_metrics(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    """One row from one aggregate: ``rows_used``, ``rmse`` and ``r2`` = 1 - MSE / var_pop(label),
    null when the label does not vary. R² can be negative."""
    err = F.col(prediction) - F.col(label)
    stats = scored.where(F.col(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(label).alias("_var"))
    return stats.select(
        "rows_used",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"))
