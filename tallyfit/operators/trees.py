"""Tree models of positive amounts, fitted on their logarithm."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0  # stands for a missing number; trees can split it off
SMOOTHING = 10.0  # rows of the overall mean that are mixed into a category's own


def fit_log_trees(train: DataFrame, categories: Sequence[str], numbers: Sequence[str], label: str, seed: int = 42) -> PipelineModel:
    """Fit boosted trees of ln(``label``). Missing numbers and unseen categories are values of their own.

    A category enters as the mean of ln(``label``) over its rows, drawn towards the mean of all rows
    where it has few, so that a column with very many values needs no more bins than another."""
    filled = ", ".join(f"coalesce(nanvl(double(`{c}`), {MISSING}), {MISSING}) AS `{c}_filled`" for c in numbers)
    indexes, means = [f"{c}_idx" for c in categories], [f"{c}_mean" for c in categories]
    stages = [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
              StringIndexer(inputCols=list(categories), outputCols=indexes, handleInvalid="keep"),
              TargetEncoder(inputCols=indexes, outputCols=means, labelCol="_log", targetType="continuous", smoothing=SMOOTHING, handleInvalid="keep"),
              # The sum is a plain number to the trees; the encoder's column still counts as a category.
              SQLTransformer(statement="SELECT *, " + ", ".join(f"`{c}` + 0.0D AS `{c}_plain`" for c in means) + " FROM __THIS__"),
              VectorAssembler(inputCols=[f"{c}_filled" for c in numbers] + [f"{c}_plain" for c in means], outputCol="features")]
    rows = train.withColumn("_log", F.log(label))
    features = Pipeline(stages=stages).fit(rows)
    trees = GBTRegressor(labelCol="_log", maxDepth=5, maxIter=30, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=3, seed=seed)
    return PipelineModel(stages=[*features.stages, trees.fit(features.transform(rows).select("features", "_log"))])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` in the label's own unit."""
    return model.transform(rows).withColumn("prediction", F.exp("prediction"))
