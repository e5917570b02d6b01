"""Train, save and apply the logistic regression models for the fault and overload scores."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gaugeway.sources.versioned import latest_version, publish_version

MAX_STEPS = 10_000


def train(
    examples: DataFrame, features: Collection[str], label: str, path: str
) -> None:
    """Fit a model for the boolean ``label`` and publish it as the latest version at ``path``.

    One all-zero example of each class is added as a prior, so that training succeeds even when
    ``examples`` is empty or contains only one class.
    """
    spark = examples.sparkSession
    prior = spark.range(2, numPartitions=1).selectExpr(f"id = 1 AS {label}")
    df = examples.select(label, *features).unionByName(prior, allowMissingColumns=True)
    train_df = df.select(
        col(label).cast("double").alias("label"), _assemble_features(features)
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=MAX_STEPS).fit(train_df)
    if model.summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"the fit did not converge within {MAX_STEPS} steps")
    publish_version(spark, path, model.save)


def score(
    df: DataFrame, features: Collection[str], path: str, output_col: str
) -> DataFrame:
    """Add the positive-class probability as ``output_col``, using the latest model at ``path``."""
    model = LogisticRegressionModel.load(latest_version(df.sparkSession, path))
    scored = model.setProbabilityCol("_chances").transform(
        df.select("*", _assemble_features(features))
    )
    return scored.select(*df.columns, vector_to_array("_chances")[1].alias(output_col))


def _assemble_features(features: Collection[str]) -> Column:
    """Assemble the feature columns into a vector, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({name}), 0D)" for name in features)
    return array_to_vector(expr(f"array({values})")).alias("features")
