"""Logistic regression training shared by the models in this package."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame


def fit_logistic(
    examples: DataFrame,
    num_examples: int,
    family: str,
    l2_penalty: float,
    max_iter: int,
) -> LogisticRegressionModel:
    """Fit ``label`` on ``features``. Each row represents ``weight`` identical examples, ``num_examples`` in total.

    ``l2_penalty`` applies to the summed loss with unstandardized features, so it shrinks the coefficients of rare
    features and has less effect as the training set grows.
    """
    estimator = LogisticRegression(
        family=family,
        maxIter=max_iter,
        regParam=l2_penalty / num_examples,
        standardization=False,
    )
    model = estimator.setWeightCol("weight").fit(examples)
    # Drop the training summary. It would be serialized to every task along with its session, which Spark 4.1
    # cannot serialize once an Observation has been used in it.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model.setRawPredictionCol("")
