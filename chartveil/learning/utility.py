"""Measure the utility loss from masking by training the same model on raw and on masked data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.jobs.together import map_concurrently
from chartveil.learning.fitting import fit_logistic
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.views import MASKED_PATIENTS
from chartveil.sources.scratch import materialize
from chartveil.sources.tables import create_local_df

FREQUENT_ADMISSION_THRESHOLD = 5
HASH_BUCKETS = 1 << 14
ITERATIONS = 15
# Keeps a ZIP code seen a handful of times from outweighing age.
L2_PENALTY = 25.0
# Birth years are centered on MIDDLE_YEAR and scaled to decades. Outliers are clipped to +/- SPAN_YEARS.
MIDDLE_YEAR, SPAN_YEARS = 1970, 70

# Input columns per model: the numeric birth year first, then the categorical features.
_MODEL_FEATURES = {
    "raw_probability": ("exact_year", "gender", "state", "zip"),
    "masked_probability": ("birth_year", "gender", "state", "zip_region"),
}
_OUTCOME_COLUMNS = ("patient_token", "held_out", "frequent")


def predict_frequent_admission(
    patients: DataFrame, records: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return the ``frequent`` label with its ``raw_probability`` and ``masked_probability`` for each patient token.

    Patients matching ``is_held_out`` are scored but excluded from training.
    """
    admission_counts = records.groupBy("patient_id").count()
    derived_cols = {
        "held_out": is_held_out,
        "frequent": F.zeroifnull("count") >= FREQUENT_ADMISSION_THRESHOLD,
        "exact_year": F.year("dob") + F.dayofyear("dob") / 366,
    }
    labelled_df = patients.join(admission_counts, "patient_id", "left").withColumns(
        derived_cols
    )
    masked_and_raw = apply_policy(
        labelled_df,
        [*MASKED_PATIENTS.policy, *map(PolicyEntry, [*derived_cols, "zip"])],
    )
    examples = materialize(
        masked_and_raw.select(
            *_OUTCOME_COLUMNS, *sorted(set().union(*_MODEL_FEATURES.values()))
        )
    )
    train_df = examples.where("NOT held_out")
    train_size = train_df.count()
    if not train_size:
        return examples.withColumns(dict.fromkeys(_MODEL_FEATURES, F.lit(0.5))).select(
            *_OUTCOME_COLUMNS, *_MODEL_FEATURES
        )

    models = map_concurrently(
        examples.sparkSession,
        lambda feature_cols: _fit(train_df, train_size, feature_cols),
        _MODEL_FEATURES.values(),
    )
    for (output_col, feature_cols), model in zip(_MODEL_FEATURES.items(), models):
        scored = model.setPredictionCol("").transform(
            _with_features(examples, feature_cols)
        )
        examples = scored.select(
            *examples.columns, vector_to_array("probability")[1].alias(output_col)
        )
    return examples.select(*_OUTCOME_COLUMNS, *_MODEL_FEATURES)


def _fit(
    train_df: DataFrame, train_size: int, feature_cols: Sequence[str]
) -> LogisticRegressionModel:
    """Fit on identical examples aggregated into weighted rows, so iterations scan distinct rows, not every patient."""
    label = F.col("frequent").cast("double").alias("label")
    weighted_df = train_df.groupBy(*feature_cols, label).agg(
        F.count("*").alias("weight")
    )
    return fit_logistic(
        _with_features(weighted_df, feature_cols),
        train_size,
        "binomial",
        L2_PENALTY,
        ITERATIONS,
    )


def _with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    birth_year_col, *categorical_cols = feature_cols
    year_offset = F.greatest(
        F.lit(-SPAN_YEARS),
        F.least(F.lit(SPAN_YEARS), F.zeroifnull(F.col(birth_year_col) - MIDDLE_YEAR)),
    )
    numeric_features = {
        "decades": year_offset / 10,
        "unknown_birth": F.isnull(birth_year_col).cast("double"),
    }
    terms = F.array(*(F.concat_ws("=", F.lit(name), name) for name in categorical_cols))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=HASH_BUCKETS
    )
    hashed = hashing_tf.transform(df.withColumns({**numeric_features, "terms": terms}))
    return VectorAssembler(
        inputCols=[*numeric_features, "hashed"], outputCol="features"
    ).transform(hashed)


def utility_report(predictions: DataFrame) -> DataFrame:
    """Return one row with each model's ROC AUC on the held-out set and the difference between them.

    The metrics are null unless the held-out set contains both classes.
    """
    test_df = predictions.where("held_out").withColumn(
        "label", F.col("frequent").cast("double")
    )
    metrics = (None, None, None)
    if test_df.select("label").distinct().count() == 2:
        raw_auc, masked_auc = (
            BinaryClassificationEvaluator(rawPredictionCol=name).evaluate(test_df)
            for name in ("raw_probability", "masked_probability")
        )
        metrics = (raw_auc, masked_auc, raw_auc - masked_auc)
    return create_local_df(
        predictions.sparkSession,
        [metrics],
        "raw_auc double, masked_auc double, auc_lost double",
    )
