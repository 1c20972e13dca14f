"""Queries that train a model, save it with an evaluation report, and return its predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.learning import column_classifier, demographics, duplicates, utility
from chartveil.operators.identity import assign_person_ids
from chartveil.operators.reviews import get_latest_verdicts
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY
from chartveil.plans.inputs import Inputs, resolve_output_dir
from chartveil.sources.store import save_table

# Every fifth ID is in the holdout set: it is scored like the rest, but excluded from training.
HOLDOUT_MODULUS = 5


def learn_masked_utility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each patient's probability of frequent admission, training separately on raw and masked demographics."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    predictions = save_table(
        utility.predict_frequent_admission(
            inputs["patients"], inputs["medical_records"], _is_holdout("patient_id")
        ),
        f"{output_path}/predictions",
    )
    save_table(utility.utility_report(predictions), f"{output_path}/utility")
    return predictions


def learn_synthetic_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Fit and save the demographic distribution, then sample as many synthetic patients as there are real ones."""
    output_path = resolve_output_dir(spark, output_dir)
    distribution = demographics.learn_distribution(
        Inputs(spark, data_dir).masked_patients()
    )
    saved_factors = {
        factor: save_table(df, f"{output_path}/distribution/{factor}")
        for factor, df in distribution.items()
    }
    return demographics.sample_patients(saved_factors, seed=seed)


def learn_duplicate_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each patient record with its best match and a person ID based on matches at or above ``threshold``."""
    patients = Inputs(spark, data_dir)["patients"]
    output_path = resolve_output_dir(spark, output_dir)
    model, scored_pairs = duplicates.fit_and_score_matches(patients, threshold)
    save_table(model.as_table(spark), f"{output_path}/model")
    clustered_patients = assign_person_ids(
        patients, scored_pairs.where(F.col("match_probability") >= threshold)
    )
    return clustered_patients.join(
        duplicates.select_best_matches(scored_pairs), "patient_id", "left"
    )


def _is_holdout(key_column: str) -> Column:
    return F.pmod(key_column, F.lit(HOLDOUT_MODULUS)) == 0
