"""Tests that compare approximate query results with exact results."""

from __future__ import annotations

import pytest

from chartveil.operators import estimates
from chartveil.plans.estimates import queries
from chartveil.plans.statements import statement
from tests.helpers import collect_sorted_rows, run_sql, sha256


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    estimates_df, statement_name: str, data_dir: str, *key_columns: str
) -> list[tuple]:
    """Pair each estimated row with its exact row by ``key_columns``. Both sides must have the same keys."""
    exact_by_key = {
        tuple(row[column] for column in key_columns): row
        for row in run_sql(statement(statement_name), data_dir).to_pylist()
    }
    pairs = [
        (row, exact_by_key.pop(tuple(row[column] for column in key_columns)))
        for row in estimates_df.collect()
    ]
    assert not exact_by_key
    return pairs


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_cardinality(spark, data_dir):
    estimates_df = queries.approx_column_cardinality(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimates_df, "exact_column_cardinality", data_dir, "upload_id", "column_no"
    ):
        assert (row.flagged, row.value_count) == (
            exact["flagged"],
            exact["value_count"],
        )
        assert (
            is_close(row.distinct_estimate, exact["distinct_count"])
            and row.distinct_estimate <= row.value_count
        )


def test_distinct_patients(spark, data_dir):
    estimates_df = queries.approx_distinct_patients(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimates_df,
        "exact_distinct_patients",
        data_dir,
        "medication",
        "admission_year",
    ):
        assert row.record_count == exact["record_count"] and is_close(
            row.patient_estimate, exact["patient_count"]
        )


def test_match_rates(spark, data_dir):
    pairs = pair_with_exact_rows(
        queries.approx_match_rates(spark, data_dir),
        "exact_match_rates",
        data_dir,
        "column_name",
        "category",
    )
    assert len(pairs) == 210
    for row, exact in pairs:
        assert row.rate_estimate == (
            pytest.approx(exact["rate"], abs=0.03) if exact["rate"] else exact["rate"]
        )


def test_frequent_tokens(spark, data_dir):
    estimated_counts = {
        (column, token): count
        for column, token, count in queries.approx_frequent_tokens(
            spark, data_dir
        ).collect()
    }
    for exact in run_sql(statement("exact_token_counts"), data_dir).to_pylist():
        estimate = estimated_counts.pop((exact["id_column"], exact["token"]), None)
        frequency = exact["row_count"] / exact["total"]
        if estimate is None:
            assert frequency <= 0.01
        else:
            assert (
                frequency >= 0.005
                and abs(estimate - exact["row_count"]) <= 0.005 * exact["total"]
            )
    assert not estimated_counts


def test_dense_column_is_sampled_uniformly_and_sparse_column_is_fully_scanned(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "if(id < 140000, 'box', '02134') AS drifting",
        "CASE id % 1000 WHEN 0 THEN '02134' WHEN 1 THEN 'box' END AS sparse",
    )
    rates = [
        collect_sorted_rows(
            estimates.estimate_match_rates(
                input_df, "id", ["drifting", "sparse"]
            ).where("category = 'ZIP'")
        )
        for input_df in (df, df.repartition(3))
    ]
    drifting, sparse = rates[0]
    assert drifting[2:] == (
        pytest.approx(0.3, abs=0.03),
        pytest.approx(10_000, rel=0.05),
    )
    assert sparse[2:] == (0.5, 400)
    assert rates[0] == rates[1]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(200_000)
    skewed_df = df.selectExpr(
        "'ids' AS id_column",
        "string(if(id % 99 = 0, -1, if(id % 201 = 1, -2, id))) AS value",
    )
    ((_, token, count),) = estimates.find_frequent_tokens(skewed_df).collect()
    assert (token, count) == (sha256(-1), pytest.approx(2021, abs=1000))

    records_df = df.selectExpr(
        "string(id % 70000) AS patient_token",
        "'m' AS medication",
        "(2020 + id DIV 100000) || '-01' AS admissions_period",
    )
    patient_estimates = collect_sorted_rows(
        estimates.estimate_distinct_patients(estimates.medication_sketches(records_df)),
        "patient_estimate",
    )
    assert len(patient_estimates) == 3 and all(
        is_close(estimate, 70_000) for (estimate,) in patient_estimates
    )
