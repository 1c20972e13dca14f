"""Compare each query that has a SQL equivalent with its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chartveil.plans.catalog import discover_queries
from chartveil.plans.statements import has_statement, statement
from tests.helpers import assert_same_table, get_query_plan, run_sql, settings

QUERIES = discover_queries()

# These queries return extra columns (descriptive text, a run number or a second mode) that their reference SQL omits.
PARTIAL_SQL_QUERIES = {
    "describe_actions": "action_topics",
    "resume_upload_batch": "upload_manifest",
}
QUERIES_WITH_SQL = sorted([*filter(has_statement, QUERIES), *PARTIAL_SQL_QUERIES])

# These queries publish under the same catalog names, so they must not run concurrently.
SHARED_ZONE_QUERIES = """
    append_medical_records load_and_publish load_insurance load_medical_records load_patients load_typed
    merge_patient_changes publish_zone refresh_masked_records stream_masked_patients stream_masked_records
    token_crosswalk_upsert
""".split()

# Spark config per data directory. Disabling broadcast joins makes the edge-case tables exercise the large-table paths.
SPARK_CONF_BY_DATA_DIR = {
    "small_dir": {},
    "odd_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, name: str, data_dir: str) -> None:
    expected = run_sql(statement(PARTIAL_SQL_QUERIES.get(name, name)), data_dir)
    result_df = QUERIES[name](spark, data_dir)
    plan = get_query_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_same_table(
        (
            result_df.select(*expected.column_names)
            if name in PARTIAL_SQL_QUERIES
            else result_df
        ),
        expected,
    )


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATA_DIR)
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Submit the selected checks for one data directory concurrently, since each uses only one core."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with settings(spark, SPARK_CONF_BY_DATA_DIR[request.param]), ThreadPoolExecutor(
        3
    ) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            name: (
                serial_pool if name in SHARED_ZONE_QUERIES else parallel_pool
            ).submit(check, spark, name, data_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
