"""Verify that each query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fxstrata.queries import catalogue, streams
from fxstrata.queries.sql import list_sql_queries
from fxstrata.session import BROADCAST_KEYS, HOT_KEY_ROWS
from tests.builders import write_dataset
from tests.compare import assert_matches_sql

SIZE_DEPENDENT_QUERIES = [
    "bronze_repull_audit",
    "feed_failure_runs",
    "gold_incremental_refresh",
    "latest_rates_summary",
    "rate_revision_history",
    "restated_conversions",
    "scheduled_ingest_stream",
    "stream_conversion_totals",
]

# Scenario name -> (dataset, session config, query names).
SCENARIOS = {
    "sample": ("sample", {}, list_sql_queries()),
    "awkward": (
        "awkward",
        {"spark.sql.session.timeZone": "Asia/Kathmandu"},
        list_sql_queries(),
    ),
    "as_if_large": (
        "awkward",
        {HOT_KEY_ROWS.key: "20", BROADCAST_KEYS.key: "0"},
        SIZE_DEPENDENT_QUERIES,
    ),
    "empty": ("empty", {}, list(catalogue())),
}
CASES = [
    (scenario, name) for scenario, (*_, names) in SCENARIOS.items() for name in names
]


@pytest.fixture(scope="module")
def outcome_of(request, spark, data_root, awkward, tmp_path_factory):
    """Yield a test case runner. Small jobs leave most cores idle, so selected batch cases start early in parallel."""
    dataset_dirs = {
        "sample": data_root / "sf0.001",
        "awkward": awkward,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }

    def run_case(scenario: str, name: str) -> None:
        dataset, settings, _ = SCENARIOS[scenario]
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = catalogue()[name](session, str(dataset_dirs[dataset]))
        if name in list_sql_queries():
            row_count = assert_matches_sql(result_df, name, dataset_dirs[dataset])
            assert row_count > 0 or dataset == "empty"
        else:
            assert result_df.isEmpty()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (case["scenario"], case["name"]): pool.submit(run_case, **case)
            for case in selected_cases
            if not hasattr(streams, case["name"])
        }
        yield lambda *case: (
            futures[case].result() if case in futures else run_case(*case)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario, name", CASES)
def test_query_returns_expected_rows(outcome_of, scenario, name):
    outcome_of(scenario, name)
