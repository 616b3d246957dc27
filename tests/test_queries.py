"""Compare each query with its reference SQL on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.registry import discover_queries
from cartlake.session import session_settings
from cartlake.sources.tables import MissingInputError
from cartlake.statements import has_statement, load_statement
from tests.compare import CLUSTER_LIKE_SETTINGS, assert_same_rows, run_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]

# Columns that can differ from the SQL: run timestamps, arbitrary samples and surrogate keys. Job-level tests cover them.
IGNORED_COLUMNS = {
    "silver_rebuild": ["silver_processed_timestamp"],
    "quality_metrics_run": ["created_at"],
    "validate_layers": ["schema_text", "sample_rows"],
    "sales_star_schema": ["product_key", "customer_key"],
}


def check(spark, name, folder):
    result = QUERIES[name](spark, folder).drop(*IGNORED_COLUMNS.get(name, []))
    assert_same_rows(result, run_sql(folder, load_statement(name)))
    return result


def run_selected_checks(request, spark, folder):
    """Run checks concurrently for all selected tests that use the fixture, since small queries are latency-bound."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(check, spark, name, folder) for name in names}


@pytest.fixture(scope="module")
def realistic_checks(request, spark, small_dir):
    return run_selected_checks(request, spark, small_dir)


@pytest.fixture(scope="module")
def messy_checks(request, spark, messy_dir):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_selected_checks(request, spark, messy_dir)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    return run_selected_checks(request, spark, empty_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_realistic_tables(realistic_checks, name):
    realistic_checks[name].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_messy_tables_with_many_partitions(messy_checks, name, capsys):
    messy_checks[name].result().explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name != "csv_folder_scan"]
)
def test_empty_tables(empty_checks, name):
    empty_checks[name].result()


def test_empty_csv_folder_raises_missing_input_error(spark, empty_dir):
    with pytest.raises(MissingInputError, match="'orders' is missing"):
        QUERIES["csv_folder_scan"](spark, empty_dir)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
