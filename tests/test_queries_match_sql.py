"""Check that each built-in query with a DuckDB reference statement returns exactly the same rows as that statement."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwright import queries
from tests.support.tables import assert_matches_sql


def discover_queries_with_sql():
    """Yield ``(name, (query, sql))`` for each query whose uppercased name is defined in its sibling ``_sql`` module."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(module_info.name)
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if query.__module__ == query_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    yield name, (query, getattr(sql_module, name.upper()))


QUERIES_WITH_SQL = dict(discover_queries_with_sql())

# Jobs that persist tables or iterate, which makes empty input an edge case.
EMPTY_INPUT_QUERIES = [
    "run_audit_cycle",
    "refresh_snapshot",
    "backfill_history_audit",
    "apply_corrections_strict",
    "repair_until_stable",
    "validate_ledger",
    "load_line_exports",
    "miscoding_rollup",
    "miscoding_patterns",
    "trade_chain_depth",
    "deal_families",
    "stream_edit_sessions",
    "stream_stalled_releases",
]
CASES = [
    (name, dir_fixture)
    for dir_fixture in ("odd_dir", "small_dir")
    for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty_dir") for name in EMPTY_INPUT_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is a sequence of tiny jobs that would leave most cores idle."""

    def check_query(name, data_dir):
        query, statement = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), data_dir, statement)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check_query, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
