"""Test that every query with reference SQL returns the same columns and rows as that SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from playtrail import queries
from playtrail.queries.common import load_reference_sql
from tests.comparison import assert_matches_sql

SQL_NAME_OVERRIDES = {
    "stream_ingest": "unstored_plays",
    "stream_poll_outages": "poll_outages",
}


def queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, query in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            sql_name = SQL_NAME_OVERRIDES.get(name, name)
            if (
                query.__module__ == module_info.name
                and resources.files(queries)
                .joinpath("sql", f"{sql_name}.sql")
                .is_file()
            ):
                yield pytest.param(query, sql_name, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each uses only one core."""

    def compare(query, sql_name: str, data_dir: str) -> None:
        assert_matches_sql(
            query(spark, data_dir), data_dir, load_reference_sql(sql_name)
        )

    pool = ThreadPoolExecutor(4)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare,
            case["query"],
            case["sql_name"],
            request.getfixturevalue(f"{case['tables']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("query, sql_name", list(queries_with_sql()))
def test_query_matches_reference_sql(comparisons, query, sql_name, tables):
    comparisons[query, tables].result()
