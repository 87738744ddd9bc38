"""Test every named query against its reference SQL on sample and edge-case data, and check row counts on empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import append_data_file, assert_matches_sql, sample_data_dir
from tillbook.plans.catalog import get_named_queries, get_named_statements
from tillbook.sources.schemas import SCHEMAS

QUERIES = get_named_queries()
STATEMENTS = get_named_statements()
EMPTY_INPUT_ROW_COUNTS = {
    "bank_balance_board": 1,
    "refresh_all_reports": 5,
    "bank_runway": 6,
    "poll_bank_source": 6,
    "feed_lateness_profile": 6,
    "source_quality_audit": 14,
    "source_control_totals": 20,
}


def submit_queries(spark, folder, query_names):
    """Return futures keyed by query name. Queries run concurrently because one small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


def get_selected_queries(request, test_func):
    """Return the query names selected for ``test_func`` in the current pytest session."""
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return (
        sample_data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward_folder")
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return submit_queries(
        spark,
        folder,
        get_selected_queries(request, test_query_agrees_with_its_statement),
    )


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_data_file(empty_data_dir, table, [])
    return submit_queries(
        spark,
        str(empty_data_dir),
        get_selected_queries(request, test_query_copes_with_empty_tables),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_agrees_with_its_statement(results, folder, name):
    result = results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, STATEMENTS[name], folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_empty_tables(results_without_input, name):
    assert results_without_input[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
