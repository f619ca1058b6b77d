"""Physical plans: either-key matching stays equi-joins, text jobs stay in the JVM,
and filters and column choices reach the Parquet scan."""

import pytest

from shelfmark.plans import catalog, search
from tests.helpers import data_root

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [catalog.unseen_books, catalog.load_catalog, search.orphan_vectors,
                                  search.isbn_lookup_batch])
def test_no_nested_loop_joins(spark, job):
    text = plan_text(job(spark, data_root("sf0.01")))
    assert not any(op in text for op in NESTED), text


@pytest.mark.parametrize("job", [catalog.clean_text, catalog.match_key, catalog.extract_isbns, catalog.join_lists,
                                 search.escape_html, search.snippet, search.primary_category, search.result_cards,
                                 search.result_details, search.document_text, search.document_id,
                                 catalog.transform_enriched])
def test_column_jobs_run_without_python(spark, job):
    text = plan_text(job(spark, data_root("sf0.01")))
    assert not any(op in text for op in PYTHON), text


def test_isbn_lookup_pushes_its_filter_and_reads_few_columns(spark):
    df = search.isbn_lookup(spark, data_root("sf0.01"), "9780001149236")
    text = plan_text(df)
    assert "PushedFilters: [Or(EqualTo(isbn_13,9780001149236),EqualTo(isbn_10,9780001149236))]" in text
    assert "description" not in text


def test_cards_scan_only_the_columns_they_show(spark):
    text = plan_text(search.snippet(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<id:bigint,description:string>" in text
