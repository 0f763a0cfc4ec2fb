"""Tests for every corpus query on sample tables with edge-case rows and on empty tables."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.llm import queries
from tests.compare import collect_sorted_rows, get_reference_sql
from tests.llm.corpus import TABLES

EXACT_QUERIES = (
    queries.contamination_report,
    queries.near_duplicate_report,
    queries.nearest_vectors,
    queries.repeated_passage_report,
)
ROW_PRESERVING_QUERIES = {
    queries.token_count_report: ("documents", "doc_id"),
    queries.source_mix_report: ("documents", "doc_id"),
    queries.language_report: ("documents", "doc_id"),
    queries.quality_report: ("documents", "doc_id"),
    queries.url_verdicts: ("pages", "page_id"),
    queries.page_texts: ("pages", "page_id"),
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{corpus_dir}/{table.name}.parquet").create_view(
                table.name
            )
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    result = query(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert collect_sorted_rows(result) == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_query_returns_one_result_per_input_row(spark, corpus_dir, query):
    table, key = ROW_PRESERVING_QUERIES[query]
    result = query(spark, corpus_dir).drop("source", "url", "rule").collect()
    ids = collect_sorted_rows(spark.read.parquet(f"{corpus_dir}/{table}.parquet"), key)
    assert sorted((row[key],) for row in result) == ids
    assert not any(None in tuple(row) for row in result)


@pytest.mark.parametrize("query", [*EXACT_QUERIES, *ROW_PRESERVING_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
