"""Test the queries on the sample tables for completeness, and against reference SQL where SQL can express the result."""

import pytest

from tests.support.compare import assert_same_rows, connect
from tests.support.frames import row_counts
from tillhouse.definitions import build_sql_statement
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table


@pytest.mark.parametrize(
    "query", [queries.repeated_span_summary, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    sf_dir = data_dir / "sf0.01"
    assert_same_rows(
        connect(sf_dir),
        query(spark, str(sf_dir)).toArrow(),
        build_sql_statement(query.__name__),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.source_mixture,
        queries.language_model_scores,
    ],
)
def test_query_returns_one_row_per_document(spark, data_dir, query):
    sf_dir = str(data_dir / "sf0.001")
    assert row_counts(query(spark, sf_dir), "doc_id") == row_counts(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )


def test_one_first_piece_per_document_and_one_verdict_per_page(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    first_pieces_df = queries.packed_pieces(spark, sf_dir).filter("start = 0")
    assert row_counts(first_pieces_df, "doc_id") == row_counts(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    assert row_counts(queries.url_verdicts(spark, sf_dir), "page_id") == row_counts(
        read_table(spark, sf_dir, "pages"), "page_id"
    )
