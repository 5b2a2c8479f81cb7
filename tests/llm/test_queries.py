"""Test the predefined queries against the generated tables."""

import zlib

import duckdb
import pytest

from tests.comparing import assert_tables_equal
from tillbook.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def tables(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def test_manifest_has_size_and_checksum_of_every_document(spark, folder, tables):
    texts = {
        doc_id: text.encode()
        for doc_id, text in tables.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    manifest = {
        row.doc_id: (row.size, row.text_crc32)
        for row in queries.shard_manifest(spark, folder).collect()
    }
    assert manifest == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_toxicity_classifier_meets_held_out_precision_and_recall_thresholds(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in held_out)
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.97 * sum(row.predicted for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder, tables
):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    flagged_df = (
        queries.benchmark_contamination(spark, folder)
        .filter("contaminated")
        .select("doc_id")
    )
    assert (
        assert_tables_equal(
            flagged_df.toArrow(), tables.sql(expected_sql).to_arrow_table()
        )
        > 0
    )


def test_extracted_page_text_matches_article_letters(spark, folder, tables):
    tables.register("texts", queries.page_texts(spark, folder).toArrow())
    article_expr = r"regexp_replace(regexp_extract(html, '(?s)<article>.*</article>'), '<[^>]*>|&\w+;|&#\w+;|\PL', '', 'g')"
    all_match_sql = rf"SELECT bool_and({article_expr} = regexp_replace(text, '\PL', '', 'g')) FROM pages JOIN texts USING (page_id)"
    assert tables.sql(all_match_sql).fetchall() == [(True,)]
