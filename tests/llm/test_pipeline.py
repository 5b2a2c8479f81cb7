"""Tests for the corpus pipeline. The insults in the toxic documents are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    replace_words,
    with_clashing_columns,
    reference_split_words,
)
from tests.sample import create_df, values

BENCHMARK_ITEM = random_text(700, 30)
CLEAN_DOCS = {doc_id: random_text(doc_id, 100) for doc_id in range(120)}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 60)} dolt numbskull" for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: replace_words(CLEAN_DOCS[2], 1, seed=1)}
CONTAMINATED_DOCS = {400: f"{random_text(400, 90)} {BENCHMARK_ITEM}"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": texts[n],
                "source": f"s{n % 3}",
                "n_chars": len(texts[n]),
            }
            for n in texts
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n in TOXIC_DOCS)} for n in texts if n % 4
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_shards_contain_clean_documents_mixed_by_source_weight(spark, folder):
    rows = run(spark, folder).collect()
    assert all(
        set(row.text.split()) <= set(CLEAN_DOCS[row.doc_id].split())
        and row.n_chars == len(row.text)
        for row in rows
    )
    assert Counter(row.source for row in rows for _ in row.text.split()) == {
        "s0": 8000,
        "s1": 3333,
        "s2": 6666,
    }
    assert {row.shard for row in rows} == set(range(8))


def test_each_stage_drops_expected_documents_and_preserves_edge_case_rows_and_schema(
    spark, folder, tmp_path
):
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        *edge_case_rows(),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    expected_rows, expected_dtypes = set(rows), docs_df.dtypes
    for (name, stage), dropped in zip(
        STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS]
    ):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected_rows -= set(dropped.items())
        assert (
            docs_df.dtypes == expected_dtypes
            and set(values(docs_df, "doc_id", "text")) == expected_rows
        )
    (_, mix_stage), (_, shard_stage) = STAGES[3:]
    mixed_df = mix_stage(spark, docs_df, folder)
    assert mixed_df.dtypes == expected_dtypes
    num_words = sum(
        len(reference_split_words(text))
        for (text,) in values(shard_stage(spark, mixed_df, folder), "text")
    )
    assert (
        num_words
        == sum(len(reference_split_words(text)) for _, text in expected_rows) * 3 // 2
    )


def test_empty_input_produces_no_shards(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert run(spark, str(tmp_path)).isEmpty()
