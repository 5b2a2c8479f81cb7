"""Tests for tokenizer alignment. The edge-case texts are synthetic."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.sample import sort_rows, values
from tillbook.llm.alignment import Alignment
from tillbook.llm.queries import read_tokenizers, tokenizer_alignment
from tillbook.llm.subwords import NO_TOKEN, TokenizerPair

FRAGMENTS = [
    *" \t\n\r\x00\x85  　",
    *[
        " ",
        " ",
        "  ",
        "a",
        "aa",
        "the",
        " the",
        "'s",
        "'",
        "12345",
        "é",
        "ﬁ",
        "漢字",
        "𝄞",
        "’",
        "—",
        "=====",
        ".",
    ],
    *["<|endoftext|>", "<s>", "<unk>", "<0x41>"],
]


class ReferenceAligner:
    """Reference implementation that encodes full texts and aligns the two token sequences by byte offset."""

    def __init__(self, files):
        self.a = Tokenizer.from_buffer(files.byte_bpe)
        self.b = SentencePieceProcessor(model_proto=files.pieces)
        self.a.encode_special_tokens = True

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = self.b.encode(text or "")
        if b"".join(map(self.b_bytes, b_ids)) != f" {text}".encode():
            return []
        encoding = self.a.encode(f" {text}", add_special_tokens=False)
        groups = []
        offset_diff = 0
        a_tokens = list(zip(encoding.ids, encoding.tokens))[::-1]
        b_tokens = b_ids[::-1]
        while a_tokens or b_tokens:
            if not offset_diff:
                groups.append(([], []))
            if offset_diff <= 0:
                token_id, token = a_tokens.pop()
                groups[-1][0].append(token_id)
                offset_diff += len(token)
            else:
                groups[-1][1].append(b_tokens.pop())
                offset_diff -= len(self.b_bytes(groups[-1][1][-1]))
        return groups

    def align(self, rows: list[tuple]) -> tuple[list[tuple], Counter]:
        groups_by_doc = [self.groups(text) for _, text in rows]
        links_by_doc = [Counter() for _ in rows]
        for groups, links in zip(groups_by_doc, links_by_doc):
            for a_ids, b_ids in groups:
                for a, b in product(set(a_ids), set(b_ids)):
                    links[a, b] += a_ids.count(a) * b_ids.count(b)
        doc_counts = Counter(pair for links in links_by_doc for pair in links)
        max_counts = defaultdict(int)
        for (a, _), count in doc_counts.items():
            max_counts[a] = max(max_counts[a], count)
        doc_stats = [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    n_links
                    for pair, n_links in links.items()
                    if doc_counts[pair] == max_counts[pair[0]]
                ),
                sum(n_links * doc_counts[pair] for pair, n_links in links.items()),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc)
        ]
        return sort_rows(doc_stats), doc_counts


@pytest.fixture(scope="module")
def files():
    return read_tokenizers()


def alignment_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)]
    return list(
        enumerate(
            [
                *texts,
                "a▁b",
                f"{random_text(1, 300)} ▁ {random_text(2, 300)}",
                random_text(1, 300),
                " ",
                "a ",
                "a" * 999,
            ]
        )
    )


def test_documents_and_pairs_match_reference_alignment(spark, files):
    rows = [*alignment_edge_case_rows(), *edge_case_rows()]
    alignment = Alignment.of(
        with_clashing_columns(corpus(spark, rows)), files, block_bytes=20_000
    )
    doc_stats, counts = ReferenceAligner(files).align(rows)
    assert values(alignment.documents()) == doc_stats
    assert values(alignment.pairs, "a_id", "b_id", "documents") == sorted(
        (*pair, n) for pair, n in counts.items()
    )
    max_counts = {
        a: count for (a, _), count in sorted(counts.items(), key=lambda entry: entry[1])
    }
    assert values(alignment.best_partners(), "a_id", "b_id") == sorted(
        p for p in counts if counts[p] == max_counts[p[0]]
    )


def test_query_hashes_token_groups_for_every_generated_document(spark, files, data_dir):
    table = pq.read_table(
        data_dir / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    doc_stats, _ = ReferenceAligner(files).align(
        [(row["doc_id"], row["text"]) for row in table.to_pylist()]
    )
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in doc_stats
    ]
    assert values(tokenizer_alignment(spark, str(data_dir / "sf0.001"))) == expected


def test_byte_identical_tokens_skip_pair_shuffle(spark, files):
    alignment = Alignment.of(
        corpus(spark, {1: "the cat and the dog", 2: "the 2024"}).coalesce(1), files
    )
    tokenizers, ((irregular_pairs,),) = (
        TokenizerPair.of(files),
        alignment.blocks.select("irregular").collect(),
    )
    assert {tokenizers.a_bytes[pair.a_id].as_py() for pair in irregular_pairs} == {
        b" 2024"
    }
    assert sorted(
        n_docs for (n_docs,) in values(alignment.pairs.filter("identical"), "documents")
    ) == [1, 1, 1, 2]
    mapped_ids = np.flatnonzero(tokenizers.identity != NO_TOKEN)
    assert len(mapped_ids) > 15_000 and tokenizers.a_bytes.take(
        mapped_ids
    ) == tokenizers.b_bytes.take(tokenizers.identity[mapped_ids])


def test_tokenizer_without_whitespace_splitting_encodes_full_texts(spark, files):
    config = json.loads(files.byte_bpe)
    config["pre_tokenizer"]["use_regex"] = False
    no_split_files = replace(files, byte_bpe=json.dumps(config).encode())
    rows = alignment_edge_case_rows()[-200:]
    assert TokenizerPair.of(no_split_files).encode(
        pa.array(["a b a"])
    ).lengths.tolist() == [1]
    assert (
        values(Alignment.of(corpus(spark, rows), no_split_files).documents())
        == ReferenceAligner(no_split_files).align(rows)[0]
    )


def test_null_empty_and_invalid_utf8_texts_have_no_tokens_and_empty_corpus_has_no_rows(
    spark, files
):
    docs = corpus(spark, {1: None, 2: "", 3: "61FF"}).selectExpr(
        "doc_id", "CAST(unhex(text) AS STRING) AS text"
    )
    assert values(Alignment.of(docs, files).documents()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]
    assert Alignment.of(corpus(spark, []), files).documents().isEmpty()
