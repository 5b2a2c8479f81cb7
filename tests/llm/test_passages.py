import random
import re
import string
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.sample import sort_rows, values
from tillbook.llm import passages
from tillbook.llm.arrays import mix64
from tillbook.llm.passages import (
    CHUNK_WORDS,
    MAX_CHUNK_BYTES,
    chunk,
    remove_repeated_passages,
)
from tillbook.llm.queries import passage_deduplication
from tillbook.llm.tokens import utf8_bytes


def chunk_texts(*texts: str) -> list[bytes]:
    data, offsets = utf8_bytes(pa.array(texts))
    boundaries, cut_indices = chunk(data, offsets)
    return [
        data[start:end].tobytes() for start, end in pairwise(boundaries[cut_indices])
    ]


def plain_chunks(text: str) -> list[bytes]:
    """Score each word by a bytewise rolling hash of the previous three, and split at each eight-word window's maximum."""
    words = re.findall(rb"\S+\s*", text.encode())
    hashes = []
    for i in range(len(words)):
        state = 0
        context = b"".join(words[max(i - 3, 0) : i])[-16:]
        for byte in context:
            state = (2 * state + int(passages._GEAR_TABLE[byte])) % 2 ** len(context)
        hashes.append(
            (int(mix64(np.array([state + 2 ** len(context)], np.uint64))[0]) % 2**32, i)
        )
    cut_indices = {
        max(hashes[i : i + CHUNK_WORDS])[1] for i in range(len(words) - CHUNK_WORDS + 1)
    }
    return [
        b"".join(words[start:end])
        for start, end in pairwise(sorted({0, *cut_indices, len(words)}))
    ]


def test_chunk_boundaries_are_at_rolling_hash_maxima():
    for text in (
        random_text(1, 300),
        " ".join(random.Random(1).choices("abc", k=300)),
        random_text(2, 7),
    ):
        assert chunk_texts(text) == plain_chunks(text)
        assert (
            max(len(chunk_bytes.split()) for chunk_bytes in chunk_texts(text))
            <= CHUNK_WORDS
        )


def test_removed_spans_match_in_memory_reference(spark, tmp_path):
    rng = random.Random(2)
    pool = [random_text(seed, 10 + 5 * seed) for seed in range(12)] + [
        " ".join(rng.choices("abcdef", k=70))
    ]
    texts = {
        n: " ".join(
            rng.choices([*pool, random_text(100 + n, 30), random_text(200 + n, 3)], k=4)
        )
        for n in range(40)
    }
    seen, expected = set(), defaultdict(set)
    for doc_id, chunks in zip(texts, map(plain_chunks, texts.values())):
        for first in range(len(chunks)):
            runs = (
                b"".join(chunks[first:stop])
                for stop in range(first + 1, len(chunks) + 1)
            )
            run = next(
                (
                    run
                    for run in runs
                    if len(run.split()) >= (8 if len(run) >= 128 else 25)
                ),
                None,
            )
            if run and run in seen:
                start = sum(map(len, chunks[:first]))
                expected[doc_id] |= set(
                    range(start + run.index(b" ") + 1, start + len(run))
                )
            seen.add(run)
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(
        passage_deduplication(spark, str(tmp_path)).filter("removed_bytes > 0"),
        "doc_id",
        "removed_spans",
    )
    assert {
        doc_id: {offset for span in spans for offset in range(*span)}
        for doc_id, spans in actual
    } == expected
    assert len(expected) > 30


def test_chunking_is_lossless_batch_independent_and_stable_under_insertion():
    texts = [random_text(1, 500), "", "ab", "z" * 2000, random_text(2, 9)]
    assert chunk_texts(*texts) == [
        chunk_bytes for text in texts for chunk_bytes in chunk_texts(text)
    ]
    assert b"".join(chunk_texts(*texts)) == "".join(texts).encode()
    assert max(map(len, chunk_texts(*texts))) <= MAX_CHUNK_BYTES == 256
    shifted = f"A new start. {texts[0][:1500]}!{texts[0][1500:]}"
    assert len(set(chunk_texts(texts[0])) - set(chunk_texts(shifted))) <= 5


def test_removes_only_duplicate_passages_and_keeps_first_occurrence(spark):
    rng = random.Random(1)
    texts = {}
    passage_by_doc = {}
    for doc_id in range(300):
        passage_by_doc[doc_id] = (
            random_text(5000 + (0 if doc_id % 3 == 0 else doc_id % 60), 51)
            if doc_id < 240
            else ""
        )
        parts = [
            random_text(doc_id, rng.randint(0, 90)),
            passage_by_doc[doc_id],
            random_text(1000 + doc_id, rng.randint(5, 90)),
        ]
        texts[doc_id] = " ".join(
            [*parts, "A short line that all of them have in common."]
        )
    seen = set()
    for doc_id, text, removed_bytes, shared_bytes, spans in values(
        remove_repeated_passages(corpus(spark, texts))
    ):
        original, passage = texts[doc_id].encode(), passage_by_doc[doc_id]
        assert (shared_bytes > 0, removed_bytes > 0) == (
            passage != "",
            passage != "" and passage in seen,
        )
        assert len(text.encode()) == len(original) - removed_bytes and set(
            text.split()
        ) <= set(texts[doc_id].split())
        if removed_bytes:
            ((start, end),) = spans
            assert (
                text.encode() == original[:start] + original[end:]
                and removed_bytes > len(passage.encode()) / 2
            )
            assert any(
                original[start:end].decode() in texts[earlier_id]
                for earlier_id in range(doc_id)
            )
        seen.add(passage)


def test_detects_51_word_duplicates_regardless_of_word_length(spark):
    rng = random.Random(1)
    texts = {}
    passage_by_id = {}
    for passage_id, lengths in enumerate([(1,), (2,), (2, 3), (3, 4)] * 25):
        words = (
            "".join(rng.choices(string.ascii_lowercase, k=rng.choice(lengths)))
            for _ in range(51)
        )
        passage_by_id[passage_id] = passage = " ".join(words)
        for doc_id in (passage_id, 100 + passage_id):
            prefix = random_text(doc_id, rng.choice([0, 9, 60]))
            suffix = random_text(1000 + doc_id, rng.choice([0, 9, 60]))
            texts[doc_id] = f"{prefix} {passage} {suffix}".strip()
    actual = values(remove_repeated_passages(corpus(spark, texts)))
    assert [
        (shared_bytes > 0, removed_bytes > 0)
        for _, _, removed_bytes, shared_bytes, _ in actual
    ] == [(True, n >= 100) for n in range(200)]
    for passage_id, text, _, _, spans in actual[100:]:
        original, passage = (
            texts[passage_id].encode(),
            f" {passage_by_id[passage_id - 100]} ",
        )
        assert all(original[start:end].decode() in passage for start, end in spans)
        assert len(original.split()) - len(text.split()) >= 24


def test_removes_intra_document_and_unspaced_duplicates_and_preserves_edge_case_rows(
    spark,
):
    unspaced = "".join(random.Random(1).choices("漢字仮名交文書読東京都𝄞", k=400))
    rows = [row for row in edge_case_rows() if row[0] != 9003]
    repetitive_rows = enumerate(
        [
            f"{random_text(1, 100)} and again {random_text(1, 100)}",
            unspaced,
            f"é{unspaced}!",
            "x" * 70_000,
        ],
        1,
    )
    result_df = remove_repeated_passages(
        with_clashing_columns(corpus(spark, [*rows, *repetitive_rows]))
    )
    actual = values(result_df, "doc_id", "text", "shared_bytes")
    (
        (_, doubled_text, shared_bytes),
        (_, first_unspaced, _),
        (_, second_unspaced, _),
        (_, repeated_char_text, _),
    ) = actual[1:5]
    assert (
        doubled_text.startswith(f"{random_text(1, 100)} and again")
        and len(doubled_text.split()) < 125
        and shared_bytes == 0
    )
    assert (
        first_unspaced == unspaced
        and len(second_unspaced) < 60
        and len(repeated_char_text) < 1000
    )
    assert [row[:2] for row in actual[:1] + actual[5:]] == sort_rows(rows)


def test_repeated_word_is_detected_at_any_offset_and_emits_few_digests(spark):
    texts = {
        doc_id: f"{random_text(doc_id, 20 + doc_id)} {'Again. ' * 55}{random_text(50 + doc_id, 20)}"
        for doc_id in range(8)
    }
    actual = values(
        remove_repeated_passages(corpus(spark, texts)), "doc_id", "text", "shared_bytes"
    )
    for doc_id, text, shared_bytes in actual:
        assert shared_bytes > 0 and 0 < text.count("Again.") < 15
        assert text.replace("Again. ", "") == texts[doc_id].replace("Again. ", "")
    batch = pa.record_batch({"doc": [1], "version": [0], "text": ["ab " * 100_000]})
    assert (
        len(actual) == 8
        and len(passages._compute_run_digests(128, batch)["digest"]) < 10
    )


def test_corpus_without_text_is_unchanged(spark):
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()
    assert values(remove_repeated_passages(corpus(spark, {1: None, 2: ""}))) == [
        (1, None, 0, 0, []),
        (2, "", 0, 0, []),
    ]
