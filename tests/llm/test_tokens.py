import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import reference_split_words
from tillbook.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    random_constants,
    hash_columns,
    hash_runs,
    hash_spans,
    hash_windows,
)
from tillbook.llm.ngram_shards import sum_counts_by_key
from tillbook.llm.packed import partition_by_hash, build_records, unpack
from tillbook.llm.tokens import split_terms, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbBéÉ \t\n\x0b\x0c\r\x00\x1c 𝄞", max_size=40), max_size=8
)


@given(TEXTS)
def test_split_words_matches_reference_and_hashes_consistently(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in reference_split_words(text)]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(reference_split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


def test_hashes_depend_on_byte_values_positions_and_length():
    spans = [
        b"",
        b"\0",
        b"\0\0",
        b"a" * 8,
        b"a" * 9,
        b"a" * 16,
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
    ]
    spans += [b"a" * pos + b"b" + b"a" * (39 - pos) for pos in range(40)]
    offsets = lengths_to_offsets(np.array([len(span) for span in spans]))
    assert len(
        set(
            hash_spans(
                np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
            )
        )
    ) == len(spans)
    first, second = random_constants(2, seed=0)
    assert len(set(hash_windows(np.array([first, second, first, second]), 2))) == 2


def test_terms_ignore_case_punctuation_and_unicode_form():
    baseline = split_terms(["straße café 1,250.5km $3 漢字"])
    variant = split_terms(["STRASSE!! CAFÉ, 1,250.5 KM; $ 3. 漢 字"])
    assert baseline.counts.tolist() == [8]
    assert baseline.hashes.tolist() == variant.hashes.tolist()
    assert baseline.is_number.nonzero()[0].tolist() == [2, 5]
    assert split_terms(["Ann ANN ann A Élise"]).is_capitalised.tolist() == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert split_terms(["", "...", "a"]).counts.tolist() == [0, 0, 1]


def test_hash_index_finds_only_indexed_hashes():
    hashes = random_constants(50_000, seed=1)
    assert HashIndex(hashes[:20_000]).find(hashes).tolist() == [
        *range(20_000),
        *[-1] * 30_000,
    ]
    assert set(HashIndex(hashes[:0]).find(hashes)) == {-1}


def test_keys_wider_than_64_bits_are_aggregated_and_packed_losslessly():
    keys = np.array(
        [[2**60, 5, 2**60, 5], [2**61, 2**61, 2**61, 0], [2**40, 1, 2**40, 1]]
    )
    records = build_records(
        [("key", np.int64, (3,)), ("count", np.int64)],
        keys.T,
        np.array([1, 2, 4, 2**50]),
    )
    partitioned = partition_by_hash(
        *sum_counts_by_key(records, hash_columns(keys.view(np.uint64))), shards=2
    )
    shards = (
        unpack(partitioned["records"][row : row + 1], records.dtype)
        for row in range(len(partitioned["shard"]))
    )
    actual = {tuple(key): count for shard in shards for key, count in shard}
    assert actual == {(2**60, 2**61, 2**40): 5, (5, 2**61, 1): 2, (5, 0, 1): 2**50}


def test_run_hash_depends_on_element_order_but_not_offset():
    hashes = random_constants(3, seed=2)[[0, 1, 2, 0, 1, 0]]
    first_hash, repeated_hash, reversed_hash, longer_hash = hash_runs(
        hashes, np.array([0, 3, 4, 0]), np.array([2, 5, 6, 3])
    )
    assert (
        first_hash == repeated_hash
        and len({first_hash, reversed_hash, longer_hash}) == 3
    )
