"""Check that the language model's performance optimisations match the naive implementations."""

import gc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import corpus
from tests.sample import values
from tillbook.llm.arrays import random_constants, sort_with_indices, fast_mod
from tillbook.llm.ngram_shards import FrequentNgrams
from tillbook.llm.packed import partition_sorted_hashes, count_packed_records, unpack
from tillbook.llm.tasks import map_groups
from tillbook.llm.vocabulary import UNKNOWN, FrequencySpectrum, Vocabulary


@pytest.mark.parametrize("bits", [1, 51, 52, 60, 64])
@pytest.mark.parametrize("count", [0, 1, 2500, 70_000])
def test_sorts_keys_of_any_bit_width(bits, count):
    keys = random_constants(count, seed=3) >> (64 - bits)
    keys = np.concatenate([keys, keys ^ 1])
    indices, sorted_keys = sort_with_indices(keys)
    assert np.array_equal(sorted_keys, np.sort(keys)) and np.array_equal(
        keys[indices], sorted_keys
    )
    assert np.array_equal(np.sort(indices), np.arange(len(keys)))
    assert np.array_equal(fast_mod(keys, 7), keys % 7)


def test_frequent_ngram_lookup_handles_slot_collisions():
    codes = random_constants(50_000, seed=4)
    frequent_ngrams = FrequentNgrams(codes[:20_000], *np.zeros((3, 20_000)))
    assert frequent_ngrams.find(codes).tolist() == [*range(20_000), *[-1] * 30_000]


def test_sorted_hash_partitioning_is_consistent_across_batches():
    def get_shard_ids(hashes: np.ndarray) -> list[int]:
        partitioned = partition_sorted_hashes(hashes, 7)
        assert np.array_equal(unpack(partitioned["records"], np.uint64), hashes)
        return np.repeat(
            partitioned["shard"],
            count_packed_records(partitioned["records"], np.uint64),
        ).tolist()

    hashes = np.sort(
        np.append(random_constants(7000, seed=5), np.array([0, 2**64 - 1], np.uint64))
    )
    assert get_shard_ids(hashes[::3].copy()) == get_shard_ids(hashes)[::3]
    assert all(850 < Counter(get_shard_ids(hashes))[shard] < 1150 for shard in range(7))


def test_frequency_spectrum_returns_counts_beyond_common_words():
    frequencies = FrequencySpectrum(np.array([9, 2, 1]), np.array([3, 70_000, 10]))
    assert frequencies.of(np.arange(70_014, dtype=np.uint32)).tolist() == [
        0,
        *[9] * 3,
        *[2] * 70_000,
        *[1] * 10,
    ]


def test_rare_words_are_encoded_at_any_position(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.llm.vocabulary.COMMON_WORDS", 1)
    vocabulary = Vocabulary.count(
        corpus(spark, {1: "a a a a b b b c c"}), str(tmp_path / "words")
    )
    encoded_df = vocabulary.encode(
        corpus(spark, [(1, "c new a b c"), (2, None), (2, None), (3, "a")])
    )
    actual = [
        (doc_id, list(tokens))
        for doc_id, tokens in values(encoded_df, "doc_id", "tokens")
    ]
    assert actual == [(1, [3, UNKNOWN, 1, 2, 3, 4]), (2, [4]), (2, [4]), (3, [1, 4])]
    assert len(set(values(encoded_df, "row"))) == 4


def test_worker_excludes_loaded_modules_from_garbage_collection(spark):
    groups_df = spark.range(2, numPartitions=1)
    freeze_counts_df = map_groups(
        groups_df,
        ["id"],
        lambda _: {"objects": [gc.get_freeze_count()]},
        "objects long",
    )
    assert max(values(freeze_counts_df)) > (10_000,)
