"""Assign ids to the tokens of a corpus in descending frequency order, and encode texts as token ids.

A text's tokens are its words (`split_words`) plus an end-of-text token. Tokens with equal counts have consecutive
ids, so any task can look up an id's frequency in a small table of the distinct counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_sorted_indices,
    run_starts,
)
from tillbook.llm.corpus import with_document_key, releasing_shuffles, staged
from tillbook.llm.packed import (
    SHARDED_RECORDS_SCHEMA,
    partition_by_hash,
    count_packed_records,
    assign_block_ids,
    pack,
    build_records,
    compute_shard_count,
    store_blocks,
    unpack,
)
from tillbook.llm.tasks import (
    Columns,
    batch_to_columns,
    map_batches,
    map_cogroups,
    map_rows,
    text_slices,
)
from tillbook.llm.tokens import split_words
from tillbook.operators.ordered import magnitude_bucket, with_row_number
from tillbook.sources.scratch import create_scratch_folder, scratch_scope

UNKNOWN = 0

# Number of most frequent words to broadcast. The rest contain no hot keys and are looked up with a join.
COMMON_WORDS = 2**19

_SLOT_BITS = 21
_END_HASH = 0
_VOCABULARY_SCHEMA = "word long, count long, number long"
_PARTIAL_ENCODING_SCHEMA = (
    "doc_ids array<long>, lengths binary, tokens binary, rare binary, gaps long"
)
_ENTRY_DTYPE = np.dtype([("word", np.uint64), ("number", np.int64)])
# Counts below this are shared by so many words that id assignment is split across several blocks.
_CROWDED_COUNTS = 256
# Number of most frequent words whose counts are indexed directly by id, so most tokens avoid a binary search.
_LISTED_WORDS = 2**16


@dataclass(frozen=True)
class FrequencySpectrum:
    """Distinct `counts`, descending, and the number of token types with each (`kinds`): under √(2 × tokens) entries."""

    counts: np.ndarray
    kinds: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.kinds)

    @property
    def distinct_tokens(self) -> int:
        return int(self.kinds.sum())

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.distinct_tokens)

    def of(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the count of each token, or 0 for unknown tokens."""
        counts = self._listed.take(token_ids, mode="clip")
        cache_misses = np.flatnonzero(token_ids >= len(self._listed))
        counts[cache_misses] = self._search(token_ids[cache_misses])
        return counts

    @cached_property
    def _listed(self) -> np.ndarray:
        return self._search(np.arange(min(self.distinct_tokens, _LISTED_WORDS) + 1))

    def _search(self, token_ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(
                lengths_to_offsets(self.kinds).astype(token_ids.dtype), token_ids
            )
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A stored table of each `word` (a hash), its `count` and its 1-based token id (`number`)."""

    words: DataFrame
    frequencies: FrequencySpectrum

    @classmethod
    def count(cls, docs: DataFrame, path: str) -> Self:
        """Count the tokens in all rows and write the vocabulary table to a new folder."""
        partial_counts = map_batches(
            with_document_key(docs).select("text"),
            _count_words,
            "word long, count long",
        )
        count = F.col("count")
        block = F.struct(
            magnitude_bucket(-count),
            F.when(count < _CROWDED_COUNTS, F.shiftright("word", 54)),
        )
        with scratch_scope():
            counts = staged(
                partial_counts.groupBy("word").agg(F.sum(count).alias("count")), "words"
            )
            with releasing_shuffles(docs.sparkSession):
                with_row_number(
                    counts, [], order=[count.desc(), "word"], block=block, name="number"
                ).write.parquet(path)
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        words = spark.read.schema(_VOCABULARY_SCHEMA).parquet(path)
        spectrum = (
            words.groupBy("count")
            .agg(F.count("*").alias("kinds"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            words,
            FrequencySpectrum(
                spectrum["count"].to_numpy(), spectrum["kinds"].to_numpy()
            ),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, a unique `row` id and its packed `tokens`, materialized in scratch space."""
        spark = docs.sparkSession
        dtype = self.frequencies.dtype
        common = spark.sparkContext.broadcast(self._common_slots())
        path = f"{create_scratch_folder(spark, 'encoded')}/rows"
        with scratch_scope():
            texts = with_document_key(docs).select("doc_id", "text")
            partial_encodings = assign_block_ids(
                map_batches(
                    texts,
                    partial(_build_partial_encoding, common),
                    _PARTIAL_ENCODING_SCHEMA,
                ),
                "drafts",
            )
            encode_rare = partial(_encode_rare_words, dtype)
            schema = "doc_id long, tokens binary"
            encoded = map_cogroups(
                partial_encodings,
                self._rare_entries(partial_encodings),
                ["block"],
                encode_rare,
                schema,
            )
            return store_blocks(
                encoded.select(
                    "doc_id", F.monotonically_increasing_id().alias("row"), "tokens"
                ),
                path,
            )

    def _rare_entries(self, partial_encodings: DataFrame) -> DataFrame:
        """Look up the token ids of the distinct rare words in each `block` of partial encodings."""
        num_shards = compute_shard_count(
            self.frequencies.distinct_tokens
            + (partial_encodings.agg(F.sum("gaps")).first()[0] or 0)
        )

        def build_requests(draft: dict[str, Any]) -> Columns:
            rare_hashes = np.sort(np.frombuffer(draft["rare"], np.uint64))
            words = rare_hashes[run_starts(rare_hashes)]
            sharded = partition_by_hash(words, words, num_shards)
            return sharded | {"block": np.full(len(sharded["shard"]), draft["block"])}

        def shard_vocabulary(batch: pa.RecordBatch) -> Iterator[Columns]:
            words = batch["word"].to_numpy().view(np.uint64)
            yield partition_by_hash(
                build_records(_ENTRY_DTYPE, words, batch["number"].to_numpy()),
                words,
                num_shards,
            )

        def resolve_requests(
            shard_requests: pa.Table, shard_entries: pa.Table
        ) -> Columns:
            words = unpack(shard_requests["records"], np.uint64)
            entries = build_records(
                _ENTRY_DTYPE, words, _look_up_word_ids(words, shard_entries)
            )
            return {
                "block": shard_requests["block"],
                "records": pack(
                    entries, count_packed_records(shard_requests["records"], np.uint64)
                ),
            }

        requests = map_rows(
            partial_encodings.select("block", "rare"),
            build_requests,
            f"{SHARDED_RECORDS_SCHEMA}, block long",
        )
        vocabulary_shards = map_batches(
            self.words.select("word", "number"),
            shard_vocabulary,
            SHARDED_RECORDS_SCHEMA,
        )
        return map_cogroups(
            requests,
            vocabulary_shards,
            ["shard"],
            resolve_requests,
            "block long, records binary",
        )

    def _common_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a table of common word hashes and ids indexed by hash prefix, keeping the most frequent per slot."""
        common = (
            self.words.filter(F.col("number") <= COMMON_WORDS)
            .select("word", "number")
            .toArrow()
            .sort_by("number")
        )
        words = common["word"].to_numpy().view(np.uint64)
        slots, first_indices = np.unique(_slots(words), return_index=True)
        hashes = np.zeros(2**_SLOT_BITS, np.uint64)
        token_ids = np.full(2**_SLOT_BITS, UNKNOWN, self.frequencies.dtype)
        hashes[slots], token_ids[slots] = (
            words[first_indices],
            common["number"].to_numpy()[first_indices],
        )
        return hashes, token_ids


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _token_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(batch["text"])
    return np.insert(words.hashes, np.cumsum(words.counts), _END_HASH), words.counts + 1


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    hashes = np.concatenate([_token_hashes(texts)[0] for texts in text_slices(batch)])
    words, counts = np.unique(hashes, return_counts=True)
    yield {"word": words.view(np.int64), "count": counts}


def _build_partial_encoding(
    common: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield one row per batch: its token ids with `UNKNOWN` placeholders for rare words, and their hashes in `rare`."""
    slices = (_encode_common_words(common, texts) for texts in text_slices(batch))
    lengths, tokens, rare_hashes = map(np.concatenate, zip(*slices))
    packed = {
        "lengths": pack(lengths),
        "tokens": pack(tokens),
        "rare": pack(rare_hashes),
    }
    yield {
        "doc_ids": to_list_array(batch["doc_id"], np.array([len(batch)])),
        **packed,
        "gaps": [len(rare_hashes)],
    }


def _encode_common_words(
    common: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (hashes, lengths), (words, token_ids) = _token_hashes(batch), common.value
    slots = _slots(hashes)
    tokens = token_ids.take(slots) * (words.take(slots) == hashes)
    return lengths, tokens, hashes[tokens == UNKNOWN]


def _look_up_word_ids(words: np.ndarray, packed_entries: pa.Table) -> np.ndarray:
    """Return each word's id from the packed vocabulary entries, or `UNKNOWN` if it is missing."""
    entries = unpack(packed_entries["records"], _ENTRY_DTYPE)
    order = np.argsort(entries["word"].copy())
    return np.append(entries["number"][order], UNKNOWN)[
        find_sorted_indices(entries["word"][order], words)
    ]


def _encode_rare_words(dtype: np.dtype, draft: pa.Table, answers: pa.Table) -> Columns:
    """Fill in the rare word ids of a partial encoding and return one row per text."""
    tokens = unpack(draft["tokens"], dtype).copy()
    tokens[tokens == UNKNOWN] = _look_up_word_ids(
        unpack(draft["rare"], np.uint64), answers
    )
    lengths = unpack(draft["lengths"], np.int64)
    return {
        "doc_id": batch_to_columns(draft)["doc_ids"].flatten(),
        "tokens": pack(tokens, lengths),
    }
