"""Align the tokens of two tokenizers over a corpus, and compute the document frequency of each linked token pair.

A text is split into groups at the byte offsets where both an A token and a B token end. Each A token in a group is
linked to each of its B tokens. Many groups have one token on each side, with identical bytes. Their A id determines
their B id (`TokenizerPair.identity`), so each block of texts counts them in a dense vector indexed by A id. Only the
links of the remaining (irregular) groups are shuffled as pairs, once per block that contains them.

Texts are encoded once. The blocks are materialized, and later joined with the counts of their own irregular pairs.
"""

from dataclasses import dataclass, fields
from functools import cache, cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    places,
    run_starts,
    sum_runs,
)
from tillbook.llm.corpus import with_document_key, staged
from tillbook.llm.packed import count_packed_records, assign_block_ids, pack, unpack
from tillbook.llm.subwords import EncodedTexts, TokenizerFiles, TokenizerPair
from tillbook.llm.tasks import BATCH_BYTES, Columns, map_cogroups, map_texts

BLOCK_BYTES = BATCH_BYTES // 2

_TEXT_FIELDS = [field.name for field in fields(EncodedTexts)]
_BLOCK_SCHEMA = (
    f"doc_ids array<long>, {', '.join(f'{name} binary' for name in _TEXT_FIELDS)}, "
    "identical array<int>, irregular array<struct<a_id: int, b_id: int, documents: int>>"
)
_DOCUMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
# Delimiters in the `groups` string: between ids on one side, between the two sides, and between groups.
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class Alignment:
    """The alignment between two tokenizations of a corpus.

    A text has no tokens if it is null or empty, or if either tokenizer does not reproduce it byte for byte.
    Duplicate rows count as separate documents, and null ids are preserved.

    Attributes:
        blocks: The encoded texts.
        pairs: Each linked (`a_id`, `b_id`) pair, with its document frequency (`documents`) and an `identical` flag.
    """

    files: Broadcast
    blocks: DataFrame
    pairs: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, files: TokenizerFiles, block_bytes: int = BLOCK_BYTES
    ) -> Self:
        """Align a corpus. `block_bytes` limits the text per block to bound task memory, without affecting results."""
        spark = docs.sparkSession
        texts = with_document_key(docs).select("doc_id", "text")
        broadcast_files = spark.sparkContext.broadcast(files)
        blocks = assign_block_ids(
            map_texts(
                texts,
                partial(_encode_block, broadcast_files),
                _BLOCK_SCHEMA,
                block_bytes,
            ),
            "tokens",
        )

        doc_count = F.sum("documents").alias("documents")
        identity = TokenizerPair.of(files).identity.astype(np.int32)
        id_mapping = spark.createDataFrame(
            pa.table(
                {"a_id": np.arange(len(identity), dtype=np.int32), "b_id": identity}
            )
        )
        block_counts = blocks.select(
            F.posexplode("identical").alias("a_id", "documents")
        ).filter("documents > 0")
        identical = (
            block_counts.groupBy("a_id")
            .agg(doc_count)
            .join(F.broadcast(id_mapping), "a_id")
        )
        irregular = (
            blocks.select(F.inline("irregular")).groupBy("a_id", "b_id").agg(doc_count)
        )
        pairs = irregular.unionByName(
            identical.withColumn("identical", F.lit(True)), allowMissingColumns=True
        )
        return cls(
            broadcast_files,
            blocks,
            staged(pairs.fillna({"identical": False}), "token-pairs"),
        )

    def best_partners(self) -> DataFrame:
        """Return a translation table of each observed A id's top `pairs` by document frequency, including ties."""
        rank = F.rank().over(Window.partitionBy("a_id").orderBy(F.desc("documents")))
        return self.pairs.withColumn("rank", rank).filter("rank = 1").drop("rank")

    def documents(self) -> DataFrame:
        """Return each row's `doc_id`, alignment and link statistics. Rows without tokens get zeros and no groups.

        Output columns:
            n_a, n_b, n_groups, n_links: The number of A tokens, B tokens, groups and links.
            n_best: The number of links whose pair is in `best_partners`.
            count_sum: The sum of the pair document frequencies over all links.
            groups: The token ids in order, formatted as `a1,a2|b1;a3|b2,b3`.
        """
        identical_count = F.max(
            F.when(F.col("identical"), F.col("documents")).otherwise(0)
        )
        by_a_id = (
            self.pairs.groupBy("a_id")
            .agg(identical_count, F.max("documents"))
            .toArrow()
        )
        count_vectors = np.zeros(
            (2, len(TokenizerPair.of(self.files.value).identity)), np.int64
        )
        count_vectors[:, by_a_id[0].to_numpy()] = (
            by_a_id[1].to_numpy(),
            by_a_id[2].to_numpy(),
        )

        block_pairs = self.blocks.select("block", F.inline("irregular")).drop(
            "documents"
        )
        pair_counts = block_pairs.join(
            self.pairs.drop("identical").hint("shuffle_hash"), ["a_id", "b_id"]
        )
        # Alias the key, or Spark would resolve it to the same column on both sides of the cogroup.
        texts = self.blocks.select(
            F.col("block").alias("block"), "doc_ids", *_TEXT_FIELDS
        )
        return map_cogroups(
            texts,
            pair_counts,
            ["block"],
            partial(_describe, self.files, *count_vectors),
            _DOCUMENT_SCHEMA,
        )


@dataclass(frozen=True)
class _Links:
    """The token links of a block's distinct words. `per_word` holds the number of links in each word.

    A link's code is its A id if its tokens are identical. Higher codes index the irregular pairs, `a_ids` and
    `b_ids`, in ascending order. Duplicate links within a group are stored once, with their count in `weights`.
    """

    per_word: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray


class _Groups:
    """Groups of a block's distinct words, with tokens per group (`a_sizes`, `b_sizes`) and group counts `per_word`."""

    def __init__(self, texts: EncodedTexts, tokenizers: TokenizerPair) -> None:
        self._texts, self._tokenizers = texts, tokenizers
        a_ends = np.cumsum(
            count_packed_records(tokenizers.a_bytes, np.uint8)[texts.a_ids]
        )
        b_ends = np.cumsum(
            count_packed_records(tokenizers.b_bytes, np.uint8)[texts.b_ids]
        )
        boundary_counts = np.zeros(texts.word_bytes.sum() + 1, np.uint8)
        boundary_counts[a_ends] = 1
        boundary_counts[b_ends] += 1
        self._a_lasts, self._b_lasts = (
            np.flatnonzero(boundary_counts[ends] == 2) for ends in (a_ends, b_ends)
        )
        self.a_sizes, self.b_sizes = (
            np.diff(last_indices, prepend=-1)
            for last_indices in (self._a_lasts, self._b_lasts)
        )
        self.per_word = np.diff(
            np.searchsorted(
                a_ends[self._a_lasts],
                lengths_to_offsets(texts.word_bytes),
                side="right",
            )
        )

    @cached_property
    def links(self) -> _Links:
        texts = self._texts
        identity = self._tokenizers.identity
        b_vocab_size = len(self._tokenizers.b_bytes)
        a_last_ids = texts.a_ids[self._a_lasts]
        b_last_ids = texts.b_ids[self._b_lasts]
        is_irregular = (
            (self.a_sizes > 1)
            | (self.b_sizes > 1)
            | (identity[a_last_ids] != b_last_ids)
        )
        a_ids, b_ids, weights, sizes = self._pairs_of(is_irregular)
        # Identical tokens can also be linked within a larger group, and must not count their document twice.
        is_different = identity[a_ids] != b_ids
        pairs, pair_indices = np.unique(
            a_ids[is_different] * b_vocab_size + b_ids[is_different],
            return_inverse=True,
        )
        a_ids[is_different] = len(identity) + pair_indices

        links_per_group = np.ones(len(is_irregular), np.int64)
        links_per_group[is_irregular] = sizes
        all_codes = np.repeat(a_last_ids.astype(np.int64), links_per_group)
        all_weights = np.ones(links_per_group.sum(), np.int64)
        irregular_mask = np.repeat(is_irregular, links_per_group)
        all_codes[irregular_mask], all_weights[irregular_mask] = a_ids, weights
        return _Links(
            sum_runs(links_per_group, self.per_word),
            all_codes,
            all_weights,
            *np.divmod(pairs, b_vocab_size),
        )

    def notation(self) -> pa.Array:
        """Format each word's groups as a string with a trailing separator."""
        texts = self._texts
        sizes = np.column_stack([self.a_sizes, self.b_sizes]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        lookup_indices = np.empty(len(is_b), np.int64)
        lookup_indices[~is_b], lookup_indices[is_b] = texts.a_ids, texts.b_ids
        lookup_indices *= len(_SEPARATORS)
        last_indices = np.cumsum(sizes) - 1
        lookup_indices[last_indices] += 1 + is_b[last_indices]
        id_strings = _build_id_strings(
            max(len(self._tokenizers.a_bytes), len(self._tokenizers.b_bytes))
        ).take(lookup_indices)
        return pc.binary_join(
            to_list_array(
                id_strings, sum_runs(self.a_sizes + self.b_sizes, self.per_word)
            ),
            "",
        )

    def _pairs_of(
        self, group_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the A ids, B ids and counts of each selected group's distinct pairs, and its number of such pairs.

        Deduplicating ids first keeps the cross product small for long runs of one character with no shared boundary.
        """

        def count_ids_per_group(
            ids: np.ndarray, sizes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            packed_keys = (
                lengths_to_run_ids(sizes[group_mask]) << 32
                | ids[np.repeat(group_mask, sizes)]
            )
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            return packed_keys & (2**32 - 1), counts, np.bincount(packed_keys >> 32)

        a_ids, a_counts, a_sizes = count_ids_per_group(self._texts.a_ids, self.a_sizes)
        b_ids, b_counts, b_sizes = count_ids_per_group(self._texts.b_ids, self.b_sizes)
        fanout = np.repeat(b_sizes, a_sizes)
        a_indices = lengths_to_run_ids(fanout)
        b_indices = places(fanout, np.repeat(lengths_to_offsets(b_sizes)[:-1], a_sizes))
        return (
            a_ids[a_indices],
            b_ids[b_indices],
            a_counts[a_indices] * b_counts[b_indices],
            a_sizes * b_sizes,
        )


@cache
def _build_id_strings(size: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(size)
            for separator in _SEPARATORS
        ]
    )


def _get_field_dtypes(tokenizers: TokenizerPair) -> dict[str, np.dtype]:
    return {
        name: tokenizers.dtype if name.endswith("_ids") else np.dtype(np.int32)
        for name in _TEXT_FIELDS
    }


def _unique_pairs(
    doc_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(doc_indices << 32 | values)
    packed_keys = packed_keys[run_starts(packed_keys)]
    return packed_keys >> 32, packed_keys & (2**32 - 1)


def _encode_block(files: Broadcast, batch: pa.RecordBatch) -> Columns:
    tokenizers = TokenizerPair.of(files.value)
    texts = tokenizers.encode(batch["text"])
    a_vocab_size = len(tokenizers.identity)
    links = _Groups(texts, tokenizers).links
    doc_indices, words = _unique_pairs(lengths_to_run_ids(texts.lengths), texts.words)
    sizes = links.per_word[words]
    _, codes = _unique_pairs(
        np.repeat(doc_indices, sizes),
        links.codes[places(sizes, lengths_to_offsets(links.per_word)[words])],
    )
    identical, irregular = np.split(
        np.bincount(codes, minlength=a_vocab_size + len(links.a_ids)).astype(np.int32),
        [a_vocab_size],
    )
    pairs = [links.a_ids.astype(np.int32), links.b_ids.astype(np.int32), irregular]
    pairs = pa.StructArray.from_arrays(pairs, ["a_id", "b_id", "documents"]).filter(
        irregular > 0
    )
    return {
        name: pack(getattr(texts, name).astype(dtype))
        for name, dtype in _get_field_dtypes(tokenizers).items()
    } | {
        "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
        "identical": [identical],
        "irregular": to_list_array(pairs, [len(pairs)]),
    }


def _describe(
    files: Broadcast,
    identical: np.ndarray,
    best: np.ndarray,
    block: pa.Table,
    answers: pa.Table,
) -> Columns:
    """Compute alignment statistics for the block's distinct words, then sum them per document."""
    tokenizers = TokenizerPair.of(files.value)
    texts = EncodedTexts(
        *(
            unpack(block[name], dtype)
            for name, dtype in _get_field_dtypes(tokenizers).items()
        )
    )
    groups = _Groups(texts, tokenizers)
    links = groups.links
    irregular = np.zeros(len(links.a_ids), np.int64)
    pair_keys = (
        answers["a_id"].to_numpy().astype(np.int64) << 32 | answers["b_id"].to_numpy()
    )
    irregular[np.searchsorted(links.a_ids << 32 | links.b_ids, pair_keys)] = answers[
        "documents"
    ].to_numpy()
    counts = np.concatenate([identical, irregular])
    is_best = counts == np.concatenate([best, best[links.a_ids]])
    word_stats = {
        "n_a": sum_runs(groups.a_sizes, groups.per_word),
        "n_b": sum_runs(groups.b_sizes, groups.per_word),
        "n_groups": groups.per_word,
        "n_links": sum_runs(links.weights, links.per_word),
        "n_best": sum_runs(links.weights * is_best[links.codes], links.per_word),
        "count_sum": sum_runs(links.weights * counts[links.codes], links.per_word),
    }
    group_strings = pc.binary_join(
        to_list_array(groups.notation().take(texts.words), texts.lengths), ""
    )
    return {
        name: sum_runs(values[texts.words], texts.lengths)
        for name, values in word_stats.items()
    } | {
        "doc_id": pc.list_flatten(block["doc_ids"]),
        "groups": pc.ascii_rtrim(group_strings, _SEPARATORS),
    }
