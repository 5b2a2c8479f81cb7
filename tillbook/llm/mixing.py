"""Mix corpus sources according to target weights, using blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Each output shard samples the number of blocks it
takes from each source. A pseudorandom permutation, reseeded for every epoch, maps a source's n-th draw to a block,
so blocks are sampled without replacement within an epoch. Shards compute their assignments independently, and the
blocks are then joined to their slots by index.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    random_constants,
    hash_columns,
    mix64,
    lengths_to_run_ids,
    places,
)
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    WHITE_SPACE,
    with_document_key,
    let,
    staged,
    row_struct,
)
from tillbook.llm.tasks import Columns, batch_to_columns, map_batches, map_texts
from tillbook.llm.tokens import split_words
from tillbook.operators.ordered import with_running_aggregate
from tillbook.operators.relational import join_nulls_equal

# Per-source statistics are collected to the driver and sent to every task.
MAX_SOURCES = 500_000

# A mapping of source to weight, or a function from all sources (sorted by code point, nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

_FEISTEL_ROUNDS = 6
# A source's offsets are computed in 2**_STRETCH_BITS hash ranges, each handled by a single task.
_STRETCH_BITS = 10
# The key of a layout row, and the columns used to join it back to the corpus.
_POSITION_COLUMNS = ["source_number", "offset", "size"]
_DOC_SOURCE_COLUMNS = [*KEY, "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Size, sharding and sampling settings for a mixture.

    Attributes:
        volume: Word count of the mixture, as a multiple of the corpus word count.
        max_epochs: Maximum amount sampled from a source, as a multiple of its size.
        block_words: Words per block. Only a source's last block and its last draw can be shorter.
        shard_blocks: Blocks per output shard; the last shard may have fewer.
        seed: Random seed. The same seed and corpus produce the same mixture, regardless of partitioning.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of `docs`, which must also have a `source` column.

    Null is treated as its own source. Sources without a weight are excluded, and texts without words are never
    sampled. Duplicate rows count as separate documents.

    Attributes:
        layout: Each document with its `size` and the `offset` of its first word within its source.
        pieces: Each document segment in a sampled block, with its output position, `first_word` and `n_words`.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, weights: Weights, config: MixtureConfig = MixtureConfig()
    ) -> Self:
        spark = docs.sparkSession
        schema = f"{KEY_SCHEMA}, doc_id long, source string, size long"
        doc_sizes = staged(map_texts(_with_source(docs), _count_words, schema), "sizes")
        source_sizes = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("size"))
            .limit(MAX_SOURCES + 1)
            .toArrow()
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        source_sizes = source_sizes.sort_by("source")
        names = source_sizes["source"].to_pylist()
        sizes = source_sizes["size"].to_pylist()
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = compute_capped_targets(sizes, source_weights, config)
        sources = pa.table(
            {
                "source": source_sizes["source"],
                "source_number": np.arange(len(names)),
                "source_size": source_sizes["size"],
                "target": np.array(targets, np.float64),
            }
        )
        layout = _assign_offsets(
            join_nulls_equal(
                doc_sizes, F.broadcast(spark.createDataFrame(sources)), ["source"]
            ),
            config,
        )

        schedule = Schedule(
            np.array(sizes, np.int64),
            np.array(list(map(math.floor, targets)), np.int64),
            config,
        )
        schema = "shard long, slot long, source_number long, epoch long, block long, block_length long"
        slots = map_batches(
            spark.range(schedule.shards),
            lambda ids: map(schedule.slots, ids[0].to_pylist()),
            schema,
        )
        return cls(docs, layout, _pieces(layout, slots, config.block_words))

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, source `target` and number of words `taken`."""
        sampled_counts = self.pieces.groupBy(*_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(sampled_counts, _POSITION_COLUMNS, "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return one row per training block with its `shard`, `slot`, `source`, `doc_ids`, `n_words` and `text`."""
        piece_struct = F.struct("shard", "slot", "offset", "first_word", "n_words")
        doc_pieces = self._with_rows(
            self.pieces.groupBy(*_DOC_SOURCE_COLUMNS, "offset").agg(
                F.collect_list(piece_struct).alias("pieces")
            )
        )

        def add_piece_text(words: Column) -> Column:
            return F.transform(
                "pieces",
                lambda piece: piece.withField(
                    "text", F.array_join(_slice_words(piece, words), " ")
                ),
            )

        piece_texts = doc_pieces.select(
            "source",
            "row.doc_id",
            F.inline(let(_split(f"[^{WHITE_SPACE}]+"), add_piece_text)),
        )
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return piece_texts.groupBy("shard", "slot", "source").agg(
            sorted_pieces["doc_id"].alias("doc_ids"),
            F.sum("n_words").alias("n_words"),
            F.array_join(sorted_pieces["text"], " ").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture as corpus rows, one per document for each epoch in which it is sampled.

        If an epoch samples only some of a document's blocks, `text` contains only the words in those blocks.
        """
        doc_epochs = self.pieces.groupBy(
            *_DOC_SOURCE_COLUMNS, "offset", "size", "epoch"
        ).agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "pieces"
            ),
            (F.sum("n_words") == F.col("size")).alias("is_whole"),
        )

        def build_sampled_text(words: Column) -> Column:
            return F.array_join(
                F.flatten(
                    F.transform("pieces", lambda piece: _slice_words(piece, words))
                ),
                "",
            )

        text = let(_split(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), build_sampled_text)
        row = F.col("row").withField(
            "text", F.when(F.col("is_whole"), F.col("row.text")).otherwise(text)
        )
        return self._with_rows(doc_epochs).select(row.alias("row")).select("row.*")

    def _with_rows(self, doc_pieces: DataFrame) -> DataFrame:
        rows = _with_source(self.docs, row_struct()).select(*KEY, _source_hash(), "row")
        join_keys = [*KEY, "source_hash"]
        return staged(doc_pieces.select("*", _source_hash()), "parts").join(
            rows.dropDuplicates(join_keys), join_keys
        )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixtureConfig
) -> list[Fraction]:
    """Allocate the word budget by weight, capping each source at `max_epochs` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(config.volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(exact_weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / exact_weights[source]
    ):
        cap = Fraction(config.max_epochs) * sizes[source]
        targets[source] = min(
            cap, remaining_words * exact_weights[source] / remaining_weight
        )
        remaining_words -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


@dataclass(frozen=True)
class Schedule:
    """Assignment of blocks to shard slots, given each source's size and quota in words."""

    sizes: np.ndarray
    quotas: np.ndarray
    recipe: MixtureConfig

    @property
    def draws(self) -> np.ndarray:
        """The number of blocks drawn from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.recipe.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards and for this shard.

        The shard range is repeatedly bisected, with a multinomial draw allocating blocks to the left half. All
        shards in a range make the same draw, so their counts sum to exactly each source's required total.
        """
        preceding_counts = np.zeros_like(self.sizes)
        counts = self.draws
        start, end = 0, self.shards
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.recipe.seed, start, end])
            left_counts = np.zeros_like(counts)
            while (
                unfilled_slots := (middle - start) * self.recipe.shard_blocks
                - left_counts.sum()
            ):
                available = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(unfilled_slots, available / available.sum()),
                    available,
                )
            if shard < middle:
                counts, end = left_counts, middle
            else:
                preceding_counts = preceding_counts + left_counts
                counts = counts - left_counts
                start = middle
        return preceding_counts, counts

    def slots(self, shard: int) -> Columns:
        preceding_counts, counts = self.source_counts(shard)
        sources = lengths_to_run_ids(counts)
        block_words = self.recipe.block_words
        sizes = self.sizes[sources]
        epochs, draw_indices = np.divmod(
            places(counts, preceding_counts), self._blocks_for(sizes)
        )
        # A partial block always comes last in its epoch, so the word count before any draw is known.
        blocks = draw_indices.copy()
        is_full = draw_indices < sizes // block_words
        keys = hash_columns(
            [
                random_constants(1, self.recipe.seed),
                sources.view(np.uint64),
                epochs.view(np.uint64),
            ]
        )
        blocks[is_full] = permute(
            draw_indices[is_full], sizes[is_full] // block_words, keys[is_full]
        )
        remaining_quota = (
            self.quotas[sources] - epochs * sizes - draw_indices * block_words
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng(
                [self.recipe.seed, shard, shard + 1]
            ).permutation(len(sources)),
            "source_number": sources,
            "epoch": epochs,
            "block": blocks,
            "block_length": np.minimum(remaining_quota, block_words),
        }

    def _blocks_for(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.recipe.block_words)


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(count)` without materializing the permutation.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_key in random_constants(_FEISTEL_ROUNDS, seed=4):
            left, right = right, left ^ (
                mix64(right + keys[pending] + round_key) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending].view(np.int64) >= counts[pending]]
    return values.view(np.int64)


def _with_source(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return with_document_key(
        docs, F.col("source").cast("string").alias("source"), *extra_columns
    )


def _source_hash() -> Column:
    """Return a non-null join key for the source."""
    return F.xxhash64("source").alias("source_hash")


def _count_words(batch: pa.RecordBatch) -> Columns:
    return batch_to_columns(batch) | {"size": split_words(batch["text"]).counts}


def _assign_offsets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(config.seed), *KEY))
    running_totals = with_running_aggregate(
        with_sort_key,
        ["source_number"],
        order=["draw", *KEY],
        block=F.shiftright("draw", 64 - _STRETCH_BITS),
        value=F.col("size"),
        aggregate=F.sum,
    )
    return staged(
        running_totals.select(
            *doc_sizes.columns, F.coalesce("preceding", F.lit(0)).alias("offset")
        ),
        "layout",
    )


def _pieces(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    overlapping_blocks = F.expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    sampled = (
        layout.filter("size > 0")
        .withColumn("block", F.explode(overlapping_blocks))
        .join(slots, ["source_number", "block"])
    )
    block_start = F.col("block") * block_words - F.col("offset")
    start = F.greatest(block_start, F.lit(0))
    end = F.least(block_start + F.col("block_length"), "size")
    return sampled.withColumns({"first_word": start, "n_words": end - start}).filter(
        "n_words > 0"
    )


def _split(pattern: str) -> Column:
    return F.regexp_extract_all("row.text", F.lit(pattern), 0)


def _slice_words(piece: Column, words: Column) -> Column:
    return F.slice(
        words, piece["first_word"].cast("int") + 1, piece["n_words"].cast("int")
    )
