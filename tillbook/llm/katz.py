"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987), trained on a full corpus.

A text is tokenized into words plus an end-of-text token, which also serves as the context of the first word. The
probability of a seen n-gram is its discounted count divided by its context's denominator. The probability of an
unseen one is its context's backoff weight times its lower-order probability, with each weight chosen so that the
context's probabilities sum to exactly 1. Two rules prevent zero probabilities:

- If discounting frees no probability mass, the denominator is the context's count plus one.
- The leftover unigram mass is shared among V + 1 out-of-vocabulary words, where V is the vocabulary size.

Each n-gram length has one table, partitioned by context (`ngram_shards`) and written once. Scoring routes each token
to the shard of its longest n-gram and backs off to the next table only on a miss. Contexts ending in different tokens
are independent, so the work runs in a few passes (waves), each of which releases its shuffle data.

    <folder>/vocabulary/                   each token's count and ID
    <folder>/ngrams-<length>/wave=<n>/     one row per shard
    <folder>/summary.json                  the discounts and the partitioning, written last
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    mix64,
    fast_mod,
    run_starts,
    sum_runs,
)
from tillbook.llm.corpus import staged
from tillbook.llm.ngram_shards import (
    FREQUENT_SUMS,
    SHARD_SCHEMA,
    FrequentNgrams,
    ModelSummary,
    build_shard,
    compute_backoff_parameters,
    look_up_ngrams,
    sum_counts_by_run,
    ngrams_ending_at,
    group_equal_codes,
)
from tillbook.llm.packed import (
    SHARDED_RECORDS_SCHEMA,
    RECORDS_PER_SHARD,
    partition_by_hash,
    partition_sorted_hashes,
    count_packed_records,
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
    map_groups,
)
from tillbook.llm.vocabulary import UNKNOWN, FrequencySpectrum, Vocabulary
from tillbook.operators.relational import disable_broadcast, union_all
from tillbook.sources import files
from tillbook.sources.scratch import scratch_scope

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Maximum number of frequent n-grams per length, all of which are sent to every task.
MAX_FREQUENT = 2**22

# For discount estimation, counts are capped at this value and packed into the low bits of the n-gram's hash.
_COUNT_MASK = np.uint64(2 ** (MAX_DISCOUNTED_COUNT + 2).bit_length() - 1)
_STORED_FIELDS = ("waves", "shards", "frequent_count", "freed")

# One term of a row's score. `place` is the token's position, or 0 if only the total is needed.
_SCORE_TERM_DTYPE = np.dtype(
    [("row", np.int64), ("place", np.int32), ("score", np.float64)]
)
_SCORE_TERM_SCHEMA = "row long, place int, score double"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning settings for training and scoring. Neither setting affects the scores.

    Attributes:
        ngrams_per_shard: Bounds task memory.
        waves: The number of passes. More waves mean less shuffle data at a time but more scans of the tokens.
    """

    ngrams_per_shard: int = RECORDS_PER_SHARD
    waves: int = 5


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in `folder`."""

    vocabulary: Vocabulary
    summary: ModelSummary
    folder: str

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        partitioning: Partitioning = Partitioning(),
    ) -> Self:
        """Count all n-grams of up to `order` tokens, without pruning, and write the model to a new folder.

        Duplicate rows are counted separately. A model trained on an empty corpus gives every token probability 1.
        """
        vocabulary = cls.count_words(docs, folder)
        with scratch_scope():
            return cls.fit(
                vocabulary, vocabulary.encode(docs), folder, order, partitioning
            )

    @staticmethod
    def count_words(docs: DataFrame, folder: str) -> Vocabulary:
        """Build the vocabulary (step one of `train`), so callers can encode texts once for training and scoring."""
        return Vocabulary.count(docs, f"{folder}/vocabulary")

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        encoded: DataFrame,
        folder: str,
        order: int = 3,
        partitioning: Partitioning = Partitioning(),
    ) -> Self:
        """Fit the model (step two of `train`). `encoded` must hold exactly the texts used to build `vocabulary`."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        frequencies = vocabulary.frequencies
        shard_size = partitioning.ngrams_per_shard
        frequent_threshold = max(shard_size // 8, frequencies.tokens // MAX_FREQUENT)
        num_shards = compute_shard_count(
            frequencies.tokens // partitioning.waves, shard_size
        )
        discounts = _discounts_from_histogram(frequencies.counts, frequencies.kinds)
        frequent = _collect_frequent_ngrams(vocabulary, frequent_threshold, [])
        summary = ModelSummary(
            frequencies,
            frequent,
            partitioning.waves,
            num_shards,
            frequent_threshold,
            [discounts],
        )
        model = cls(vocabulary, summary, folder)
        while model.summary.order < order:
            model = model._with_longer_ngrams(encoded.select("tokens"))
        metadata = {name: getattr(model.summary, name) for name in _STORED_FIELDS}
        files.write_text(
            encoded.sparkSession, f"{folder}/summary.json", json.dumps(metadata)
        )
        return model

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        metadata = json.loads(files.read_text(spark, f"{folder}/summary.json"))
        vocabulary = Vocabulary.read(spark, f"{folder}/vocabulary")
        tables = [
            _read_ngram_table(spark, folder, length)
            for length in range(2, len(metadata["freed"]) + 1)
        ]
        frequent = _collect_frequent_ngrams(
            vocabulary, metadata["frequent_count"], tables
        )
        return cls(
            vocabulary,
            ModelSummary(vocabulary.frequencies, frequent, **metadata),
            folder,
        )

    def score(self, docs: DataFrame, per_token: bool = False) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and `score` (log10 probability).

        `base_score` is a baseline from a Laplace-smoothed unigram model. A null or empty text contains only the
        end-of-text token. If `per_token` is set, `token_scores` lists each token's contribution to `score`.
        """
        return self.score_encoded(self.vocabulary.encode(docs), per_token)

    def score_encoded(self, encoded: DataFrame, per_token: bool = False) -> DataFrame:
        """Like `score`, but for texts already encoded with the model's vocabulary."""
        total_score = F.sum("score").alias("score")
        terms = union_all(
            staged(
                self._terms(encoded, wave, per_token)
                .groupBy("row", "place")
                .agg(total_score),
                "terms",
            )
            for wave in range(self.summary.waves)
        )
        token_scores = F.sort_array(F.collect_list(F.struct("place", "score")))[
            "score"
        ].alias("token_scores")
        scores = terms.groupBy("row").agg(
            total_score, *([token_scores] if per_token else [])
        )
        schema = "row long, doc_id long, n_tokens long, n_known long, base_score double"
        baseline_scores = map_batches(
            encoded, partial(_score_laplace_unigrams, self.summary.frequencies), schema
        )
        return baseline_scores.join(disable_broadcast(scores), "row").drop("row")

    def _with_longer_ngrams(self, texts: DataFrame) -> Self:
        spark = texts.sparkSession
        length = self.summary.order + 1
        summary = replace(
            self.summary,
            freed=[
                *self.summary.freed,
                _estimate_discounts(texts, self.summary, length),
            ],
        )
        for wave in range(summary.waves):
            counts = map_batches(
                texts, partial(_count_ngrams, summary, wave), SHARDED_RECORDS_SCHEMA
            )
            if length > 2:
                lower_order = _read_ngram_table(
                    spark, self.folder, length - 1, wave
                ).drop("frequent")
                counts = map_cogroups(
                    counts,
                    lower_order,
                    ["shard"],
                    partial(_add_lower_order_probabilities, summary),
                    SHARDED_RECORDS_SCHEMA,
                )
            shards = map_groups(
                counts, ["shard"], partial(_build_shard_row, summary), SHARD_SCHEMA
            )
            store_blocks(shards, _table_path(self.folder, length, wave))
        tables = [
            _read_ngram_table(spark, self.folder, n) for n in range(2, length + 1)
        ]
        frequent = _collect_frequent_ngrams(
            self.vocabulary, summary.frequent_count, tables
        )
        return replace(self, summary=replace(summary, frequent=frequent))

    def _terms(self, encoded: DataFrame, wave: int, per_token: bool) -> DataFrame:
        summary = self.summary
        texts = encoded.select("row", "tokens")

        def emit_lookups(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield _route_lookups(
                summary,
                _build_lookups(summary, wave, per_token, batch),
                np.zeros(0, _SCORE_TERM_DTYPE),
            )

        def get_schema(length: int) -> str:
            return (
                f"{SHARDED_RECORDS_SCHEMA}, terms binary"
                if length > 1
                else _SCORE_TERM_SCHEMA
            )

        df = map_batches(texts, emit_lookups, get_schema(summary.order))
        for length in range(summary.order, 1, -1):
            table = _read_ngram_table(
                encoded.sparkSession, self.folder, length, wave
            ).drop("frequent")
            score_shard = partial(_score_or_back_off, summary, length, per_token)
            df = map_cogroups(df, table, ["shard"], score_shard, get_schema(length - 1))
        return df


def good_turing_discounts(kinds: list[int]) -> list[float]:
    """Return the amount to subtract from each count, where `kinds[r]` distinct n-grams occur exactly r times.

    The last entry represents all reliable counts, which are not discounted. A count is also left undiscounted if
    its estimate is not between 0 and the count itself, which can happen in a very small corpus.
    """
    cutoff = len(kinds) - 1
    discounts = [0.0] * len(kinds)
    if kinds[1] > cutoff * kinds[cutoff]:
        cutoff_ratio = cutoff * kinds[cutoff] / kinds[1]
        for count in filter(kinds.__getitem__, range(1, cutoff)):
            adjusted_count = (count + 1) * kinds[count + 1] / kinds[count]
            discount = (count - adjusted_count) / (1 - cutoff_ratio)
            discounts[count] = discount if 0 < discount < count else 0.0
    return discounts


def _discounts_from_histogram(counts: np.ndarray, kinds: np.ndarray) -> list[float]:
    return good_turing_discounts(
        [int(kinds[counts == count].sum()) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    )


def _table_path(folder: str, length: int, wave: int | None = None) -> str:
    return f"{folder}/ngrams-{length}" + ("" if wave is None else f"/wave={wave}")


def _read_ngram_table(
    spark: SparkSession, folder: str, length: int, wave: int | None = None
) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(_table_path(folder, length, wave))


def _collect_frequent_ngrams(
    vocabulary: Vocabulary, threshold: int, tables: list[DataFrame]
) -> FrequentNgrams:
    """Aggregate the per-shard partial sums for frequent n-grams and collect them to the driver."""
    zero_cols = (F.lit(0.0).alias(name) for name in FREQUENT_SUMS[1:])
    unigrams = vocabulary.words.filter(F.col("count") > threshold)
    unigrams = unigrams.select((F.col("number") + 1).alias("code"), "count", *zero_cols)
    partial_sums = union_all(
        [unigrams, *(table.select(F.inline("frequent")) for table in tables)]
    )
    codes, counts, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("code").sum(*FREQUENT_SUMS).toArrow()
    )
    return FrequentNgrams(
        codes.view(np.uint64),
        counts.astype(np.int64),
        *compute_backoff_parameters(*sums),
    )


def _find_wave_positions(
    summary: ModelSummary, wave: int, tokens: np.ndarray
) -> np.ndarray:
    """Return the positions of the tokens whose context is assigned to `wave`."""
    return np.flatnonzero(np.roll(fast_mod(tokens, summary.waves) == wave, 1))


def _filter_complete_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop n-grams that extend past the start of their text."""
    return ngrams.compress(ngrams[:, -1] != UNKNOWN, axis=0)


def _estimate_discounts(
    texts: DataFrame, summary: ModelSummary, length: int
) -> list[float]:
    """Estimate the discounts for one n-gram length from hash counts, up front so the table is written only once."""

    def emit_partial_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = unpack(batch["tokens"], summary.frequencies.dtype)
        ngrams = ngrams_ending_at(tokens, None, length)
        hashes = mix64(summary.codes(ngrams)[ngrams[:, -1] != UNKNOWN])
        hashes &= ~_COUNT_MASK
        hashes.sort()
        starts = run_starts(hashes)
        packed_counts = hashes.take(starts)
        packed_counts |= np.minimum(
            np.diff(starts, append=len(hashes)).view(np.uint64), _COUNT_MASK
        )
        yield partition_sorted_hashes(packed_counts, summary.shards * summary.waves)

    def build_histogram(shard: pa.Table) -> Columns:
        packed_counts = np.sort(unpack(shard["records"], np.uint64))
        prefix_sums = lengths_to_offsets((packed_counts & _COUNT_MASK).view(np.int64))
        counts = np.diff(
            prefix_sums[run_starts(packed_counts & ~_COUNT_MASK)],
            append=prefix_sums[-1],
        )
        counts_of_counts = np.bincount(np.minimum(counts, int(_COUNT_MASK)))
        return {"count": np.arange(len(counts_of_counts)), "kinds": counts_of_counts}

    histogram = map_groups(
        map_batches(texts, emit_partial_counts, SHARDED_RECORDS_SCHEMA),
        ["shard"],
        build_histogram,
        "count long, kinds long",
    )
    histogram = staged(
        histogram.groupBy("count").agg(F.sum("kinds").alias("kinds")), "tallies"
    ).toArrow()
    return _discounts_from_histogram(
        histogram["count"].to_numpy(), histogram["kinds"].to_numpy()
    )


def _ngram_count_dtype(summary: ModelSummary, with_lower_order: bool) -> np.dtype:
    """Return the record dtype for n-gram counts. No count exceeds the top unigram count, which sets the width."""
    dtype = np.uint32 if summary.frequencies.counts.max(initial=0) < 2**32 else np.int64
    return summary.record_type(
        summary.order,
        count=dtype,
        **({"shorter": np.float64} if with_lower_order else {}),
    )


def _count_ngrams(
    summary: ModelSummary, wave: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Count a batch's highest-order n-grams. Route bigrams to their own shard, others to their suffix's shard first."""
    tokens = unpack(batch["tokens"], summary.frequencies.dtype)
    length = summary.order
    ngrams = _filter_complete_ngrams(
        ngrams_ending_at(tokens, _find_wave_positions(summary, wave, tokens), length)
    )
    sort_order, starts = group_equal_codes(summary.codes(ngrams))
    ngrams = ngrams.take(sort_order.take(starts), axis=0)
    records = build_records(
        _ngram_count_dtype(summary, False),
        ngrams,
        np.diff(starts, append=len(sort_order)),
    )
    yield summary.dealt(records, ngrams[:, : max(length - 1, 2)], summary.codes(ngrams))


def _add_lower_order_probabilities(
    summary: ModelSummary, counts: pa.Table, shard: pa.Table
) -> Columns:
    """Add each n-gram's suffix probability and route it to its own shard. A seen n-gram always has a seen suffix."""
    records = unpack(counts["records"], _ngram_count_dtype(summary, False))
    records = sum_counts_by_run(
        records, *group_equal_codes(summary.codes(records["tokens"]))
    )
    ngrams = records["tokens"]
    _, suffix_probs = look_up_ngrams(summary, shard, ngrams[:, :-1])
    return summary.dealt(
        build_records(
            _ngram_count_dtype(summary, True), ngrams, records["count"], suffix_probs
        ),
        ngrams,
    )


def _build_shard_row(summary: ModelSummary, counts: pa.Table) -> Columns:
    records = unpack(counts["records"], _ngram_count_dtype(summary, summary.order > 2))
    return {"shard": counts["shard"][:1], **build_shard(summary, records)}


def _lookup_dtype(summary: ModelSummary, length: int, per_token: bool) -> np.dtype:
    return summary.record_type(
        length, row=np.int64, **({"place": np.int32} if per_token else {})
    )


def _build_lookups(
    summary: ModelSummary, wave: int, per_token: bool, batch: pa.RecordBatch
) -> np.ndarray:
    dtype = summary.frequencies.dtype
    tokens = unpack(batch["tokens"], dtype)
    offsets = lengths_to_offsets(count_packed_records(batch["tokens"], dtype))
    end_positions = _find_wave_positions(summary, wave, tokens)
    lookups_per_text = np.diff(np.searchsorted(end_positions, offsets))
    row_ids = np.repeat(batch["row"].to_numpy(), lookups_per_text)
    token_positions = (
        [end_positions - np.repeat(offsets[:-1], lookups_per_text)] if per_token else []
    )
    ngrams = ngrams_ending_at(tokens, end_positions, summary.order)
    return build_records(
        _lookup_dtype(summary, summary.order, per_token),
        ngrams,
        row_ids,
        *token_positions,
    )


def _score_or_back_off(
    summary: ModelSummary,
    length: int,
    per_token: bool,
    asked: pa.Table,
    shard: pa.Table,
) -> Columns:
    """Run one backoff step: score the seen n-grams and route the unseen ones to the next lower order."""
    lookups = unpack(asked["records"], _lookup_dtype(summary, length, per_token))
    is_seen, factors = look_up_ngrams(summary, shard, lookups["tokens"])
    unseen = lookups.compress(~is_seen)
    ngrams, *id_fields = (unseen[name] for name in unseen.dtype.names)
    backoff_lookups = build_records(
        _lookup_dtype(summary, length - 1, per_token), ngrams[:, :-1], *id_fields
    )
    return _route_lookups(
        summary,
        backoff_lookups,
        _add_log_factors(unpack(asked["terms"], _SCORE_TERM_DTYPE), lookups, factors),
    )


def _route_lookups(
    summary: ModelSummary, lookups: np.ndarray, terms: np.ndarray
) -> Columns:
    """Partition the lookups and the accumulated score terms into shards. Unigrams are scored locally instead."""
    ngrams = lookups["tokens"]
    if ngrams.shape[1] == 1:
        terms = _add_log_factors(
            terms, lookups, summary.token_probabilities(ngrams[:, 0])
        )
        return {name: terms[name].copy() for name in _SCORE_TERM_DTYPE.names}
    sharded_lookups = pa.table(summary.dealt(lookups, ngrams, lookups["row"]))
    sharded_terms = pa.table(
        partition_by_hash(terms, mix64(terms["row"].astype(np.uint64)), summary.shards)
    )
    return batch_to_columns(
        pa.concat_tables(
            [sharded_lookups, sharded_terms.rename_columns(["shard", "terms"])],
            promote_options="default",
        )
    )


def _add_log_factors(
    terms: np.ndarray, lookups: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Append the log10 of `factors` to `terms`, summing adjacent terms with the same row and token position."""
    token_positions = (
        lookups["place"]
        if "place" in lookups.dtype.names
        else np.zeros(len(lookups), np.int32)
    )
    terms = np.concatenate(
        [
            terms,
            _sum_adjacent_scores(lookups["row"], token_positions, np.log10(factors)),
        ]
    )
    terms = terms.take(np.argsort(terms["row"], kind="stable"))
    return _sum_adjacent_scores(*(terms[name] for name in _SCORE_TERM_DTYPE.names))


def _sum_adjacent_scores(
    row_ids: np.ndarray, places: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    starts = run_starts(row_ids, places)
    return build_records(
        _SCORE_TERM_DTYPE,
        row_ids[starts],
        places[starts],
        np.add.reduceat(scores, starts),
    )


def _score_laplace_unigrams(
    frequencies: FrequencySpectrum, batch: pa.RecordBatch
) -> Iterator[Columns]:
    counts = frequencies.of(unpack(batch["tokens"], frequencies.dtype))
    lengths = count_packed_records(batch["tokens"], frequencies.dtype)
    scores = np.log10(
        (counts + 1) / (frequencies.tokens + frequencies.distinct_tokens + 1)
    )
    metrics = {
        "n_tokens": lengths,
        "n_known": sum_runs(counts > 0, lengths),
        "base_score": sum_runs(scores, lengths),
    }
    yield batch_to_columns(batch) | metrics
