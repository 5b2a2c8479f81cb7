"""Sharding scheme for a backoff n-gram model, and the per-shard build and lookup logic.

An n-gram is a row of token IDs in reverse order: the predicted token, followed by its context from right to left.

The partition key is the shortest non-frequent suffix of the context. This colocates all followers of a context, so a
single shard can compute its backoff weight. Only the followers of a frequent context are distributed across shards,
each of which reports partial sums. Statistics for frequent n-grams are broadcast, so any task can serve a lookup for
them. This prevents very common words and phrases in the training data from causing skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    HashIndex,
    sort_with_indices,
    mix64,
    lengths_to_run_ids,
    find_sorted_indices,
    run_starts,
    short_hashes,
    sum_runs,
)
from tillbook.llm.packed import partition_by_hash, pack, unpack
from tillbook.llm.tasks import Columns
from tillbook.llm.vocabulary import UNKNOWN, FrequencySpectrum

# Packed columns of a shard. The first four have one entry per context; the rest have one entry per n-gram.
_PACKED_DTYPES = {
    "contexts": np.uint64,
    "sizes": np.uint32,
    "denominators": np.uint32,
    "backoffs": np.float64,
    "followers": None,
    "counts": np.uint32,
}
# Per-shard statistics for frequent n-grams: either their count or partial sums over their followers.
FREQUENT_SUMS = ["count", "total", "freed", "covered"]
SHARD_SCHEMA = (
    f"shard long, {', '.join(f'{name} binary' for name in _PACKED_DTYPES)}, "
    f"frequent array<struct<code: long, {', '.join(f'{name}: double' for name in FREQUENT_SUMS)}>>"
)

_SPARE_SLOT_BITS = 6
_MAX_SLOT_BITS = 24


@dataclass(frozen=True)
class FrequentNgrams:
    """Lookup table of counts and backoff parameters for frequent n-grams of all lengths, keyed by `codes`."""

    codes: np.ndarray
    counts: np.ndarray
    denominators: np.ndarray
    backoffs: np.ndarray

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Return the index of each code, or -1 if it is not found."""
        indices = self._slots.take(short_hashes(codes, self._slot_bits).view(np.int64))
        candidates = np.flatnonzero(indices >= 0)
        collisions = candidates[
            self.codes.take(indices.take(candidates)) != codes.take(candidates)
        ]
        indices[collisions] = self._index.find(mix64(codes[collisions]))
        return indices

    @property
    def _slot_bits(self) -> int:
        return min(len(self.codes).bit_length() + _SPARE_SLOT_BITS, _MAX_SLOT_BITS)

    @cached_property
    def _slots(self) -> np.ndarray:
        """Map each short hash to the index of one matching code, or -1. This fast path serves nearly all lookups."""
        slots = np.full(2**self._slot_bits, -1, np.int32)
        slots[short_hashes(self.codes, self._slot_bits)] = np.arange(len(self.codes))
        return slots

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(mix64(self.codes))


@dataclass(frozen=True)
class ModelSummary:
    """Model state that is broadcast to every task.

    Attributes:
        waves: Number of independent model partitions, keyed by the last token of the context.
        shards: Number of shards per table in each wave.
        frequent_count: Count threshold above which an n-gram is considered frequent.
        freed: For each n-gram length, the discount subtracted from a count of 0, 1, 2, and so on.
    """

    frequencies: FrequencySpectrum
    frequent: FrequentNgrams
    waves: int
    shards: int
    frequent_count: int
    freed: Sequence[Sequence[float]]

    @property
    def order(self) -> int:
        return len(self.freed)

    @property
    def tokens(self) -> int:
        return self.frequencies.tokens

    @property
    def distinct_tokens(self) -> int:
        return self.frequencies.distinct_tokens

    def freed_from(self, counts: np.ndarray, length: int) -> np.ndarray:
        return np.take(self.freed[length - 1], counts, mode="clip")

    def token_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each token."""
        frequencies = self.frequencies
        counts = self.frequencies.of(token_ids)
        discount = self.freed_from(frequencies.counts, 1) @ frequencies.kinds
        oov_count = (discount or 1) / (self.distinct_tokens + 1)
        return np.where(counts > 0, counts - self.freed_from(counts, 1), oov_count) / (
            self.tokens + (discount == 0)
        )

    def record_type(self, length: int, **fields: type) -> np.dtype:
        """Return a structured dtype with an n-gram's `tokens` and any additional fields."""
        return np.dtype(
            [("tokens", self.frequencies.dtype, (length,)), *fields.items()]
        )

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram as an integer with one digit per token. On 64-bit overflow, the code acts as a hash.

        The first digit is offset by one so that a leading unknown token does not collide with a shorter n-gram.
        """
        codes = ngrams[:, 0] + np.uint64(1)
        for tokens in ngrams.T[1:]:
            codes = self.extended(codes, tokens)
        return codes

    def extended(self, codes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Append one token to each code. The base is odd so that overflow never shifts out earlier digits."""
        extended_codes = codes.view(np.uint64) * np.uint64(
            (self.distinct_tokens + 2) | 1
        )
        extended_codes += tokens
        return extended_codes

    def dealt(
        self, records: np.ndarray, ngrams: np.ndarray, salt: np.ndarray | None = None
    ) -> Columns:
        """Partition records by the shard of their corresponding n-gram.

        If the n-gram is frequent or its key has an unknown token, any shard can serve it, and `salt` selects one.
        """
        keys = self.codes(ngrams[:, 1:2])
        can_salt = ngrams[:, 1] == UNKNOWN
        # Token IDs are assigned in descending order of frequency.
        num_frequent_tokens = int(
            self.frequencies.kinds[self.frequencies.counts > self.frequent_count].sum()
        )
        hot_rows = np.flatnonzero((ngrams[:, 1] <= num_frequent_tokens) & ~can_salt)
        for key_slice in [
            *(slice(1, end) for end in range(3, ngrams.shape[1] + 1)),
            slice(None),
        ]:
            key_tokens = ngrams.take(hot_rows, axis=0)[:, key_slice]
            keys[hot_rows] = codes = self.codes(key_tokens)
            can_salt[hot_rows] = (key_tokens[:, 0] == UNKNOWN) | (
                key_tokens[:, -1] == UNKNOWN
            )
            hot_rows = hot_rows[self.frequent.find(codes) >= 0]
        can_salt[hot_rows] = True
        if salt is not None:
            salted_rows = np.flatnonzero(can_salt)
            keys[salted_rows] = salt[salted_rows]
        return partition_by_hash(records, mix64(keys), self.shards)


def ngrams_ending_at(
    tokens: np.ndarray, ends: np.ndarray | None, length: int
) -> np.ndarray:
    """Extract the n-grams ending at `ends` from concatenated texts, or at every position if `ends` is None.

    The first word of each text is preceded by an end marker. Earlier positions are padded with `UNKNOWN`.
    """
    ngrams = np.empty((len(tokens if ends is None else ends), length), tokens.dtype)
    # The last token is an end marker; reuse it to left-pad the first text.
    padded = np.concatenate([np.repeat(tokens[-1], length), tokens])
    masked_rows = np.zeros(0, np.int64)
    for lag in range(length):
        shifted = padded[length - lag : len(padded) - lag]
        ngrams[:, lag] = lagged_tokens = shifted if ends is None else shifted.take(ends)
        ngrams[masked_rows, lag] = UNKNOWN
        if 0 < lag < length - 1:
            masked_rows = np.append(
                masked_rows, np.flatnonzero(lagged_tokens == tokens[-1])
            )
    return ngrams


def group_equal_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal codes into runs, and the start offset of each run.

    A rare hash collision can split a code across several runs, so use this only for partial aggregation.
    """
    order, _ = sort_with_indices(short_hashes(codes, 64 - len(codes).bit_length()))
    return order, run_starts(codes.take(order))


def sum_counts_by_run(
    records: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return one record per run in the given sort order, with `count` summed over the run."""
    aggregated = records.take(order.take(starts))
    cumulative_counts = np.cumsum(records["count"].take(order), dtype=np.int64)
    aggregated["count"] = np.diff(
        cumulative_counts.take(np.append(starts, len(order))[1:] - 1), prepend=0
    )
    return aggregated


def sum_counts_by_key(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `count` by key. Return one record per key and the distinct keys, in ascending key order."""
    order, keys = sort_with_indices(keys)
    starts = run_starts(keys)
    return sum_counts_by_run(records, order, starts), keys.take(starts)


def compute_backoff_parameters(
    total: np.ndarray, discount: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the denominator and backoff weight for each context.

    The inputs are sums over each context's followers: their counts, discounts and lower-order probabilities.
    """
    pseudocount = discount == 0
    return total + pseudocount, (discount + pseudocount) / (total + pseudocount) / (
        1 - lower_order_mass
    )


def build_shard(summary: ModelSummary, records: np.ndarray) -> Columns:
    """Build the packed row for a shard from all of its n-gram records.

    Each record has a `count` and, for n-grams longer than two tokens, a lower-order probability in `shorter`.
    """
    length = records["tokens"].shape[1]
    order, contexts = sort_with_indices(summary.codes(records["tokens"][:, 1:]))
    records = records.take(order)
    starts = run_starts(contexts)
    contexts = contexts.take(starts)
    context_ids = lengths_to_run_ids(np.diff(starts, append=len(order)))
    records, keys = sum_counts_by_key(
        records, summary.extended(context_ids, records["tokens"][:, 0])
    )
    followers = records["tokens"][:, 0].copy()
    counts = records["count"].astype(np.int64)
    sizes = np.diff(run_starts(keys - followers), append=len(keys))
    lower_probs = (
        records["shorter"] if length > 2 else summary.token_probabilities(followers)
    )
    sums = np.array(
        [
            sum_runs(values, sizes)
            for values in (counts, summary.freed_from(counts, length), lower_probs)
        ]
    )
    denominators, backoffs = compute_backoff_parameters(*sums)

    is_split = summary.frequent.find(contexts) >= 0
    is_frequent = counts > summary.frequent_count
    codes = np.concatenate(
        [summary.codes(records["tokens"][is_frequent]), contexts[is_split]]
    ).view(np.int64)
    stats = np.zeros((len(FREQUENT_SUMS), len(codes)))
    stats[0, : is_frequent.sum()], stats[1:, is_frequent.sum() :] = (
        counts[is_frequent],
        sums[:, is_split],
    )
    frequent = pa.StructArray.from_arrays([codes, *stats], ["code", *FREQUENT_SUMS])
    columns = (
        contexts,
        sizes,
        denominators * ~is_split,
        backoffs * ~is_split,
        followers,
        counts * ~is_frequent,
    )
    row = {
        name: pack(np.asarray(values, dtype))
        for (name, dtype), values in zip(_PACKED_DTYPES.items(), columns)
    }
    return row | {"frequent": pa.ListArray.from_arrays([0, len(frequent)], frequent)}


def look_up_ngrams(
    summary: ModelSummary, shard: pa.Table, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each n-gram was seen, and its probability if so or its context's backoff weight otherwise."""
    stored = {
        name: unpack(shard[name], dtype or ngrams.dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    # Sort the lookups to improve CPU cache locality in both searches and the reads that follow.
    order, contexts = sort_with_indices(summary.codes(ngrams[:, 1:]))
    ngrams = ngrams.take(order, axis=0)
    context_idx = find_sorted_indices(stored["contexts"], contexts)
    keys = summary.extended(lengths_to_run_ids(stored["sizes"]), stored["followers"])
    ngram_idx = find_sorted_indices(keys, summary.extended(context_idx, ngrams[:, 0]))

    counts = np.append(stored["counts"], 0).take(ngram_idx)
    denominators, backoffs = (
        np.append(stored[name], 1.0).take(context_idx)
        for name in ("denominators", "backoffs")
    )
    frequent = summary.frequent
    context_idx = frequent.find(contexts)
    split = np.flatnonzero(context_idx >= 0)
    context_idx, ngram_idx = context_idx.take(split), frequent.find(
        summary.codes(ngrams.take(split, axis=0))
    )
    denominators[split], backoffs[split] = frequent.denominators.take(
        context_idx
    ), frequent.backoffs.take(context_idx)
    counts[split[ngram_idx >= 0]] = frequent.counts[ngram_idx[ngram_idx >= 0]]

    probabilities = (
        counts - summary.freed_from(counts, ngrams.shape[1])
    ) / denominators
    is_seen = np.empty(len(order), bool)
    factors = np.empty(len(order))
    is_seen[order], factors[order] = counts > 0, np.where(
        counts > 0, probabilities, backoffs
    )
    return is_seen, factors
