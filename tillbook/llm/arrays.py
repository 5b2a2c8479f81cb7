"""Hashing and indexing of many short runs at once, for use inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PRESENCE_BITS = 20
# Numpy orders numbers of up to so many bits in linear time.
_RADIX_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def short_hashes(values: np.ndarray, bits: int) -> np.ndarray:
    """A hash of so many bits for each unsigned 64-bit number, for one multiplication."""
    hashes = values * _GOLDEN_GAMMA
    hashes >>= 64 - bits
    return hashes


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """`values % divisor` by way of the quotients, of which numpy works out several at once."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def random_constants(count: int, seed: int) -> np.ndarray:
    """Pseudorandom 64-bit numbers that are the same on every machine and in every release."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA
        + mix64(np.array([seed], np.uint64))
    )


def extend_hash(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element is appended to each."""
    return hashes * _GOLDEN_GAMMA + following


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long columns."""
    hashes, *others = columns
    for column in others:
        hashes = extend_hash(hashes, column)
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` consecutive hashes, in the order of their starts."""
    count = max(len(hashes) - width + 1, 0)
    return hash_columns(hashes[offset : offset + count] for offset in range(width))


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each `hashes[start:end]`, from running sums, so that long and overlapping runs cost no more."""
    inverse = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64))
    rising, falling = (
        np.cumprod(np.full(len(hashes), factor)) for factor in (_GOLDEN_GAMMA, inverse)
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes * rising))
    return mix64((sums[ends] - sums[starts]) * falling[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each `data[start:end]`, read eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eights = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))

    def read(at: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (eights[at] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = read(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owners = np.repeat(long, further)
    skipped = 8 * (places(further) + 1)
    hashes[long] += sum_runs(
        read(starts[owners] + skipped, lengths[owners] - skipped), further
    )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """For each element of consecutive runs, its place in its run, counted from that run's start."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs; 0 for an empty one."""
    filled = lengths > 0
    totals = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    sums = np.zeros(len(lengths), totals.dtype)
    sums[filled] = totals
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and each that differs from the one before it in any column."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `argsort` of unsigned 64-bit keys, and the keys in that order.

    Plain numbers sort several times faster, so each key carries its position in its low bits. The bits for which that
    leaves no room are ordered beforehand.
    """
    place_bits = len(keys).bit_length()
    surplus_bits = int(keys.max(initial=0)).bit_length() + place_bits - 64
    if surplus_bits <= 0:
        placed = keys << place_bits
        order = np.arange(len(keys), dtype=np.uint64)
        placed |= order
        placed.sort()
        np.bitwise_and(placed, 2**place_bits - 1, out=order)
        placed >>= place_bits
        return order.view(np.int64), placed
    if surplus_bits <= _RADIX_BITS:
        mask = 2**surplus_bits - 1
        by_surplus = np.argsort(
            keys.astype(np.min_scalar_type(mask)) & mask, kind="stable"
        )
        order = by_surplus.take(
            sort_with_indices(keys.take(by_surplus) >> surplus_bits)[0]
        )
    else:
        order = np.argsort(keys)
    return order, keys.take(order)


def find_sorted_indices(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value is in a sorted array, or -1."""
    if not len(ascending):
        return np.full(len(values), -1)
    nearest = np.searchsorted(ascending, values)
    return np.where(ascending.take(nearest, mode="clip") == values, nearest, -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs as an array column."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class HashIndex:
    """Finds many hashes, of which most are absent, among a few."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._present = np.zeros(2**_PRESENCE_BITS, bool)
        self._present[self._top_bits(hashes)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the indexed array, or -1."""
        found = np.full(len(hashes), -1)
        likely = np.flatnonzero(self._present[self._top_bits(hashes)])
        nearest = np.searchsorted(self._sorted, hashes[likely]).clip(
            max=len(self._sorted) - 1
        )
        found[likely] = np.where(
            self._sorted[nearest] == hashes[likely], self._order[nearest], -1
        )
        return found

    @staticmethod
    def _top_bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _PRESENCE_BITS)).view(np.int64)
