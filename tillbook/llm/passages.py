"""Deduplicate passages across a corpus using content-defined chunking, keeping the first occurrence.

A rolling gear hash is sampled at the start of each word. In every sliding window of `CHUNK_WORDS` words, the position
with the highest hash becomes a chunk boundary. Boundaries therefore depend only on nearby words: an insertion does not
affect distant boundaries, and a passage is chunked the same way wherever it appears. No chunk exceeds `CHUNK_WORDS`
words. The hash is also used to split text without spaces into words.

Chunks are only a few words long and can match by chance. The deduplication key of a chunk is therefore a digest that
also covers enough subsequent chunks to reach `min_words` or `min_bytes`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    random_constants,
    hash_columns,
    hash_runs,
    hash_spans,
    mix64,
    lengths_to_run_ids,
    places,
)
from tillbook.llm.corpus import KEY, KEY_SCHEMA, with_document_key, staged
from tillbook.llm.tasks import Columns, map_texts
from tillbook.llm.tokens import utf8_bytes
from tillbook.operators.relational import disable_broadcast

CHUNK_WORDS = 8
# Longer words are split where the hash has three leading zero bits, or after at most this many bytes.
MAX_WORD_BYTES = 32
MAX_CHUNK_BYTES = CHUNK_WORDS * MAX_WORD_BYTES
MIN_WORDS = 25

# Each hash sample masks out the bits that depend on more than this many words.
_HASHED_WORDS = 3
# The hash shifts one bit per byte, so its bit width is also its window size in bytes.
_GEAR_BITS = 16
_GEAR_TABLE = random_constants(256, seed=2).astype(np.uint16)

# Per run of chunks: text index, start and end offsets in the concatenated bytes, and digest.
_Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing passages seen earlier in the same or another document.

    Only duplicates that reach `min_bytes` or `min_words` are removed, and words and characters are never split. An
    exact duplicate of at least `min_words` + 26 words is always detected, regardless of word length, because it
    contains a full run of chunks. Typically about 30 bytes remain at each end of a passage, because the chunks
    there extend beyond it. Null texts stay null. Rows with the same ID are not compared.

    Additional output columns, measured in UTF-8 bytes:
        removed_bytes: Total number of bytes removed.
        removed_spans: The `start` and `end` offsets of each removed span in the original text.
        shared_bytes: Bytes that also occur in another document, including those kept here as the first occurrence.
    """
    schema = f"{KEY_SCHEMA}, digest long, start int, end int, is_echo boolean"
    compute_digests = partial(_compute_run_digests, min_bytes, min_words=min_words)
    chunks = staged(
        map_texts(with_document_key(docs).drop("doc_id"), compute_digests, schema),
        "chunks",
    )
    owners = chunks.groupBy("digest").agg(
        F.min("doc").alias("owner"), F.max("doc").alias("last")
    )
    owners = staged(owners.filter("owner < last").drop("last"), "owners")
    duplicates = chunks.join(disable_broadcast(owners), "digest", "left").filter(
        "is_echo OR owner IS NOT NULL"
    )
    span = F.expr(
        "struct(start, end, owner IS NOT NULL AS is_shared, is_echo OR owner < doc AS is_later)"
    )
    duplicates = staged(
        duplicates.groupBy(*KEY).agg(
            F.sort_array(F.collect_set(span)).alias("repeats")
        ),
        "repeats",
    )
    return map_texts(
        with_document_key(docs).join(duplicates, KEY, "left").drop(*KEY),
        _remove_spans,
        "doc_id long, text string, removed_bytes long, shared_bytes long, "
        "removed_spans array<struct<start: int, end: int>>",
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling `hash = (hash << 1) + gear[byte]` at every byte, doubling the window on each pass.

    The lowest n bits depend only on the last n bytes.
    """
    hashes = _GEAR_TABLE.take(data)
    window_size = 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated texts into content-defined chunks.

    Return the byte offset of each word and the indices of the words that start a chunk, both with an end sentinel.
    """
    hashes = gear_hashes(data)
    word_bounds = _find_word_boundaries(data, bounds, hashes)
    first_words = np.searchsorted(word_bounds, bounds)
    starts = word_bounds[:-1]
    text_ids = lengths_to_run_ids(np.diff(first_words))
    lookback_bytes = starts - np.maximum(
        np.pad(starts, (_HASHED_WORDS, 0))[: len(starts)], bounds[text_ids]
    )
    limits = np.uint64(1) << np.minimum(lookback_bytes, _GEAR_BITS).view(np.uint64)
    # Pack the word index into the low 32 bits so the maximum also gives the argmax. Ties go to the last word.
    maxima = mix64(hashes[starts - 1] & (limits - 1) | limits) << 32 | np.arange(
        len(starts), dtype=np.uint64
    )
    window_size = 1
    while window_size < CHUNK_WORDS:
        maxima = np.maximum(maxima[:-window_size], maxima[window_size:])
        window_size *= 2
    is_cut = np.zeros(len(word_bounds), bool)
    is_cut[
        maxima[text_ids[: len(maxima)] == text_ids[CHUNK_WORDS - 1 :]].astype(np.uint32)
    ] = is_cut[first_words] = True
    return word_bounds, np.flatnonzero(is_cut)


def _find_word_boundaries(
    data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of word boundaries. Each word includes its trailing whitespace."""
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_boundary = np.append(False, is_space) & np.append(~is_space, True)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    long_words = np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)
    if not len(long_words):
        return offsets
    inner = places(
        offsets[long_words + 1] - offsets[long_words] - MAX_WORD_BYTES,
        offsets[long_words] + MAX_WORD_BYTES,
    )
    # The hash is constant over a run of identical bytes, so it would split at either every position or none.
    is_boundary[inner] = (hashes[inner - 1] < 2 ** (_GEAR_BITS - 3)) & (
        hashes[inner - 1] != hashes[inner - 2]
    )
    offsets = np.flatnonzero(is_boundary)
    piece_counts = -(-np.diff(offsets) // MAX_WORD_BYTES)
    return np.append(
        np.repeat(offsets[:-1], piece_counts) + MAX_WORD_BYTES * places(piece_counts),
        len(data),
    )


def _compute_run_digests(
    min_bytes: int, batch: pa.RecordBatch, min_words: int = MIN_WORDS
) -> Columns:
    """Compute the digest and span of each run of chunks. `is_echo` flags duplicates within the same text.

    Consecutive duplicates with the same digest are merged to limit the row count for highly repetitive text.
    """
    data, bounds = utf8_bytes(batch["text"])
    text_ids, starts, ends, digests = _find_chunk_runs(
        data, bounds, min_bytes, min_words
    )
    keys = hash_columns([digests, text_ids.view(np.uint64)])
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    extends_prev = (
        is_duplicate
        & np.roll(is_duplicate, 1)
        & (keys == np.roll(keys, 1))
        & (starts <= np.roll(ends, 1))
    )
    first_runs = np.flatnonzero(~extends_prev)
    last_runs = np.flatnonzero(~np.roll(extends_prev, -1))
    text_ids = text_ids[first_runs]
    return {name: batch[name].take(text_ids) for name in KEY} | {
        "digest": digests[first_runs].view(np.int64),
        "start": starts[first_runs] - bounds[text_ids],
        "end": ends[last_runs] - bounds[text_ids],
        "is_echo": is_duplicate[first_runs],
    }


def _find_chunk_runs(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int, min_words: int
) -> _Runs:
    """Find the shortest run from each chunk that reaches `min_words`, or both `min_bytes` and `CHUNK_WORDS` words.

    The first word of a run is included in its digest but excluded from its span, so a continuously repeated word is
    never removed entirely.
    """
    word_bounds, cuts = chunk(data, bounds)
    offsets = word_bounds[cuts]
    byte_stops = np.maximum(
        np.searchsorted(offsets, offsets + min_bytes),
        np.searchsorted(cuts, cuts + CHUNK_WORDS),
    )
    stops = np.minimum(byte_stops, np.searchsorted(cuts, cuts + min_words))[:-1]
    text_cuts = np.searchsorted(offsets, bounds)
    text_ids = lengths_to_run_ids(np.diff(text_cuts))
    first_chunks = np.flatnonzero(stops <= text_cuts[text_ids + 1])
    starts = cuts[first_chunks]
    ends = cuts[stops[first_chunks]]
    digests = hash_runs(
        hash_spans(data, word_bounds[:-1], word_bounds[1:]), starts, ends
    )
    return text_ids[first_chunks], word_bounds[starts + 1], word_bounds[ends], digests


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    removed_spans = [[] for _ in texts]
    shared_bytes = [0] * len(texts)
    for row in np.flatnonzero(
        batch["repeats"].is_valid().to_numpy(zero_copy_only=False)
    ):
        fields = batch["repeats"][row].values.flatten()
        starts, ends, is_shared, is_later = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        text = texts[row]
        shared_bytes[row] = sum(
            end - start
            for start, end in _merge_spans(starts[is_shared], ends[is_shared])
        )
        spans = (
            _snap_to_word_boundaries(text, *span)
            for span in _merge_spans(starts[is_later], ends[is_later])
        )
        removed_spans[row] = [(start, end) for start, end in spans if start < end]
        offsets = [
            0,
            *(offset for span in removed_spans[row] for offset in span),
            len(text),
        ]
        texts[row] = b"".join(
            text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
        )
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "removed_bytes": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "shared_bytes": shared_bytes,
        "removed_spans": removed_spans,
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return zip(
        [*starts[:1].tolist(), *starts[gaps + 1].tolist()],
        [*ends[gaps].tolist(), *ends[-1:].tolist()],
    )


def _snap_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to word boundaries, falling back to UTF-8 character boundaries if none are nearby."""

    def find_boundary(positions: range) -> int:
        for pos in positions:
            if pos in (0, len(text)) or text[pos - 1 : pos].isspace():
                return pos
        return next(
            (pos for pos in positions if text[pos] & 0xC0 != 0x80), positions[0]
        )

    return find_boundary(range(start, start + MAX_WORD_BYTES)), find_boundary(
        range(end, end - MAX_WORD_BYTES, -1)
    )
