"""Find benchmark items in a corpus, even where their numbers, names and units were changed.

Items and documents are normalized to `Templates`, and their windows are joined by hash. Windows of the same template
variant (`reading`) that match at the same offset form an alignment. An alignment counts if its slot substitutions are
consistent: a name always maps to the same name, and distinct names stay distinct. Otherwise only its verbatim windows count.

Documents with the same matching windows at the same relative positions share a `pattern`, which is aligned once. A
prefix common to every item and a third of the corpus is therefore joined to each item once, not once per document.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array, random_constants, places
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    broadcast_if_few_rows,
    with_document_key,
    staged,
    stage_and_count,
    row_struct,
)
from tillbook.llm.tasks import Columns, batch_to_columns, map_texts
from tillbook.llm.templates import Templates
from tillbook.llm.tokens import decode_texts
from tillbook.operators.relational import allowing_skew_split

# A Bloom filter of the benchmark windows prunes non-matching document windows before the join. Each key sets three
# bits of one long. The size is capped at 32 MB, beyond which more keys only raise the false positive rate.
_MAX_FILTER_LONGS = 2**22
_FILTER_SHIFTS = (40, 46, 52)
# Approximate size of a window row relative to the narrow rows that the broadcast threshold assumes.
_WINDOW_ROW_WEIGHT = 8

_WINDOW_SCHEMA = "key long, position int, terms array<long>"
# Salt the keys so that windows from the two readings do not match each other.
_READING_SALTS = random_constants(2, seed=6)

# Yields (width, start offsets, keys), one window width at a time.
_Windows = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item. Case, punctuation and whitespace are ignored.

    Attributes:
        window: Window size in words and slots. Shorter items must match in full, and also verbatim if under four.
            An item made up mostly of function words, such as "Why not?", must match the entire document.
        min_terms: Number of matched item terms that is sufficient to report a match.
        min_coverage: Fraction of matched item terms that is sufficient, even below `min_terms`.
        min_consistency: Minimum fraction of an alignment's slot substitutions that must be one-to-one.
    """

    window: int = 8
    min_terms: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching (`doc_id`, `item_id`) pair with the item's `matched_terms` and `coverage`.

    `reparameterised` is true if a slot value differs from the item's. `benchmark` must have `item_id` and `text`.
    Its duplicate rows count once, null is a valid ID, and a text with no terms matches nothing.
    """
    hits, leaks = _search(docs, benchmark, matching)
    return _expand_to_documents(hits, leaks).drop(*KEY)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the number of matched items (`n_items`).

    `matched_terms` and `coverage` are the maximum over those items, or 0. `reparameterised` is true if any match is.
    """
    metric_defaults = {"matched_terms": 0, "coverage": 0.0, "reparameterised": False}
    hits, leaks = _search(docs, benchmark, matching)
    totals = leaks.groupBy("pattern").agg(
        F.count("*").alias("n_items"),
        *(F.max(name).alias(name) for name in metric_defaults),
    )
    doc_totals = _expand_to_documents(hits, totals).drop("doc_id")
    flagged = (
        with_document_key(docs)
        .drop("text")
        .join(broadcast_if_few_rows(*stage_and_count(doc_totals, "leaks")), KEY, "left")
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", *metric_defaults).fillna(
        {"n_items": 0, **metric_defaults}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    hits, leaks = _search(docs, benchmark, matching)
    keys_and_count = stage_and_count(
        _expand_to_documents(hits, leaks.select("pattern").distinct()).select(*KEY),
        "leaks",
    )
    return (
        with_document_key(docs, row_struct())
        .join(broadcast_if_few_rows(*keys_and_count), KEY, "left_anti")
        .select("row.*")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the hits from `_find_matching_windows` and the (pattern, item) pairs that meet the match thresholds."""
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    alignment_fields = (
        "reading int, first_term int, last_term int, is_slot array<boolean>"
    )
    schema = f"item_id {id_type}, item long, item_terms int, {alignment_fields}, {_WINDOW_SCHEMA}"
    item_windows = map_texts(
        items.withColumn("item", F.xxhash64("text")),
        partial(_extract_benchmark_windows, matching),
        schema,
    )
    item_windows, window_count = stage_and_count(item_windows, "item-windows")

    hits = staged(
        _find_matching_windows(docs, item_windows, window_count, matching), "hits"
    )
    patterns = hits.select("pattern", "key", "found_at", "found").distinct()
    matches = allowing_skew_split(patterns).join(
        broadcast_if_few_rows(item_windows, window_count * _WINDOW_ROW_WEIGHT), "key"
    )

    pair = ["pattern", "item_id", "item", "item_terms"]
    leaks = (
        _compute_alignments(matches, pair, matching)
        .groupBy(*pair)
        .agg(
            F.size(_collect_array_union("covered")).alias("matched_terms"),
            (
                F.size(_collect_array_union("verbatim"))
                < F.size(_collect_array_union("covered"))
            ).alias("reparameterised"),
        )
    )
    return hits, (
        leaks.withColumn("coverage", F.col("matched_terms") / F.col("item_terms"))
        .filter(
            (F.col("matched_terms") >= matching.min_terms)
            | (F.col("coverage") >= matching.min_coverage)
        )
        .select("pattern", "item_id", "matched_terms", "coverage", "reparameterised")
    )


def _find_matching_windows(
    docs: DataFrame, item_windows: DataFrame, window_count: int, matching: MatchConfig
) -> DataFrame:
    """Return the document windows that also occur in a benchmark item.

    `found_at` is the offset in terms from the document's first matching window, and `pattern` is a hash of all of them.
    """
    widths = [
        width for (width,) in item_windows.select(F.size("terms")).distinct().collect()
    ] or [matching.window]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, window_count)
    )
    schema = f"{KEY_SCHEMA}, doc_id long, {_WINDOW_SCHEMA}"
    candidates = map_texts(
        with_document_key(docs),
        partial(_extract_candidate_windows, widths, bloom),
        schema,
    )
    item_keys = broadcast_if_few_rows(
        allowing_skew_split(item_windows.select("key").distinct()), window_count
    )
    by_document = Window.partitionBy(*KEY, "doc_id")
    relative_position = F.col("position") - F.min("position").over(by_document)
    return (
        candidates.join(item_keys, "key", "left_semi")
        .distinct()
        .select(
            *KEY,
            "doc_id",
            "key",
            relative_position.alias("found_at"),
            F.col("terms").alias("found"),
        )
        .withColumn(
            "pattern",
            F.bit_xor(F.xxhash64("key", "found_at", "found")).over(by_document),
        )
    )


def _expand_to_documents(hits: DataFrame, pattern_results: DataFrame) -> DataFrame:
    """Join per-pattern results back to every document with that `pattern`."""
    doc_patterns = (
        hits.filter("found_at = 0").select(*KEY, "doc_id", "pattern").distinct()
    )
    return doc_patterns.join(allowing_skew_split(pattern_results), "pattern").drop(
        "pattern"
    )


def _compute_alignments(
    matches: DataFrame, pair: Sequence[str], matching: MatchConfig
) -> DataFrame:
    """Compute the item's `covered` and `verbatim` term positions for each offset between a pattern and an item."""
    positions = F.sequence("first_term", "last_term")
    substitutions = F.filter(
        F.arrays_zip("is_slot", "terms", "found"), lambda term: term["is_slot"]
    )
    alignments = matches.groupBy(
        *pair, "reading", F.col("found_at") - F.col("position")
    ).agg(
        _collect_array_union(positions).alias("matched"),
        _collect_array_union(F.when(F.col("terms") == F.col("found"), positions)).alias(
            "verbatim"
        ),
        _collect_array_union(substitutions).alias("fillings"),
    )
    one_to_one_count = F.least(
        *(F.size(F.array_distinct(f"fillings.{side}")) for side in ("terms", "found"))
    )
    is_consistent = one_to_one_count >= matching.min_consistency * F.size("fillings")
    covered = F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim"))
    return alignments.select(*pair, covered.alias("covered"), "verbatim")


def _collect_array_union(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _build_bloom_filter(item_windows: DataFrame, window_count: int) -> np.ndarray:
    num_longs = min(2 ** (2 * window_count).bit_length(), _MAX_FILTER_LONGS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    bucket_masks = (
        item_windows.groupBy(F.col("key").bitwiseAND(num_longs - 1))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    bloom = np.zeros(num_longs, np.int64)
    bloom[bucket_masks[0].to_numpy()] = bucket_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _extract_benchmark_windows(matching: MatchConfig, batch: pa.RecordBatch) -> Columns:
    def select_windows(templates: Templates, salt: np.uint64) -> _Windows:
        widths = np.minimum(templates.counts, matching.window)
        for width in range(1, matching.window + 1):
            for starts, keys in templates.window_keys(width):
                matches_width = widths[templates.locate(starts)[0]] == width
                yield width, starts[matches_width], keys[matches_width] ^ salt

    return _build_window_rows(batch, select_windows)


def _extract_candidate_windows(
    widths: Sequence[int], bloom: Broadcast, batch: pa.RecordBatch
) -> Columns:
    bitset = bloom.value

    def select_windows(templates: Templates, salt: np.uint64) -> _Windows:
        for width in widths:
            for starts, keys in templates.window_keys(width):
                keys ^= salt
                bucket_masks = bitset[keys.view(np.int64) & (len(bitset) - 1)]
                bits = reduce(
                    np.bitwise_and,
                    (
                        bucket_masks >> ((keys >> shift) & 63)
                        for shift in _FILTER_SHIFTS
                    ),
                )
                candidates = np.flatnonzero(bits & 1)
                yield width, starts[candidates], keys[candidates]

    return _build_window_rows(batch, select_windows)


def _build_window_rows(
    batch: pa.RecordBatch, select_windows: Callable[[Templates, np.uint64], _Windows]
) -> Columns:
    """Build one row per selected window in each reading, skipping windows that cross a text boundary."""

    def build_table(reading: int, templates: Templates) -> pa.Table:
        parts = (
            (np.full(len(pos), width), pos, keys)
            for width, pos, keys in select_windows(templates, _READING_SALTS[reading])
        )
        widths, starts, keys = map(np.concatenate, zip(*parts))
        text_ids, positions = templates.locate(starts)
        in_bounds = positions + widths <= templates.counts[text_ids]
        widths = widths[in_bounds]
        starts = starts[in_bounds]
        text_ids = text_ids[in_bounds]
        positions = positions[in_bounds]
        value_indices = places(widths, starts)
        term_offsets = templates.first_terms
        text_starts = starts - positions
        return pa.table(
            batch_to_columns(batch.drop_columns("text").take(text_ids))
            | {
                "key": keys[in_bounds].view(np.int64),
                "position": positions,
                "terms": to_list_array(
                    templates.values[value_indices].view(np.int64), widths
                ),
                "reading": np.full(len(starts), reading),
                "first_term": term_offsets[starts] - term_offsets[text_starts],
                "last_term": term_offsets[starts + widths]
                - term_offsets[text_starts]
                - 1,
                "is_slot": to_list_array(templates.is_slot[value_indices], widths),
                "item_terms": term_offsets[text_starts + templates.counts[text_ids]]
                - term_offsets[text_starts],
            }
        )

    combined = pa.concat_tables(
        starmap(build_table, enumerate(Templates.readings(decode_texts(batch["text"]))))
    )
    return batch_to_columns(combined)
