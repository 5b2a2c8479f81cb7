"""Deduplicate lines across a corpus, by exact match or within a small edit distance.

Uses only DataFrame functions. Exact duplicates are collapsed first, and candidate generation shuffles only hashes
(`segment_keys`). Text is joined back only for lines that have a candidate. Skewed cells, where many lines share a
segment such as a template prefix, are re-segmented on the part of the text that varies, repeatedly while that at least
halves the pair count. Cells that remain skewed are split by `projection_keys` and salted across tiles.
No step drops a matching pair.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    KEY,
    WHITE_SPACE,
    broadcast_if_few_rows,
    explode_split_ids,
    with_document_key,
    let,
    hash_split_id,
    num_splits,
    staged,
    stage_and_count,
)
from tillbook.llm.edit_distance import (
    MAX_EDITS,
    bounded_edit_distance,
    segment_keys_at_boundaries,
    bigram_parity_signature,
    projection_keys,
    segment_keys,
    choose_segment_boundaries,
)
from tillbook.operators.relational import allowing_skew_split, union_all

# Lines sampled from a skewed cell to find where its text varies. Affects segment boundaries only, never the result.
_SAMPLE_SIZE = 8

# An entry is a line in a `cell` (blocking key). All entries probe; those whose own segment is the key are also indexed.
_ENTRY_COLUMNS = ["digest", "first", "line", "parities", "is_indexed", "cell"]


@dataclass(frozen=True)
class LineMatching:
    """Line matching thresholds and skew handling settings.

    Attributes:
        max_edits: Maximum number of character insertions, deletions and substitutions.
        min_length: Shorter lines must match exactly, since a few edits can turn them into an unrelated line.
        crowd: Skew threshold. A segment shared by more lines is split further. Does not affect the result.
        tile_lines: Number of lines that one task compares a line against. Does not affect the result.
    """

    max_edits: int = 2
    min_length: int = 20
    crowd: int = 8
    tile_lines: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= min(MAX_EDITS, self.min_length - 1):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_EDITS}, and less than min_length"
            )


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Remove duplicate lines, returning each row's `doc_id`, remaining `text`, `n_lines`, `n_removed` and `removed_lines`.

    Lines are split on line feeds and numbered from 0. A line is removed if it matches an earlier line in the same or an
    earlier document, even if that line is also removed. `n_near` counts lines removed only as near duplicates.
    Blank lines are always kept. Null text stays null and has zero lines.
    """
    distinct_lines = _aggregate_distinct_lines(docs, matching)
    later, earlier, join_condition = _candidates(docs, distinct_lines, matching)
    near_duplicates = later.join(
        earlier,
        join_condition & (_line_edit_distance(matching) <= matching.max_edits),
        "left_semi",
    )
    near_duplicates = near_duplicates.select(
        "digest", F.lit(True).alias("is_near")
    ).distinct()
    duplicates = (
        distinct_lines.join(near_duplicates, "digest", "left")
        .filter("is_near OR copies > 1")
        .select("digest", "first", "is_near")
    )
    duplicates, duplicate_count = stage_and_count(duplicates, "repeated-lines")

    occurrences = (
        _explode_lines(docs)
        .select("digest", "place")
        .join(broadcast_if_few_rows(duplicates, duplicate_count), "digest")
    )
    line_number = F.col("place.number")
    removals = (
        occurrences.filter("is_near OR place != first")
        .groupBy("place.doc", "place.version")
        .agg(
            F.sort_array(F.collect_set(line_number)).alias("removed_lines"),
            F.size(
                F.collect_set(F.when(F.col("place") == F.col("first"), line_number))
            ).alias("n_near"),
        )
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    removed_lines = F.coalesce("removed_lines", F.array())
    return (
        with_document_key(docs)
        .join(staged(removals, "removals"), KEY, "left")
        .select(
            "doc_id",
            F.when(F.size(removed_lines) > 0, let(_split_lines(), rebuild_text))
            .otherwise(F.col("text"))
            .alias("text"),
            F.coalesce(F.array_size(_split_lines()), F.lit(0)).alias("n_lines"),
            F.size(removed_lines).alias("n_removed"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            removed_lines.alias("removed_lines"),
        )
    )


def find_similar_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return all near-duplicate pairs: `line`, `earlier_line`, their `distance` and each line's first document ID."""
    later, earlier, join_condition = _candidates(
        docs, _aggregate_distinct_lines(docs, matching), matching
    )
    columns = [
        "first.doc_id",
        "line",
        F.col("earlier_first.doc_id").alias("earlier_doc_id"),
        "earlier_line",
    ]
    pairs = later.join(
        earlier, join_condition & (_line_edit_distance(matching) <= matching.max_edits)
    )
    return (
        pairs.select(*columns)
        .distinct()
        .withColumn("distance", _line_edit_distance(matching))
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_edit_distance(matching: LineMatching) -> Column:
    return bounded_edit_distance(
        F.col("line"), F.col("earlier_line"), matching.max_edits
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its hash (`digest`) and corpus position (`place`)."""
    lines = with_document_key(docs).select(
        *KEY, "doc_id", F.posexplode_outer(_split_lines()).alias("number", "line")
    )
    return lines.filter(F.col("line").rlike(f"[^{WHITE_SPACE}]")).select(
        F.struct(*KEY, "number", "doc_id").alias("place"),
        F.xxhash64("line").alias("digest"),
        "line",
    )


def _aggregate_distinct_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return each distinct line's `digest`, `first` position, number of `copies` and, if long enough, segment `keys`."""
    length = F.col("length")
    keys = F.when(
        length >= matching.min_length,
        segment_keys(F.col("line"), length, matching.max_edits),
    )
    hashed_lines = (
        _explode_lines(docs)
        .withColumn("length", F.length("line"))
        .select("digest", "place", keys.alias("keys"))
    )
    distinct_lines = hashed_lines.groupBy("digest").agg(
        F.min("place").alias("first"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    return staged(distinct_lines, "lines")


def _find_index_hits(distinct_lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return both sides of every index probe that hits another line: `digest`, `key`, `is_indexed`, `is_crowded`."""
    num_segments = matching.max_edits + 1
    index = distinct_lines.select(
        "digest", F.explode(F.slice("keys", 1, num_segments)).alias("key")
    )
    buckets = index.groupBy("key").agg(
        F.count("*").alias("members"), F.min("digest").alias("member")
    )
    probes = distinct_lines.select("digest", F.posexplode("keys").alias("probe", "key"))
    hits = probes.join(allowing_skew_split(buckets), "key").filter(
        "members > 1 OR member != digest"
    )
    # Lines that share a bucket hit it with their own probes. A singleton's member is emitted by the probe that hit it.
    both_sides = F.stack(
        F.lit(2), "digest", F.col("probe") < num_segments, "member", F.lit(True)
    ).alias("digest", "is_indexed")
    return (
        hits.select(
            "key", (F.col("members") > matching.crowd).alias("is_crowded"), both_sides
        )
        .groupBy("digest", "key", "is_crowded")
        .agg(F.bool_or("is_indexed").alias("is_indexed"))
    )


def _candidates(
    docs: DataFrame, distinct_lines: DataFrame, matching: LineMatching
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the two sides and the condition of a self-join that pairs each line with every earlier line it may match."""
    hits = F.collect_list(F.struct("key", "is_crowded", "is_indexed")).alias("hits")
    candidate_lines = (
        _find_index_hits(distinct_lines, matching).groupBy("digest").agg(hits)
    )
    candidate_lines, candidate_count = stage_and_count(candidate_lines, "suspects")
    texts = _explode_lines(docs).join(
        broadcast_if_few_rows(candidate_lines.select("digest"), candidate_count),
        "digest",
        "left_semi",
    )
    texts = texts.groupBy("digest").agg(
        F.min("place").alias("first"), F.first("line").alias("line")
    )

    parities = bigram_parity_signature(F.col("line"))
    entries = (
        texts.join(candidate_lines, "digest")
        .withColumn("parities", parities)
        .select(*_ENTRY_COLUMNS[:4], F.inline("hits"))
    )
    entries = _split_skewed_cells(
        staged(entries.withColumnRenamed("key", "cell"), "entries"), matching
    )

    subcells = F.transform(
        projection_keys(F.col("line"), matching.max_edits),
        lambda key: F.xxhash64("cell", key),
    )
    cells = F.explode(F.when(F.col("is_crowded"), subcells).otherwise(F.array("cell")))
    entries = staged(entries.withColumn("cell", cells).select(*_ENTRY_COLUMNS), "cells")

    cell_counts = entries.groupBy("cell").count().filter("count > 1")
    tile_counts = cell_counts.select(
        "cell", num_splits(F.col("count"), matching.tile_lines).alias("tiles")
    )
    entries = entries.join(allowing_skew_split(tile_counts), "cell")
    # Two probe-only entries in a cell need not be compared. Adding this flag to the join key skips those pairs.
    seeks_indexed = F.explode(F.expr("if(is_indexed, array(true, false), array(true))"))
    later = entries.withColumn("tile", explode_split_ids("tiles")).withColumn(
        "seeks_indexed", seeks_indexed
    )
    earlier = entries.withColumn("tile", hash_split_id("tiles", "digest"))
    join_condition = F.expr(
        "cell = earlier_cell AND tile = earlier_tile AND seeks_indexed = earlier_is_indexed"
        f" AND coalesce(bit_count(parities ^ earlier_parities), 0) <= {4 * matching.max_edits}"
        " AND earlier_first < first"
    )
    return (
        later,
        earlier.toDF(*(f"earlier_{name}" for name in earlier.columns)),
        join_condition,
    )


def _split_skewed_cells(entries: DataFrame, matching: LineMatching) -> DataFrame:
    """Iteratively split skewed cells into smaller ones. Cells that cannot be split keep `is_crowded` set."""
    results, skewed_entries = [entries.filter("NOT is_crowded")], entries.filter(
        "is_crowded"
    )
    while not skewed_entries.isEmpty():
        resegmented = staged(_resegment_lines(skewed_entries, matching), "crowds")
        probes = resegmented.select(
            "*", F.posexplode("keys").alias("probe", "key")
        ).filter("key IS NOT NULL")
        is_indexed = F.col("is_indexed") & (F.col("probe") <= matching.max_edits)
        probes = probes.withColumns(
            {
                "crowd": F.col("cell"),
                "cell": F.xxhash64("cell", "key"),
                "is_indexed": is_indexed,
            }
        )
        sizes = probes.groupBy("crowd", "pairs", "cell").agg(*_cell_sizes())
        sizes = staged(sizes.filter("members > 0 AND lines > 1"), "sizes")
        remaining_pairs = sizes.groupBy("crowd", "pairs").agg(
            F.expr("sum(double(members) * lines) AS remaining")
        )
        unsplittable = remaining_pairs.filter("2 * remaining > pairs").select("crowd")

        split_entries = probes.select(*_ENTRY_COLUMNS).join(
            sizes.join(allowing_skew_split(unsplittable), "crowd", "left_anti"), "cell"
        )
        split_entries = staged(
            split_entries.select(
                *_ENTRY_COLUMNS, (F.col("members") > matching.crowd).alias("is_crowded")
            ),
            "entries",
        )
        results += [
            resegmented.join(allowing_skew_split(unsplittable.toDF("cell")), "cell"),
            split_entries.filter("NOT is_crowded"),
        ]
        skewed_entries = split_entries.filter("is_crowded")
    return union_all(df.select(*_ENTRY_COLUMNS, "is_crowded") for df in results)


def _cell_sizes() -> list[Column]:
    return [F.count_if("is_indexed").alias("members"), F.count("*").alias("lines")]


def _resegment_lines(skewed_entries: DataFrame, matching: LineMatching) -> DataFrame:
    """Add each line's segment `keys`, using boundaries chosen for its cell, and the cell's number of candidate `pairs`.

    All indexed lines in a cell have the same length, the cell's minimum, so one set of boundaries fits them all.
    """
    sample_buckets = skewed_entries.groupBy(
        "cell", hash_split_id(F.lit(_SAMPLE_SIZE), "digest", "cell")
    ).agg(
        F.min(F.struct("digest", "line")).alias("sample"),
        F.min(F.length("line")).alias("length"),
        *_cell_sizes(),
    )
    cell_stats = sample_buckets.groupBy("cell").agg(
        F.sort_array(F.collect_list("sample"))["line"].alias("samples"),
        F.min("length").alias("length"),
        F.expr("double(sum(members)) * sum(lines) AS pairs"),
    )
    boundaries = choose_segment_boundaries(
        F.col("samples"), F.col("length"), matching.max_edits
    )
    boundaries = cell_stats.select("cell", "pairs", boundaries.alias("edges"))
    keys = segment_keys_at_boundaries(F.col("line"), F.col("edges"), matching.max_edits)
    return (
        skewed_entries.join(allowing_skew_split(boundaries), "cell")
        .withColumn("keys", keys)
        .drop("edges")
    )
