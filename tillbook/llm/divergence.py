"""Measure term distribution divergence between the sources of each language, using exact integer arithmetic.

A group is the documents with the same `lang` and `source`. It has a smoothed frequency, scaled by `SCALE`, for each term
in its language's vocabulary. The divergence of frequency p from q is floor((p - q)² / q), a chi-squared summand.

Comparing all groups of a language over all its terms forms a group x group x term cube, partitioned on all three axes.
Each task handles two group blocks and one term block, and receives a copy of those two slices of the counts. Partial
divergences are then summed along the term axis. This keeps task size fixed regardless of the number of groups and terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    lengths_to_run_ids,
    run_starts,
    sum_runs,
)
from tillbook.llm.corpus import explode_split_ids, num_splits, staged
from tillbook.llm.packed import (
    Block,
    count_packed_records,
    pack,
    build_records,
    store_blocks,
    unpack,
)
from tillbook.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_groups,
    map_rows,
    text_slices,
)
from tillbook.llm.tokens import split_letters
from tillbook.operators.relational import (
    allowing_skew_split,
    broadcast_if_small,
    disable_broadcast,
)
from tillbook.sources.scratch import create_scratch_folder

SCALE = 10**9

# The language ID and the group's index within that language.
_GROUP_KEYS = ["language", "member"]
_CELL_KEYS = ["language", "first_block", "second_block", "term_block"]

# Record layouts for a group's term counts, per batch and per slice. Term bytes are stored in a separate column.
_TERM_COUNT_DTYPE = np.dtype(
    [
        ("length", np.int32),
        ("member", np.int32),
        ("count", np.int32),
        ("documents", np.int32),
    ]
)
_VOCAB_TERM_DTYPE = np.dtype(
    [
        ("length", np.int32),
        ("number", np.int32),
        ("count", np.int64),
        ("lang_count", np.int64),
    ]
)


@dataclass(frozen=True)
class CubePartitioning:
    """Block sizes for partitioning the cube. Neither affects the result.

    Attributes:
        groups: Number of groups per block.
        text_bytes: Bytes of a language's text per term block.
    """

    groups: int = 8
    text_bytes: int = 2**24

    def __post_init__(self) -> None:
        if min(self.groups, self.text_bytes) < 1:
            raise ValueError("a block cannot be empty")


@dataclass(frozen=True)
class TermProfiles:
    """Term counts for each group of a corpus, over its language's vocabulary.

    A term is a run of ASCII letters and characters from other scripts (`split_letters`). A null `text`, `lang` or
    `source` is treated as empty, duplicate rows count as separate documents, and other columns are ignored. Groups
    with no terms are included. An empty corpus has no groups.

    Attributes:
        groups: One row per `lang` and `source`, with its IDs, its `total` count of vocabulary terms, and its language's
            `n_groups`, `term_blocks`, `n_terms` and `lang_total`.
        counts: One slice per group and `term_block`, with the vocabulary `terms` it uses and `records` of their counts.
    """

    cube: CubePartitioning
    groups: DataFrame
    counts: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = 3,
        cube: CubePartitioning = CubePartitioning(),
    ) -> Self:
        """Build profiles, limiting each language's vocabulary to terms in at least `min_documents` of its documents."""
        group_cols = ["lang", "source"]
        docs = docs.select(
            *(F.col(name).cast("string") for name in [*group_cols, "text"])
        ).fillna("")
        groups = _index_groups(
            docs.groupBy(*group_cols).agg(F.sum(F.octet_length("text")).alias("bytes")),
            cube,
        )
        texts = docs.join(broadcast_if_small(groups), group_cols).select(
            *_GROUP_KEYS, "term_blocks", "text"
        )
        base_schema = "language long, term_block int, records binary, terms binary"
        raw_counts = map_batches(texts, _count_terms, base_schema)
        schema = f"{base_schema}, member int, total long, new_terms long"
        counts = map_groups(
            raw_counts,
            ["language", "term_block"],
            partial(_filter_terms, min_documents),
            schema,
        )
        counts = store_blocks(
            counts, f"{create_scratch_folder(docs.sparkSession, 'term-counts')}/slices"
        )

        sum_cols = ["total", "new_terms"]
        totals = counts.groupBy(*_GROUP_KEYS).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        by_language = Window.partitionBy("language")
        lang_stats = {
            "n_terms": F.sum("new_terms").over(by_language),
            "lang_total": F.sum("total").over(by_language),
        }
        groups = (
            groups.join(totals, _GROUP_KEYS, "left")
            .fillna(0, sum_cols)
            .withColumns(lang_stats)
            .drop("new_terms")
        )
        return cls(cube, staged(groups, "groups"), counts.drop(*sum_cols))

    def divergences(self) -> DataFrame:
        """Compute the `divergence` of each `source` from every `other` source in its `lang`, over the full vocabulary.

        `rank` orders the other sources by descending divergence, then by name. With an empty vocabulary all divergences are 0.
        """
        schema = "language long, member int, other int, divergence long"
        partial_sums = map_groups(
            self.cells(),
            _CELL_KEYS,
            partial(_compute_partial_divergence, self.cube.groups),
            schema,
        )
        sums = partial_sums.groupBy(*_GROUP_KEYS, "other").agg(
            F.sum("divergence").alias("divergence")
        )
        other_sources = self.groups.selectExpr(
            "language", "member AS other", "source AS other_source"
        )
        source_pairs = self._with_groups(
            sums.join(broadcast_if_small(other_sources), ["language", "other"])
        )
        return _rank_by_divergence(
            source_pairs.selectExpr(
                "lang", "source", "other_source AS other", "divergence"
            ),
            "other",
        )

    def distinctive_terms(self, top: int = 200) -> DataFrame:
        """Return the `top` terms that each `lang` and `source` uses more frequently than its language overall.

        `rank` orders terms by descending `divergence` between the two frequencies, then by `term`.
        """
        schema = "lang string, source string, term binary, divergence long"
        candidates = map_rows(
            self._with_groups(self.counts), partial(_select_top_terms, top), schema
        )
        return _rank_by_divergence(
            candidates.withColumn("term", F.col("term").cast("string")), "term"
        ).filter(F.col("rank") <= top)

    def cells(self) -> DataFrame:
        """Replicate each slice, even if empty, to every cell of its blocks. A cell compares two blocks in both directions."""
        grid = self.groups.filter("n_groups > 1").withColumn(
            "term_block", explode_split_ids("term_blocks")
        )
        group_block = F.expr(f"int(member div {self.cube.groups})")
        block_cols = {
            "first_block": F.least(group_block, "partner"),
            "second_block": F.greatest(group_block, "partner"),
        }
        return (
            grid.join(
                disable_broadcast(self.counts.drop("terms")),
                [*_GROUP_KEYS, "term_block"],
                "left",
            )
            .withColumn("group_blocks", num_splits(F.col("n_groups"), self.cube.groups))
            .withColumn("partner", explode_split_ids("group_blocks"))
            .withColumns(block_cols)
            .select(*_CELL_KEYS, "member", "total", "n_terms", "records")
        )

    def _with_groups(self, rows: DataFrame) -> DataFrame:
        return allowing_skew_split(
            rows.join(broadcast_if_small(self.groups), _GROUP_KEYS)
        )


def compute_smoothed_frequencies(
    counts: np.ndarray, totals: np.ndarray | int, n_terms: int
) -> np.ndarray:
    """Compute scaled frequencies with add-one smoothing. Uses long division, as a count times `SCALE` may overflow int64."""
    quotients, remainders = 0, counts + 1
    for _ in range(3):
        digits, remainders = np.divmod(
            remainders * 1000, np.maximum(totals + n_terms, 1)
        )
        quotients = quotients * 1000 + digits
    return 1 + quotients


def _index_groups(groups: DataFrame, cube: CubePartitioning) -> DataFrame:
    """Assign each group a `language` ID (the language's lowest materialized group ID) and a zero-based `member` index."""
    groups = staged(groups.withColumn("id", F.monotonically_increasing_id()), "groups")
    by_language = Window.partitionBy("lang")
    index_cols = {
        "language": F.min("id").over(by_language),
        "member": F.row_number().over(by_language.orderBy("source")) - 1,
        "n_groups": F.count("*").over(by_language),
        "term_blocks": num_splits(F.sum("bytes").over(by_language), cube.text_bytes),
    }
    return staged(groups.withColumns(index_cols).drop("id", "bytes"), "groups")


def _rank_by_divergence(rows: DataFrame, tiebreak_col: str) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(
        F.desc("divergence"), tiebreak_col
    )
    return rows.withColumn("rank", F.row_number().over(rank_window))


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a batch's term counts and document frequencies per group, packed by term block."""
    for language in pc.unique(batch["language"]):
        rows = batch.filter(pc.equal(batch["language"], language)).sort_by("member")
        yield from map(_count_language_terms, text_slices(rows, BATCH_BYTES))


def _count_language_terms(rows: pa.RecordBatch) -> Columns:
    terms, lengths = split_letters(rows["text"])
    terms = terms.dictionary_encode()
    offsets = lengths_to_offsets(count_packed_records(terms.dictionary, np.uint8))
    hashes = hash_spans(unpack(terms.dictionary, np.uint8), offsets[:-1], offsets[1:])
    block_ids = (hashes % rows["term_blocks"][0].as_py()).astype(np.int32)
    block_order = np.argsort(block_ids)

    term_doc_keys = np.sort(
        np.argsort(block_order)[terms.indices.to_numpy()] << 32
        | lengths_to_run_ids(lengths)
    )
    key_starts = run_starts(term_doc_keys)
    term_ranks = term_doc_keys[key_starts] >> 32
    members = rows["member"].to_numpy()[term_doc_keys[key_starts] & (2**32 - 1)]
    starts = run_starts(term_ranks, members)
    term_ids = block_order[term_ranks[starts]]
    counts = np.diff(key_starts[starts], append=len(term_doc_keys))
    doc_counts = np.diff(starts, append=len(key_starts))
    records = build_records(
        _TERM_COUNT_DTYPE,
        np.diff(offsets)[term_ids],
        members[starts],
        counts,
        doc_counts,
    )
    term_blocks, sizes = np.unique(block_ids[term_ids], return_counts=True)
    languages = np.full(len(sizes), rows["language"][0].as_py())
    return {
        "language": languages,
        "term_block": term_blocks,
        **_pack_term_records(records, terms.dictionary.take(term_ids), sizes),
    }


def _pack_term_records(
    records: np.ndarray, terms: pa.Array, sizes: np.ndarray
) -> Columns:
    return {
        "records": pack(records, sizes),
        "terms": pack(unpack(terms, np.uint8), sum_runs(records["length"], sizes)),
    }


def _filter_terms(min_documents: int, block: pa.Table) -> Columns:
    """Drop a block's rare terms, reindex the rest and return a slice per group. The first slice's `new_terms` counts them."""
    raw_counts = unpack(block["records"], _TERM_COUNT_DTYPE)
    terms = pack(
        unpack(block["terms"], np.uint8), raw_counts["length"]
    ).dictionary_encode()
    term_ids = terms.indices.to_numpy()
    in_vocab = np.bincount(term_ids, raw_counts["documents"]) >= min_documents
    raw_counts = raw_counts.compress(in_vocab[term_ids])
    term_ids = (np.cumsum(in_vocab) - 1)[term_ids[in_vocab[term_ids]]]
    terms = terms.dictionary.filter(in_vocab)
    lang_counts = np.zeros(in_vocab.sum(), np.int64)

    keys = raw_counts["member"].astype(np.int64) << 32 | term_ids
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    counts = np.add.reduceat(raw_counts["count"][order], starts, dtype=np.int64)
    term_ids = term_ids[order[starts]]
    np.add.at(lang_counts, term_ids, counts)
    records = build_records(
        _VOCAB_TERM_DTYPE,
        count_packed_records(terms, np.uint8)[term_ids],
        term_ids,
        counts,
        lang_counts[term_ids],
    )
    members, sizes = np.unique(raw_counts["member"][order[starts]], return_counts=True)
    return {
        name: np.full(len(members), block[name][0].as_py())
        for name in ("language", "term_block")
    } | {
        "member": members,
        "total": sum_runs(counts, sizes),
        "new_terms": len(terms) * (np.arange(len(members)) == 0),
        **_pack_term_records(records, terms.take(term_ids), sizes),
    }


def _select_top_terms(top: int, row: Block) -> Columns:
    """Select a slice's `top` overrepresented terms as candidates for the group-wide ranking."""
    records = np.frombuffer(row["records"], _VOCAB_TERM_DTYPE)
    group_freqs = compute_smoothed_frequencies(
        records["count"], row["total"], row["n_terms"]
    )
    lang_freqs = compute_smoothed_frequencies(
        records["lang_count"], row["lang_total"], row["n_terms"]
    )
    terms = pack(np.frombuffer(row["terms"], np.uint8), records["length"])
    candidates = pa.table(
        {"term": terms, "divergence": (group_freqs - lang_freqs) ** 2 // lang_freqs}
    ).filter(group_freqs > lang_freqs)
    candidates = candidates.sort_by(
        [("divergence", "descending"), ("term", "ascending")]
    )[:top].to_pydict()
    return candidates | {
        name: [row[name]] * len(candidates["term"]) for name in ("lang", "source")
    }


def _compute_partial_divergence(block_groups: int, cell: pa.Table) -> Columns:
    """Compute a cell's contribution to the divergence of each of its groups from each group in the other block.

    Terms absent from all of a cell's groups are never materialized. Instead, the first term block treats every
    vocabulary term as absent from both groups, and each cell subtracts that baseline for the terms it contains.
    """
    language, first_block, second_block, term_block, n_terms = (
        cell[name][0].as_py() for name in [*_CELL_KEYS, "n_terms"]
    )
    records = unpack(cell["records"], _VOCAB_TERM_DTYPE)
    members = cell["member"].to_numpy()
    term_ids, columns = np.unique(records["number"], return_inverse=True)
    counts = np.zeros((len(members), len(term_ids) + 1), np.int64)
    counts[
        lengths_to_run_ids(
            count_packed_records(cell["records"].fill_null(b""), _VOCAB_TERM_DTYPE)
        ),
        columns,
    ] = records["count"]
    # The last column represents the terms absent from this cell.
    weights = np.append(
        np.ones(len(term_ids), np.int64), n_terms * (term_block == 0) - len(term_ids)
    )
    freqs = compute_smoothed_frequencies(
        counts, cell["total"].to_numpy()[:, np.newaxis], n_terms
    )

    block_ids = members // block_groups
    is_pair = (block_ids[:, np.newaxis] + block_ids == first_block + second_block) & (
        members[:, np.newaxis] != members
    )
    rows, other_rows = np.nonzero(is_pair)
    sums = [
        (freqs[row] - freqs[other]) ** 2 // freqs[other] @ weights
        for row, other in zip(rows, other_rows)
    ]
    return {
        "language": [language] * len(rows),
        "member": members[rows],
        "other": members[other_rows],
        "divergence": sums,
    }
