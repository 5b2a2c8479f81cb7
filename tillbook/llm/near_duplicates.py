"""Group near-duplicate documents by word-shingle similarity, using LSH banding of their SetSketch registers.

Identical shingle sets are deduplicated into one node before the search. Nodes with a matching band share a bucket.
To avoid enumerating all pairs in a bucket, the search runs in two steps:

1. The most central node of each bucket becomes its leader, and each node is compared with the leader it shares the
   most buckets with. This connects a group of duplicates with one comparison per node.
2. Only nodes that are still disconnected from most other members of their buckets are then compared with those
   members, in tiles of bounded size. This resolves every pair that could still merge two components.

Boilerplate shared by many unrelated texts creates oversized buckets. Before the second step, these are pruned of
nodes that provably have no match in them because too many of their shingles occur in no other component.

Candidate pairs are filtered by their joint similarity estimate, then verified on the full sets before an edge is added.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import setsketch
from tillbook.llm.arrays import lengths_to_offsets, hash_columns, places, sum_runs
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    broadcast_if_few_rows,
    with_document_key,
    hash_split_id,
    num_splits,
    releasing_shuffles,
    staged,
    stage_and_count,
    row_struct,
)
from tillbook.llm.packed import (
    Block,
    assign_block_ids,
    pack,
    compute_shard_count,
    map_with_global_counts,
)
from tillbook.llm.tasks import Columns, batch_to_columns, map_groups, map_texts
from tillbook.llm.tokens import shingle_sets
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import allowing_skew_split, disable_broadcast
from tillbook.sources.scratch import materialize_with_metrics

# Each band consists of four 2-byte registers.
_BAND_REGISTERS = 4
_BAND_BYTES = 8
# Fixed per-node overhead added to the shingle count, which bounds the number of short texts in a tile.
_NODE_WEIGHT = 1024
_FIRST_VERIFIED = 8
_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two documents as near duplicates.

    Attributes:
        percent: Minimum Jaccard similarity of their shingle sets, as a percentage.
        shingle_words: Words per shingle. A shorter text yields one shingle, and a text without words yields none.
        miss_chance: Maximum false negative rate for pairs at the `percent` threshold, applied separately to
            banding and to the estimate. The rate is much lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and self.shingle_words > 0
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** _BAND_REGISTERS))
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 2**18,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Texts without words never match. `kept` is true if `doc_id` equals `component_id`, which is null only if no
    member has an id. `tile_size`, in shingles, bounds memory per task and does not affect the result.
    """
    groups = _assign_duplicate_groups(docs, similarity, tile_size)
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 2**18,
) -> DataFrame:
    """Return the earliest row of each near-duplicate group unchanged, dropping any exact duplicates of it."""
    earliest_keys = (
        _assign_duplicate_groups(docs, similarity, tile_size)
        .filter("is_earliest")
        .select(*KEY)
    )
    earliest_rows = (
        with_document_key(docs, row_struct())
        .select(*KEY, "row")
        .join(staged(earliest_keys, "kept"), KEY, "left_semi")
    )
    return earliest_rows.dropDuplicates(KEY).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    schema = f"{KEY_SCHEMA}, doc_id long, node long, n_shingles long, registers binary"
    sketches = staged(
        map_texts(
            with_document_key(docs), partial(_compute_sketches, similarity), schema
        ),
        "sketches",
    )
    first_doc = F.min(F.struct(*KEY, "doc_id")).alias("first")
    nodes = staged(
        sketches.filter("n_shingles > 0")
        .groupBy("node", "n_shingles", "registers")
        .agg(first_doc),
        "nodes",
    )

    components = _find_components(docs, nodes, similarity, tile_size)
    node_components = _with_component(nodes.select("node", "first"), components)
    earliest_by_component = allowing_skew_split(
        node_components.groupBy("component").agg(F.min("first").alias("earliest"))
    )
    earliest_by_node = node_components.join(earliest_by_component, "component").select(
        "node", "earliest"
    )
    rows = sketches.drop("registers")
    empty_docs = rows.filter("n_shingles = 0").withColumn(
        "earliest", F.struct(*KEY, "doc_id")
    )
    return (
        rows.filter("n_shingles > 0")
        .join(earliest_by_node, "node")
        .unionByName(empty_docs)
        .select(
            *KEY,
            "doc_id",
            "n_shingles",
            F.col("earliest.doc_id").alias("component_id"),
            F.expr("doc = earliest.doc AND version = earliest.version").alias(
                "is_earliest"
            ),
        )
    )


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = shingle_sets(batch["text"], similarity.shingle_words)
    registers = setsketch.sketch(shingles, sizes, similarity.bands * _BAND_REGISTERS)
    return batch_to_columns(batch) | {
        "node": sum_runs(shingles, sizes).view(np.int64),
        "n_shingles": sizes,
        "registers": [row.tobytes() for row in registers],
    }


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return the connected `component` of every `node` that shares a bucket with another node."""
    leader_pairs, pair_count = stage_and_count(
        _pair_with_bucket_leaders(nodes, similarity.bands), "followers"
    )
    candidate_nodes = nodes.join(
        broadcast_if_few_rows(leader_pairs.select("node"), pair_count),
        "node",
        "left_semi",
    )
    candidate_keys = broadcast_if_few_rows(
        candidate_nodes.select("node", "first.doc", "first.version"), pair_count
    )
    texts = (
        with_document_key(docs)
        .join(candidate_keys, KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = staged(texts.join(candidate_nodes.drop("first"), "node"), "texts")
    find_edges = partial(
        _find_similarity_edges, texts=texts, similarity=similarity, tile_size=tile_size
    )

    sizes = texts.select("node", "n_shingles")
    roots = _find_roots(
        find_edges(_build_closest_leader_cells(leader_pairs).join(sizes, "node"))
    )
    components = staged(_with_component(sizes, roots), "components")
    cells = staged(_build_neighbourhood_cells(leader_pairs, components), "cells")
    component_edges = find_edges(
        _with_probes(_prune_candidates(cells, texts, similarity, tile_size))
    )
    components = components.drop("n_shingles")
    if component_edges.isEmpty():
        return components
    merged_components = _with_component(
        components.toDF("member", "node"), connected_components(component_edges)
    )
    return merged_components.select(F.col("member").alias("node"), "component")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, defaulting to the node's own id if it has no edges."""
    joined = nodes.join(
        allowing_skew_split(components.select("node", "component")), "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def _pair_with_bucket_leaders(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Pair each `node` with every `leader` of its buckets, including self-pairs, and count their `shared` buckets."""
    band_values = [
        F.substring("registers", band * _BAND_BYTES + 1, _BAND_BYTES)
        for band in range(num_bands)
    ]
    buckets = F.array(
        *(F.xxhash64(F.lit(band), value) for band, value in enumerate(band_values))
    )
    members = nodes.select("node", F.explode(buckets).alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    members = staged(
        members.join(disable_broadcast(allowing_skew_split(bucket_sizes)), "bucket"),
        "buckets",
    )
    # Centrality favours the original text of a group, which appears in all the large buckets its variants share.
    centrality = members.groupBy("node").agg(
        F.sum("count").alias("fellows"), F.collect_list("bucket").alias("buckets")
    )
    ranked = centrality.select(
        F.explode("buckets").alias("bucket"), F.struct("fellows", "node").alias("rank")
    )
    leaders = ranked.groupBy("bucket").agg(F.max("rank")["node"].alias("leader"))
    members_with_leader = members.join(allowing_skew_split(leaders), "bucket")
    return members_with_leader.groupBy("node", "leader").agg(
        F.count("*").alias("shared")
    )


def _build_closest_leader_cells(leader_pairs: DataFrame) -> DataFrame:
    """Assign each node to the cell of the leader it shares the most buckets with, using that leader as the probe."""
    closest_leader = F.max(F.struct("shared", "leader"))["leader"].alias("cell")
    assignments = (
        leader_pairs.filter("node != leader").groupBy("node").agg(closest_leader)
    )
    members = assignments.select(
        "cell", F.explode(F.array("node", "cell")).alias("node")
    ).distinct()
    return members.selectExpr(
        "cell", "node", "node AS component", "node = cell AS probes"
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Find roots in the forest of leader (`a`) to follower (`b`) edges. Pointer jumping halves the depth each pass."""
    pointers = edges.selectExpr("b AS node", "a AS component")
    num_updated = True
    while num_updated:
        jumps = pointers.join(pointers.toDF("component", "onward"), "component", "left")
        with releasing_shuffles(edges.sparkSession):
            jumps, (num_updated,) = materialize_with_metrics(
                jumps, "pointers", moved=F.count("onward")
            )
        pointers = jumps.selectExpr("node", "coalesce(onward, component) AS component")
    return pointers


def _build_neighbourhood_cells(
    leader_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Group the members of all buckets whose leaders belong to the same component into one cell."""
    leader_cells = components.selectExpr("node AS leader", "component AS cell")
    return (
        leader_pairs.join(leader_cells, "leader")
        .select("cell", "node")
        .distinct()
        .join(components, "node")
    )


def _prune_candidates(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Keep members that may match another component in their cell, flagging those that can be the `smaller` of a pair.

    Only cells that would need multiple rows of tiles are pruned. Two sets with Jaccard similarity t overlap in at
    least a fraction t of the larger and 2t / (1 + t) of the smaller. Shingles unique to one component cannot overlap.
    """
    component_weights = cells.groupBy("cell", "component").agg(
        F.sum(_node_weight()).alias("weight")
    )
    oversized_cells = component_weights.groupBy("cell").agg(
        (F.sum("weight") - F.max("weight") > tile_size).alias("is_crowded")
    )
    oversized_cells, oversized_count = stage_and_count(
        oversized_cells.filter("is_crowded"), "crowded"
    )
    if not oversized_count:
        return cells.withColumn("smaller", F.lit(True))
    cells = cells.join(
        broadcast_if_few_rows(oversized_cells, oversized_count), "cell", "left"
    )
    nodes = (
        cells.filter("is_crowded")
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    shareable_counts = _count_shareable_shingles(
        nodes.join(texts.select("node", "text"), "node"), similarity
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    max_overlap = F.when(F.col("is_crowded"), F.col("shareable")).otherwise(size)
    return (
        cells.join(shareable_counts, "node", "left")
        .filter(100 * max_overlap >= percent * size)
        .withColumn("smaller", (100 + percent) * max_overlap >= 2 * percent * size)
        .drop("is_crowded", "shareable")
    )


def _count_shareable_shingles(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the `shareable` shingles of each `node`: those that also occur in another component of `nodes`."""

    def to_block(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_sets(batch["text"], similarity.shingle_words)
        component_hashes = hash_columns(
            [shingles, np.repeat(batch["component"].to_numpy().view(np.uint64), sizes)]
        )
        hashes = np.concatenate([shingles, component_hashes])
        return {
            "nodes": [batch["node"].to_numpy()],
            "sizes": [sizes],
            "count": [len(hashes)],
            "hashes": pack(hashes),
        }

    def count_shareable(block: Block, counts: np.ndarray) -> Columns:
        total_counts, component_counts = np.split(counts, 2)
        return {
            "node": block["nodes"],
            "shareable": sum_runs(
                total_counts > component_counts, np.array(block["sizes"])
            ),
        }

    schema = "nodes array<long>, sizes array<long>, count long, hashes binary"
    blocks = assign_block_ids(
        map_texts(nodes, to_block, schema, _BLOCK_BYTES), "shingles"
    )
    return map_with_global_counts(
        blocks,
        compute_shard_count(blocks.agg(F.sum("count")).first()[0]),
        count_shareable,
        "node long, shareable long",
    )


def _with_probes(members: DataFrame) -> DataFrame:
    """Flag probe nodes. Any missing edge has an endpoint outside the cell's largest component, and a `smaller` one."""
    component_sizes = members.groupBy("cell", "component").agg(
        F.count("*").alias("nodes"), F.count_if("smaller").alias("small")
    )
    probe_strategies = component_sizes.groupBy("cell").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("largest"),
        (F.sum("small") < F.sum("nodes") - F.max("nodes")).alias("are_smaller_fewer"),
    )
    probe_expr = "if(are_smaller_fewer, smaller, component != largest) AS probes"
    members_with_strategy = members.join(allowing_skew_split(probe_strategies), "cell")
    return members_with_strategy.selectExpr(
        "cell", "node", "component", "n_shingles", probe_expr
    )


def _node_weight() -> Column:
    return F.col("n_shingles") + _NODE_WEIGHT


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Find edges (`a`, `b`) between components by comparing each probe node with all members of its `cell`.

    Each cell is partitioned into a grid of tiles. A member is a target in one column and, if `probes` is true, a
    probe in one row.
    """
    members = staged(members, "members")
    weight = _node_weight()
    grids = members.groupBy("cell").agg(
        F.bool_or("probes").alias("is_open"),
        num_splits(F.sum(F.when(F.col("probes"), weight)), tile_size).alias("height"),
        num_splits(F.sum(weight), tile_size).alias("width"),
    )
    grid_members = members.join(
        allowing_skew_split(grids.filter("is_open")), "cell"
    ).withColumns(
        {
            "own_y": F.when(F.col("probes"), hash_split_id("height", "node")),
            "own_x": hash_split_id("width", "node"),
        }
    )
    tiles = F.expr(
        """array_union(
        transform(sequence(0, height - 1), y -> named_struct('y', y, 'x', own_x)),
        if(probes, transform(sequence(0, width - 1), x -> named_struct('y', own_y, 'x', x)), array()))"""
    )
    tile_members = (
        grid_members.drop("n_shingles").join(texts, "node").select("*", F.inline(tiles))
    )
    tile_keys = ["cell", "y", "x"]
    tile_rows = tile_members.selectExpr(
        *tile_keys,
        "component",
        "y <=> own_y AS probes",
        "x = own_x AS is_target",
        *texts.columns,
    )
    return staged(
        map_groups(
            tile_rows,
            tile_keys,
            lambda tile: _Tile(tile, similarity).links(),
            "a long, b long",
        ),
        "links",
    )


class _Tile:
    """A group of nodes compared within a single task."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig) -> None:
        # A node stops being a target once it has probed. Two probe nodes can appear together in two tiles, each as
        # the target in one, so all tiles must process nodes in the same order to guarantee they are compared.
        rows = rows.sort_by("node")
        self._rows = rows
        self._similarity = similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._registers = np.frombuffer(
            b"".join(rows["registers"].to_pylist()), np.uint16
        ).reshape(len(rows), -1)

    def links(self) -> Columns:
        """Return a spanning forest of the similarity edges between this tile's components."""
        components = self._rows["component"].to_numpy().copy()
        is_target = self._rows["is_target"].to_numpy().copy()
        edges = {"a": [], "b": []}
        for node in np.flatnonzero(self._rows["probes"].to_numpy()):
            is_target[node] = False
            candidates = self._candidates(
                node, np.flatnonzero(is_target & (components != components[node]))
            )
            batch_size = _FIRST_VERIFIED
            while len(candidates):
                for matched_component in set(
                    components[self._confirmed(node, candidates[:batch_size])].tolist()
                ):
                    edges["a"].append(components[node])
                    edges["b"].append(matched_component)
                    components[components == matched_component] = components[node]
                candidates = candidates[batch_size:]
                batch_size = batch_size * _FIRST_VERIFIED
                candidates = candidates[components[candidates] != components[node]]
        return edges

    def _candidates(self, node: int, targets: np.ndarray) -> np.ndarray:
        """Filter targets by set size, band matches and estimated similarity, returning the highest estimates first."""
        size = self._sizes[node]
        sizes = self._sizes[targets]
        bands = self._registers.view(np.uint64)
        targets = targets[
            100 * np.minimum(size, sizes)
            >= self._similarity.percent * np.maximum(size, sizes)
        ]
        targets = targets[(bands[targets] == bands[node]).any(axis=1)]
        if not len(targets):
            return targets
        comparison = setsketch.RegisterComparison.of(
            self._registers[node], size, self._registers[targets], self._sizes[targets]
        )
        estimates = comparison.estimate()
        threshold = self._similarity.percent / 100
        log_likelihood_ratio = comparison.log_likelihood(
            threshold
        ) - comparison.log_likelihood(estimates)
        is_plausible = (
            (estimates >= threshold)
            | (log_likelihood_ratio >= math.log(self._similarity.miss_chance))
        )[:, 0]
        return targets[is_plausible][np.argsort(-estimates[is_plausible, 0])]

    def _confirmed(self, node: int, candidates: np.ndarray) -> np.ndarray:
        shingles, offsets = self._sets
        in_probe_set = np.zeros(len(shingles), bool)
        in_probe_set[shingles[offsets[node] : offsets[node + 1]]] = True
        sizes = self._sizes[candidates]
        overlap = sum_runs(
            in_probe_set[shingles[places(sizes, offsets[candidates])]], sizes
        )
        return candidates[
            100 * overlap
            >= self._similarity.percent * (self._sizes[node] + sizes - overlap)
        ]

    @cached_property
    def _sets(self) -> tuple[np.ndarray, np.ndarray]:
        """The full shingle sets, dictionary-encoded within the tile, and the start offset of each set."""
        shingles, sizes = shingle_sets(
            self._rows["text"].combine_chunks(), self._similarity.shingle_words
        )
        return np.unique(shingles, return_inverse=True)[1], lengths_to_offsets(sizes)
