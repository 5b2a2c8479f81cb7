"""Exact Jaccard similarity self-join on documents' word shingles, using a token-group matrix.

Identical shingle sets are first deduplicated into one node. The matrix (`token_groups`) then prunes at two levels:

1. The coarsest group consists of all other nodes. A node's overlap with their union is its number of non-exclusive
   shingles, which filters out most of a corpus before any shingle sets are stored.
2. The remaining nodes are grouped by similarity, and each node probes the groups its bound does not rule out.

Probing a group compares full sets in tiles of bounded size, without emitting the matching pairs. For connected
components, a node is first compared with the group's most central member, which connects a large group of
near-duplicates with one comparison per node. It is then compared only with members of other components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    places,
    run_starts,
    sum_runs,
)
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    broadcast_if_few_rows,
    explode_split_ids,
    with_document_key,
    hash_split_id,
    num_splits,
    releasing_shuffles,
    staged,
    stage_and_count,
)
from tillbook.llm.packed import (
    SHARDED_RECORDS_SCHEMA,
    partition_by_hash,
    build_records,
    compute_shard_count,
    unpack,
)
from tillbook.llm.tasks import (
    BATCH_BYTES,
    Columns,
    batch_to_columns,
    map_cogroups,
    map_groups,
    map_texts,
)
from tillbook.llm.token_groups import (
    SIGNATURE_SIZE,
    TokenGroupMatrix,
    passes_size_filter,
    minhash_signatures,
)
from tillbook.llm.tokens import shingle_sets
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import allowing_skew_split, disable_broadcast
from tillbook.sources.scratch import materialize_with_metrics

# 32 bits of a shingle hash are enough within a shard, because collisions only loosen the bound.
_SHINGLE_OWNER_DTYPE = np.dtype([("shingle", np.uint32), ("node", np.int64)])
_PARTIAL_COUNT_DTYPE = np.dtype([("node", np.int64), ("count", np.uint32)])
_MULTIPLE_NODES = 0
# Per-node overhead added to the shingle count, which limits the number of short texts in a tile.
_NODE_WEIGHT = 256
# Group members are probed in bands of similar size. This is the number of bands per doubling of size.
_BANDS_PER_DOUBLING = 16
# Shingles shared by over _DENSE_PAIRS pairs in a tile are counted by matrix multiplication, _DENSE_SHINGLES at a time.
_DENSE_PAIRS = 256
_DENSE_SHINGLES = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join that links documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    A text with fewer words than the shingle size has one shingle. A text without words has none and matches nothing.
    Duplicate rows are treated as separate documents.

    Attributes:
        rows: Each row's `doc_id`, `node` and `n_shingles`.
        nodes: Each distinct non-empty shingle set, with its `first` row and its number of `copies`.
        matrix: The token-group matrix of the nodes that may have a match.
        openings: The groups that each of those nodes must probe.
        tile_size: The number of shingles on each side of a tile. Bounds task memory and does not affect the result.
    """

    rows: DataFrame
    nodes: DataFrame
    matrix: TokenGroupMatrix
    openings: DataFrame
    tile_size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        percent: int = 75,
        shingle_words: int = 5,
        tile_size: int = 2**18,
    ) -> Self:
        if not (0 < percent <= 100 and shingle_words > 0):
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )
        texts = with_document_key(docs)
        schema = f"{KEY_SCHEMA}, doc_id long, node long, n_shingles long"
        rows = map_texts(texts, partial(_assign_node_ids, shingle_words), schema)
        rows, (shingle_count,) = materialize_with_metrics(
            rows, "rows", shingles=F.sum("n_shingles")
        )

        first_row = F.min(F.struct(*KEY, "doc_id")).alias("first")
        nodes = (
            rows.filter("n_shingles > 0")
            .groupBy("node", "n_shingles")
            .agg(first_row, F.count("*").alias("copies"))
        )
        exclusive_counts = _count_exclusive_shingles(
            texts.select("text"), shingle_words, compute_shard_count(shingle_count or 0)
        )
        max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        nodes = staged(
            nodes.join(exclusive_counts, "node", "left")
            .withColumn("shareable", max_overlap)
            .drop("private"),
            "nodes",
        )

        candidates = nodes.filter(
            100 * F.col("shareable") >= percent * F.col("n_shingles")
        )
        candidates = candidates.select(
            "first.doc", "first.version", "node", "copies", "shareable"
        )
        candidate_texts = (
            texts.drop("doc_id")
            .join(broadcast_if_few_rows(*stage_and_count(candidates, "hopeful")), KEY)
            .drop(*KEY)
        )
        schema = "node long, copies long, shareable long, n_shingles long, tokens array<long>, signature array<long>"
        sets = map_texts(
            candidate_texts.dropDuplicates(["node"]),
            partial(_build_shingle_sets, shingle_words),
            schema,
        )
        matrix = TokenGroupMatrix.of(staged(sets, "sets"), percent)
        return cls(
            rows, nodes, matrix, staged(matrix.openings(), "openings"), tile_size
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

        `component_id` is null only if every `doc_id` in the component is null.
        """
        members = self.matrix.members
        pivots = staged(
            members.groupBy("group").agg(F.max("centrality")["node"].alias("head")),
            "heads",
        )
        initial = _with_component(
            members.select("node", "group"), self._links_with(pivots)
        )
        initial = staged(
            initial.withColumn("standing", F.struct("component_size", "component")),
            "components",
        )
        pivot_components = pivots.join(
            initial.selectExpr("node AS head", "component AS main"), "head"
        )
        labels = initial.join(allowing_skew_split(pivot_components), "group")
        labels = labels.select(
            "node", "component", "standing", F.expr("component = main").alias("is_main")
        )

        # Within a group either endpoint could find an edge, so only the one in the smaller component probes.
        probe_filter = F.expr("standing < highest OR NOT is_own AND standing > lowest")
        cross_edges = self._open(
            staged(labels, "places"),
            probe_filter,
            _find_spanning_edges,
            "a long, b long",
        )
        merged = _with_component(
            initial.selectExpr("node AS member", "component AS node"), cross_edges
        )

        labels = self.nodes.join(
            merged.selectExpr("member AS node", "component"), "node", "left"
        )
        labels = staged(
            labels.selectExpr(
                "node", "first.doc_id", "coalesce(component, node) AS component"
            ),
            "places",
        )
        component_ids = labels.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        node_components = labels.join(
            allowing_skew_split(component_ids), "component"
        ).select("node", "component_id")
        return self._for_each_row(node_components, "component_id", F.col("doc_id"))

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `n_links`, the number of other rows it matches.

        Unlike `components`, this requires a pairwise comparison of all distinct near-duplicates of a text.
        """
        labels = self.matrix.members.selectExpr(
            "node", "node AS component", "0 AS standing", "true AS is_main"
        )
        counts = self._open(
            labels, F.lit(True), _count_linked_rows, "node long, n_links long"
        )
        duplicate_counts = self.nodes.selectExpr("node", "copies - 1 AS n_links")
        totals = (
            counts.unionByName(duplicate_counts)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return self._for_each_row(totals, "n_links", F.lit(0))

    def _for_each_row(
        self, node_results: DataFrame, name: str, empty_default: Column
    ) -> DataFrame:
        rows = self.rows.select("doc_id", "n_shingles", "node")
        non_empty_rows = rows.filter("n_shingles > 0").join(
            disable_broadcast(allowing_skew_split(node_results)), "node"
        )
        return non_empty_rows.unionByName(
            rows.filter("n_shingles = 0").withColumn(name, empty_default)
        ).drop("node")

    def _links_with(self, pivots: DataFrame) -> DataFrame:
        """Return an edge (`a`, `b`) for each node that matches the pivot (`head`) of a `group` it probes."""
        sets = self.matrix.members.select("node", "tokens")
        pivot_sets = sets.toDF("head", "head_tokens").join(pivots, "head")
        pairs = (
            sets.join(self.openings, "node")
            .join(disable_broadcast(pivot_sets), "group")
            .filter("node != head")
        )
        overlap = F.size(F.array_intersect("tokens", "head_tokens")).cast("long")
        is_linked = _is_similar(
            overlap, F.size("tokens"), F.size("head_tokens"), self.matrix.percent
        )
        return pairs.filter(is_linked).selectExpr("node AS a", "head AS b")

    def _open(
        self,
        labels: DataFrame,
        probe_filter: Column,
        aggregate: Callable[[pa.Table, pa.Table, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Compare each probing node with the relevant bands of group members and aggregate the matches per tile.

        Args:
            labels: Each `node` with its `component`, that component's rank (`standing`), and whether it is the
                main component of the node's group (`is_main`).
            probe_filter: Predicate on the probing node's `standing` and a band's `lowest` and `highest` ranks.
            aggregate: Called with a tile's queries, its members, and their boolean match matrix.
            schema: The output schema of `aggregate`.
        """
        band_keys = ["group", "is_main", "size_band"]
        weight = F.col("n_shingles") + _NODE_WEIGHT
        size_cols = {
            "weight": weight,
            "size_band": F.floor(F.log2("n_shingles") * _BANDS_PER_DOUBLING),
        }
        members = (
            self.matrix.members.select("node", "group", "n_shingles")
            .withColumns(size_cols)
            .join(labels, "node")
        )
        band_stats = members.groupBy(*band_keys).agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.min("standing").alias("lowest"),
            F.max("standing").alias("highest"),
            num_splits(F.sum("weight"), self.tile_size).alias("width"),
        )
        queries = (
            self.openings.join(
                members.select("node", "component", "standing", "weight"), "node"
            )
            .join(allowing_skew_split(band_stats), "group")
            .filter(passes_size_filter() & probe_filter)
        )
        queries = staged(
            queries.select(
                *band_keys, "node", "component", "is_own", "weight", "width"
            ),
            "queries",
        )
        height = num_splits(F.sum("weight"), self.tile_size).alias("height")
        grids = allowing_skew_split(queries.groupBy(*band_keys, "width").agg(height))

        def assign_tiles(
            df: DataFrame, y: Column, x: Column, *extra_cols: str
        ) -> DataFrame:
            sets = self.matrix.members.select("node", "copies", "tokens")
            columns = [*band_keys, "node", "component", "copies", "tokens", *extra_cols]
            tiles = (
                df.join(grids, band_keys)
                .join(sets, "node")
                .select(*columns, y.alias("y"), x.alias("x"))
            )
            # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
            return tiles.toDF(*tiles.columns)

        def compare_tile(asking: pa.Table, offered: pa.Table, percent: int) -> Columns:
            (first, first_sizes), (second, second_sizes) = _flatten_token_sets(
                asking
            ), _flatten_token_sets(offered)
            overlap = count_shared_tokens(first, first_sizes, second, second_sizes)
            return aggregate(
                asking,
                offered,
                _is_similar(overlap, first_sizes[:, np.newaxis], second_sizes, percent),
            )

        query_tiles = assign_tiles(
            queries.drop("width"),
            hash_split_id("height", "node"),
            explode_split_ids("width"),
            "is_own",
        )
        member_tiles = assign_tiles(
            members, explode_split_ids("height"), hash_split_id("width", "node")
        )
        return map_cogroups(
            query_tiles,
            member_tiles,
            [*band_keys, "y", "x"],
            partial(compare_tile, percent=self.matrix.percent),
            schema,
        )


def count_shared_tokens(
    first: np.ndarray,
    first_sizes: np.ndarray,
    second: np.ndarray,
    second_sizes: np.ndarray,
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two flattened collections of token sets."""
    tokens, token_ids = np.unique(np.concatenate([first, second]), return_inverse=True)
    (first, second), shape = np.split(token_ids, [len(first)]), (
        len(first_sizes),
        len(second_sizes),
    )
    rows = lengths_to_run_ids(first_sizes)
    cols = lengths_to_run_ids(second_sizes)
    second_freqs = np.bincount(second, minlength=len(tokens))
    is_dense = np.bincount(first, minlength=len(tokens)) * second_freqs > _DENSE_PAIRS

    fanout = np.where(is_dense, 0, second_freqs)[first]
    pair_cols = cols[np.argsort(second)][
        places(fanout, lengths_to_offsets(second_freqs)[first])
    ]
    overlap = np.bincount(
        np.repeat(rows, fanout) * shape[1] + pair_cols, minlength=shape[0] * shape[1]
    ).reshape(shape)

    def build_incidence(
        set_ids: np.ndarray, token_cols: np.ndarray, height: int
    ) -> np.ndarray:
        matrix = np.zeros((height, width), np.float32)
        in_chunk = (token_cols >= 0) & (token_cols < width)
        matrix[set_ids[in_chunk], token_cols[in_chunk]] = 1
        return matrix

    dense_ids = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _DENSE_SHINGLES):
        width, shifted = min(is_dense.sum() - start, _DENSE_SHINGLES), dense_ids - start
        product = (
            build_incidence(rows, shifted[first], shape[0])
            @ build_incidence(cols, shifted[second], shape[1]).T
        )
        overlap += product.astype(np.int64)
    return overlap


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size: T, other_size: T, percent: int
) -> T:
    return 100 * overlap >= percent * (size + (other_size - overlap))


def _assign_node_ids(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = shingle_sets(batch["text"], shingle_words)
    return batch_to_columns(batch) | {
        "node": sum_runs(shingles, sizes).view(np.int64),
        "n_shingles": sizes,
    }


def _build_shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = shingle_sets(batch["text"], shingle_words)
    signature = to_list_array(
        minhash_signatures(shingles, sizes).ravel(), np.full(len(sizes), SIGNATURE_SIZE)
    )
    tokens = to_list_array(shingles.view(np.int64), sizes)
    return batch_to_columns(batch) | {
        "n_shingles": sizes,
        "tokens": tokens,
        "signature": signature,
    }


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, shards: int
) -> DataFrame:
    """Return a lower bound (`private`) on the number of shingles exclusive to each `node`.

    Shingles are deduplicated within each batch before the shuffle.
    """

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_sets(batch["text"], shingle_words)
        shingles, owners = _resolve_shingle_owners(
            shingles, np.repeat(sum_runs(shingles, sizes).view(np.int64), sizes)
        )
        return partition_by_hash(
            build_records(_SHINGLE_OWNER_DTYPE, shingles, owners),
            shingles >> np.uint64(32),
            shards,
        )

    def count_per_node(shard: pa.Table) -> Columns:
        records = unpack(shard["records"], _SHINGLE_OWNER_DTYPE)
        _, owners = _resolve_shingle_owners(
            records["shingle"].copy(), records["node"].copy()
        )
        nodes, counts = np.unique(owners[owners != _MULTIPLE_NODES], return_counts=True)
        return partition_by_hash(
            build_records(_PARTIAL_COUNT_DTYPE, nodes, counts),
            nodes.view(np.uint64),
            shards,
        )

    def sum_partial_counts(shard: pa.Table) -> Columns:
        records = unpack(shard["records"], _PARTIAL_COUNT_DTYPE)
        nodes, inverse = np.unique(records["node"], return_inverse=True)
        return {
            "node": nodes,
            "private": np.bincount(inverse, records["count"]).astype(np.int64),
        }

    partial_counts = map_groups(
        map_texts(texts, partition_shingles, SHARDED_RECORDS_SCHEMA, BATCH_BYTES // 2),
        ["shard"],
        count_per_node,
        SHARDED_RECORDS_SCHEMA,
    )
    return map_groups(
        partial_counts, ["shard"], sum_partial_counts, "node long, private long"
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with the node that contains it, or `_MULTIPLE_NODES` if several do.

    Preserves input order, which keeps each node's shingles together so that the records compress well.
    """
    order = np.argsort(shingles)
    shingle_starts = run_starts(shingles[order])
    node_starts = run_starts(nodes[order])
    is_first = np.zeros(len(order), bool)
    is_first[order[shingle_starts]] = True
    owner_conflicts = node_starts[~is_first[order[node_starts]]]
    owners = nodes.copy()
    owners[
        order[shingle_starts[np.searchsorted(shingle_starts, owner_conflicts) - 1]]
    ] = _MULTIPLE_NODES
    return shingles[is_first], owners[is_first]


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each `node`'s connected `component` and `component_size` in the graph defined by `edges`."""
    edges, edge_count = stage_and_count(edges, "links")
    singleton_defaults = {
        "component": F.col("node"),
        "component_size": F.lit(1).cast("long"),
    }
    if not edge_count:
        return nodes.withColumns(singleton_defaults)
    with releasing_shuffles(nodes.sparkSession):
        labels = nodes.join(
            allowing_skew_split(connected_components(edges)), "node", "left"
        )
    return labels.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )


def _flatten_token_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(table["tokens"]).to_numpy(),
        pc.list_value_length(table["tokens"]).to_numpy(),
    )


def _find_spanning_edges(
    asking: pa.Table, offered: pa.Table, is_linked: np.ndarray
) -> Columns:
    """Use union-find to reduce a tile's matches to a minimal set of component edges with the same connectivity."""
    labels = np.concatenate(
        [side["component"].to_numpy() for side in (asking, offered)]
    )
    components, inverse = np.unique(labels, return_inverse=True)
    rows, cols = np.nonzero(is_linked)
    edges = np.array([inverse[rows], inverse[len(asking) + cols]])
    roots = np.arange(len(components))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"a": components[non_roots], "b": components[roots[non_roots]]}


def _count_linked_rows(
    asking: pa.Table, offered: pa.Table, is_linked: np.ndarray
) -> Columns:
    """Count the matching rows for each node in a tile. Pairs within a group are compared twice but counted once."""
    (query_nodes, query_copies), (member_nodes, member_copies) = (
        (side["node"].to_numpy(), side["copies"].to_numpy())
        for side in (asking, offered)
    )
    mask = is_linked & (
        ~asking["is_own"].to_numpy()[:, np.newaxis]
        | (query_nodes[:, np.newaxis] < member_nodes)
    )
    return {
        "node": np.append(query_nodes, member_nodes),
        "n_links": np.append(mask @ member_copies, query_copies @ mask),
    }
