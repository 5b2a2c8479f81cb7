"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells (Lu, Shen, Chen and Ooi, 2012).

Candidates are partitioned into cells by nearest pivot, and each cell is summarised by its radius. Neighbouring cells
form a region, which is split into strips of bounded size. Each query is assigned to its highest-scoring pivot. Then:

1. Each query searches one strip of its own region. Its k-th score there is a lower bound on its final k-th score.
2. A candidate at distance d from pivot p scores at most dot(q, p) + |q| d for query q (Ram and Gray, 2012). A query
   is therefore replicated only to regions with a cell that can reach its lower bound, and is compared only with
   candidates far enough from their pivot.

Pivots are computed from a bounded sample. They affect the amount of replication, never the result. Unclustered
vectors cannot be pruned and are compared in square tiles, which minimise replication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    places,
    run_starts,
)
from tillbook.llm.corpus import explode_split_ids, hash_split_id, num_splits, staged
from tillbook.llm.tasks import Columns, batch_to_columns, map_batches, map_cogroups

# Per-pivot statistics are collected to the driver and broadcast.
MAX_PIVOTS = 4096

_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 4
_MAX_SCORES_PER_BATCH = 2**21
# Allows for floating-point error in a bound, relative to the maximum possible score, so that ties are never pruned.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning settings for the search. They do not affect the result.

    Attributes:
        pivots: Number of cells. Defaults to twice the square root of the candidate count, capped at `MAX_PIVOTS`.
        group_rows: Number of queries processed together.
        strip_rows: Number of candidates a task compares those queries with, regardless of skew across cells.
    """

    pivots: int | None = None
    group_rows: int = 8192
    strip_rows: int = 8192

    def __post_init__(self) -> None:
        if self.pivots is not None and not 1 <= self.pivots <= MAX_PIVOTS:
            raise ValueError(f"pivots must be from 1 to {MAX_PIVOTS}")


def quantise(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Return up to `k` top candidates per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by smallest id.
    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately, while queries are deduplicated. Scores are exact, but are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Identical vectors tie for every query, so keep only their first k ids, plus one in case the query's id is skipped.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible_candidates = (
        _filter_valid_vectors(candidates)
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )
    candidates, cells = _assign_cells(
        staged(eligible_candidates, "vectors"), partitioning
    )
    regions = F.broadcast(queries.sparkSession.createDataFrame(cells.table()))
    candidates = candidates.join(regions, "cell").withColumn(
        "strip", F.col("first_strip") + hash_split_id("strips", "row")
    )

    assigned_queries = map_batches(
        _filter_valid_vectors(queries).distinct(),
        cells.find_homes,
        "vec_id long, vector array<long>, cell long",
    )
    queries = staged(
        assigned_queries.withColumn("row", F.monotonically_increasing_id()), "queries"
    ).join(regions, "cell")
    queries = queries.withColumn(
        "home", F.col("first_strip") + hash_split_id("strips", "row")
    )
    query_counts = queries.groupBy("region", "strips").count()
    partition_counts = query_counts.select(
        "region",
        num_splits(F.expr("count / strips"), partitioning.group_rows).alias("parts"),
    )
    initial_queries = queries.withColumns(
        {"strip": F.col("home"), "floor": F.lit(_INT64_INFO.min)}
    )
    initial_matches = staged(
        _search_tiles(initial_queries, candidates, partition_counts, k, skip_own_id),
        "neighbours",
    )

    lower_bounds = initial_matches.groupBy(F.col("query").alias("row")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, "row", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_INT64_INFO.min))
    )
    bounded_queries = staged(
        bounded_queries.select("row", "vec_id", "vector", "home", "floor"), "queries"
    )
    additional_matches = _search_tiles(
        *_route_queries(bounded_queries, candidates, cells, partitioning),
        k,
        skip_own_id,
    )

    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = (
        initial_matches.unionByName(additional_matches)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Cells:
    """Index of the non-empty cells: their `numbers`, `pivots`, `radii` and `regions`, and the `strips` per region."""

    numbers: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    regions: np.ndarray
    strips: np.ndarray

    def table(self) -> pa.Table:
        return pa.table({"cell": self.numbers, **self._describe(self.regions)})

    def find_homes(self, queries: pa.RecordBatch) -> Iterator[Columns]:
        for batch, vectors in self._slices(queries):
            yield batch_to_columns(batch) | {
                "cell": self.numbers[(vectors @ self.pivots.T).argmax(axis=1)]
            }

    def find_visits(self, queries: pa.RecordBatch) -> Iterator[Columns]:
        """Replicate each query once per region it still has to search."""
        for batch, vectors in self._slices(queries):
            rows, cells = np.nonzero(
                self._least_distances(batch, vectors) <= self.radii
            )
            rows, regions = np.divmod(
                np.unique(rows * len(self.strips) + self.regions[cells]),
                len(self.strips),
            )
            yield batch_to_columns(batch.take(rows)) | self._describe(regions)

    def find_needs(self, queries: pa.RecordBatch) -> Iterator[Columns]:
        """Yield, per cell, the minimum pivot distance at which a candidate can reach any query's lower bound."""
        for batch, vectors in self._slices(queries):
            yield {
                "cell": self.numbers,
                "least_distance": self._least_distances(batch, vectors).min(axis=0),
            }

    def _least_distances(
        self, batch: pa.RecordBatch, vectors: np.ndarray
    ) -> np.ndarray:
        lower_bounds = batch["floor"].to_numpy()
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        lower_bounds = np.where(lower_bounds == _INT64_INFO.min, -np.inf, lower_bounds)[
            :, np.newaxis
        ]
        tolerance = (
            _TOLERANCE * (np.linalg.norm(self.pivots, axis=1) + self.radii).max()
        )
        is_initial_strip = (
            lengths_to_offsets(self.strips)[self.regions]
            == batch["home"].to_numpy()[:, np.newaxis]
        )
        is_searched = is_initial_strip & (self.strips[self.regions] == 1)
        return np.where(
            is_searched,
            np.inf,
            (lower_bounds - vectors @ self.pivots.T) / norms - tolerance,
        )

    def _describe(self, regions: np.ndarray) -> Columns:
        return {
            "region": regions,
            "first_strip": lengths_to_offsets(self.strips)[regions],
            "strips": self.strips[regions],
        }

    def _slices(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        return _vector_slices(queries, self.pivots) if len(self.pivots) else iter(())


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to `dim` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))), np.int64)
    matrix[lengths_to_run_ids(lengths), places(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _row_slices(matrix: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    """Split the rows into contiguous chunks small enough to score in one batch."""
    return np.array_split(
        matrix,
        min(
            math.ceil(len(matrix) * scores_per_row / _MAX_SCORES_PER_BATCH), len(matrix)
        )
        or 1,
    )


def _vector_slices(
    batch: pa.RecordBatch, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for chunk in map(batch.take, _row_slices(np.arange(len(batch)), len(pivots))):
        yield chunk, _to_matrix(chunk["vector"], pivots.shape[1]).astype(np.float64)


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


def _choose_pivots(candidates: DataFrame, count: int, dim: int) -> np.ndarray:
    """Compute pivots by running a few k-means iterations on a sample of the candidates."""
    sample = (
        candidates.orderBy(F.xxhash64("vec_id"))
        .limit(count * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    points = _to_matrix(sample["vector"], dim).astype(np.float64)
    pivots = points[:count]
    for _ in range(_KMEANS_ITERATIONS if len(points) else 0):
        cells = np.concatenate(
            [
                _find_nearest_pivots(chunk, pivots)
                for chunk in _row_slices(points, len(pivots))
            ]
        )
        starts = run_starts(np.sort(cells))
        pivots = (
            np.add.reduceat(points[np.argsort(cells)], starts)
            / np.diff(starts, append=len(cells))[:, np.newaxis]
        )
    return pivots


def _assign_cells(
    candidates: DataFrame, partitioning: Partitioning
) -> tuple[DataFrame, _Cells]:
    """Stage the candidates with their `cell`, pivot `distance` and a unique `row` id, and build the cell index."""
    count, dim = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    pivots = _choose_pivots(
        candidates,
        partitioning.pivots or min(2 * math.isqrt(count), MAX_PIVOTS),
        dim or 0,
    )

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk, vectors in _vector_slices(batch, pivots):
            cells = _find_nearest_pivots(vectors, pivots)
            yield batch_to_columns(chunk) | {
                "cell": cells,
                "distance": np.linalg.norm(vectors - pivots[cells], axis=1),
            }

    assigned = map_batches(
        candidates,
        assign_batch,
        "vec_id long, vector array<long>, cell long, distance double",
    )
    assigned = staged(
        assigned.withColumn("row", F.monotonically_increasing_id()), "cells"
    )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, counts, radii = (column.to_numpy() for column in cell_stats.columns)
    regions = _form_regions(pivots[cell_ids], counts, partitioning.strip_rows)
    strip_counts = np.ceil(
        np.bincount(regions, counts) / partitioning.strip_rows
    ).astype(np.int64)
    return assigned, _Cells(cell_ids, pivots[cell_ids], radii, regions, strip_counts)


def _form_regions(
    pivots: np.ndarray, counts: np.ndarray, strip_rows: int
) -> np.ndarray:
    """Seed each region with the largest unassigned cell, then greedily add the nearest ones while they fit a strip."""
    regions = np.full(len(counts), -1)
    squared_norms = (pivots**2).sum(axis=1)
    for seed in np.argsort(-counts, kind="stable"):
        cell = seed
        region = regions.max() + 1
        row_count = 0
        squared_distances = np.full(len(counts), np.inf)
        while regions[cell] < 0 and (
            cell == seed or row_count + counts[cell] <= strip_rows
        ):
            regions[cell], row_count = region, row_count + counts[cell]
            squared_distances = np.minimum(
                squared_distances,
                squared_norms + squared_norms[cell] - 2 * pivots @ pivots[cell],
            )
            cell = np.where(regions < 0, squared_distances, np.inf).argmin()
    return regions


def _route_queries(
    queries: DataFrame, candidates: DataFrame, cells: _Cells, partitioning: Partitioning
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the queries replicated per `strip` left to search, the unpruned candidates and each region's `parts`."""
    schema = f"{queries.schema.toDDL()}, region long, first_strip long, strips long"
    region_queries = staged(map_batches(queries, cells.find_visits, schema), "visits")
    partition_counts = region_queries.groupBy("region").agg(
        num_splits(F.count("*"), partitioning.group_rows).alias("parts")
    )
    strip_queries = region_queries.withColumn(
        "strip", explode_split_ids("strips")
    ).withColumn("strip", F.expr("first_strip + strip"))
    min_distances = map_batches(
        queries, cells.find_needs, "cell long, least_distance double"
    )
    min_distances = min_distances.groupBy("cell").agg(
        F.min("least_distance").alias("least_distance")
    )
    eligible_candidates = candidates.join(F.broadcast(min_distances), "cell").filter(
        "distance >= least_distance"
    )
    return strip_queries.filter("strip != home"), eligible_candidates, partition_counts


def _search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    partition_counts: DataFrame,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Find the top k per tile, salting a strip's queries into `parts` groups and replicating its candidates to each."""
    partition_counts = F.broadcast(partition_counts)
    columns = ["strip", "part", "vec_id", "vector"]
    salted_queries = queries.join(partition_counts, "region").withColumn(
        "part", hash_split_id("parts", "row", "strip")
    )
    replicated_candidates = candidates.join(partition_counts, "region").withColumn(
        "part", explode_split_ids("parts")
    )
    search_tile = partial(_compute_top_k, k, skip_own_id)
    schema = "query_id long, query long, vec_id long, score long"
    return map_cogroups(
        salted_queries.select(*columns, "row", "floor"),
        replicated_candidates.select(*columns),
        columns[:2],
        search_tile,
        schema,
    )


def _compute_top_k(
    k: int, skip_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> Columns:
    """Return the top `k` candidates for each query, excluding scores below its lower bound (`floor`)."""
    if not (len(queries) and len(candidates)):
        return {"query_id": [], "query": [], "vec_id": [], "score": []}
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    lower_bounds = queries["floor"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    dim = pc.max(pc.list_value_length(candidates["vector"])).as_py()
    query_matrix, candidate_matrix = _cast_for_exact_matmul(
        _to_matrix(queries["vector"], dim), _to_matrix(candidates["vector"], dim)
    )
    results = []
    for rows in _row_slices(np.arange(len(queries)), len(candidate_ids)):
        scores = (
            (query_matrix[rows] @ candidate_matrix.T)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        is_eligible = (
            (query_ids[rows, np.newaxis] != candidate_ids) | (not skip_own_id)
        ) & (scores >= lower_bounds[rows, np.newaxis])
        scores[~is_eligible] = _INT64_INFO.min
        kth_score = np.partition(scores, -min(k, len(candidate_ids)), axis=1)[
            :, [-min(k, len(candidate_ids))]
        ]
        is_better = scores > kth_score
        is_tied = (scores == kth_score) & is_eligible
        remaining_slots = k - is_better.sum(axis=1, keepdims=True)
        top_indices = np.nonzero(
            is_better
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
        )
        results.append(
            (rows[top_indices[0]], candidate_ids[top_indices[1]], scores[top_indices])
        )
    query_indices, top_ids, top_scores = map(np.concatenate, zip(*results))
    rows = queries["row"].take(query_indices)
    return {
        "query_id": query_ids[query_indices],
        "query": rows,
        "vec_id": top_ids,
        "score": top_scores,
    }


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to the fastest dtype that computes their row inner products without rounding or overflow."""
    bound = math.prod(
        np.linalg.norm(matrix.astype(np.float64), axis=1).max() for matrix in matrices
    )
    dtype = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
    return [matrix.astype(dtype) for matrix in matrices]
