import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_clashing_columns
from tests.sample import create_df, values
from tillbook.llm import neighbours
from tillbook.llm.neighbours import Partitioning, quantise, top_inner_products

SMALL_TASKS = Partitioning(pivots=12, group_rows=8, strip_rows=100)


def vectors(spark, rows):
    return with_clashing_columns(
        create_df(spark, "vec_id long, vector array<long>", rows)
    )


def make_clustered_vectors(
    num_vectors: int, num_clusters: int = 6
) -> list[tuple[int, list[int]]]:
    rng = random.Random(1)
    return [
        (
            vec_id,
            [
                rng.randint(-3, 3) + 200 * (axis == vec_id % num_clusters)
                for axis in range(num_clusters)
            ],
        )
        for vec_id in range(num_vectors)
    ]


def brute_force_neighbours(queries, candidates, k, skip_own_id=True):
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(v))
            for vec_id, v in rows
            if vec_id is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in set(filter_valid_rows(queries)):
        eligible = [
            row
            for row in filter_valid_rows(candidates)
            if row[0] != query_id or not skip_own_id
        ]
        scored = sorted(
            (-min(sum(map(math.prod, zip(query, v))), 2**63 - 1), vec_id)
            for vec_id, v in eligible
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_results_match_brute_force_with_skew_ties_and_edge_cases(spark):
    edge_cases = [
        (700, None),
        (707, [1, None]),
        (None, [9] * 6),
        (714, [0] * 6),
        (721, []),
        (728, [5, -900]),
        (735, [1] * 9),
    ]
    rows = [
        *make_clustered_vectors(300),
        *((vec_id, [90, 90, 0, 0, 0, 0]) for vec_id in range(300, 450)),
        *edge_cases,
        *make_clustered_vectors(8),
    ]
    queries = [row for row in rows if row[0] is None or row[0] % 7 == 0]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 5, partitioning=SMALL_TASKS
    )
    assert values(result_df) == brute_force_neighbours(queries, rows, 5)


@pytest.fixture
def copies(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of query and candidate rows shuffled in each of the two search stages."""
    row_counts = []
    map_cogroups = neighbours.map_cogroups

    def spy_map_cogroups(queries_df, candidates_df, *args):
        row_counts.append((queries_df.count(), candidates_df.count()))
        return map_cogroups(queries_df, candidates_df, *args)

    monkeypatch.setattr(neighbours, "map_cogroups", spy_map_cogroups)
    return row_counts


def test_prunes_candidates_from_other_well_separated_clusters(spark, copies):
    rows = make_clustered_vectors(600)
    queries = [row for row in rows[:48] if row[0] % 6 < 3]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 3, True, SMALL_TASKS
    )
    assert values(result_df) == brute_force_neighbours(queries, rows, 3) and copies == [
        (24, 300),
        (0, 0),
    ]


def test_prunes_noisy_high_dimensional_clusters_with_exact_results(spark, copies):
    rng = np.random.default_rng(1)
    num_vectors = 20_000
    points = rng.normal(size=(100, 64))[
        rng.integers(100, size=num_vectors)
    ] + rng.normal(0, 0.4, (num_vectors, 64))
    points = np.floor(64 * points).astype(np.int64)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(num_vectors), "vector": list(points)})
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        20,
        partitioning=Partitioning(None, 256, 1024),
    )

    expected = []
    for query_id in range(0, num_vectors, 20):
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert values(result_df) == expected
    # Without pruning, every query would be replicated to 20 candidate strips and every candidate to 4 query groups.
    queries_shuffled, candidates_shuffled = map(sum, zip(*copies))
    assert (
        queries_shuffled < 20 * (num_vectors // 20) / 10
        and candidates_shuffled < 4 * num_vectors / 2
    )


@pytest.mark.parametrize("scale", [2**29, 2**40])
def test_scores_beyond_double_precision_are_exact_and_large_k_returns_all_candidates(
    spark, scale
):
    rows = [(1, [scale + 1, 1]), (2, [scale, 3]), (3, [scale, 2]), (4, [0, 1])]
    result_df = top_inner_products(
        vectors(spark, rows), vectors(spark, rows), 20, skip_own_id=False
    )
    assert values(result_df) == brute_force_neighbours(
        rows, rows, 20, skip_own_id=False
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = vectors(spark, make_clustered_vectors(3))
    empty_df = vectors(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 2).isEmpty()
        and top_inner_products(empty_df, vectors_df, 2).isEmpty()
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        [0.5, -0.01, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    quantised_df = create_df(spark, "embedding array<float>", zip(rows)).select(
        quantise(F.col("embedding"), 64)
    )
    assert [vector for (vector,) in quantised_df.collect()] == [
        [32, -1, 63],
        [],
        *[None] * 5,
    ]
