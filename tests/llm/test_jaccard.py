import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    replace_words,
    with_clashing_columns,
    reference_split_words,
)
from tests.sample import sort_rows, values
from tillbook.llm import corpus as shared
from tillbook.llm import jaccard, token_groups
from tillbook.llm.jaccard import JaccardJoin, count_shared_tokens


def brute_force_components(
    rows: list[tuple], percent: int, width: int
) -> tuple[list[tuple], list[tuple]]:
    """Compute each row's connected component and degree by comparing all pairs."""
    shingle_sets = [
        (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
        for words in (reference_split_words(text) for _, text in rows)
    ]
    labels, degrees = list(range(len(rows))), Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [n for (n, _), other in zip(rows, labels) if other == label and n is not None]
        for label in labels
    ]
    doc_sizes = [
        (doc_id, len(shingles)) for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    components = sort_rows(
        (*row, min(ids, default=None)) for row, ids in zip(doc_sizes, member_ids)
    )
    return components, sort_rows((*row, degrees[i]) for i, row in enumerate(doc_sizes))


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near-threshold duplicates, a transitive chain, a widely shared passage, short texts and edge cases."""
    rng = random.Random(1)
    texts = [
        replace_words(random_text(1, 150), rng.randint(1, 4), seed)
        for seed in range(90)
    ]
    texts += [
        " ".join(random_text(2, 500).split()[start : start + 100])
        for start in range(0, 400, 7)
    ]
    texts += [
        f"{random_text(3, 100)} {random_text(100 + seed, rng.randint(4, 20))}"
        for seed in range(60)
    ]
    texts += [random_text(4, 60)] * 100 + [
        random_text(seed, 80) for seed in range(200, 230)
    ]
    texts += [
        random_text(5, 103),
        random_text(5, 88),
        random_text(6, 103),
        random_text(6, 87),
        "a a a a a a",
        "A a a a",
    ]
    texts += ["One two", "one\tTWO ", "two one", "É", "é"]
    rng.shuffle(texts)
    edge_cases = edge_case_rows()
    return [
        *enumerate(texts, -5),
        *edge_cases,
        (9100, replace_words(edge_cases[4][1], 300, 1)),
        (None, edge_cases[6][1]),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("percent", "width", "is_scattered"), [(85, 4, False), (75, 5, True)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, percent, width, is_scattered
):
    if is_scattered:
        # Force nearly every set into a singleton group, so links must be found through the token-group matrix.
        monkeypatch.setattr(token_groups, "_LIKENESS", 1.2)
        monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
    rows = make_near_duplicate_rows()
    join = JaccardJoin.of(
        with_clashing_columns(corpus(spark, rows)), percent, width, tile_size=9000
    )
    assert (
        values(join.components()),
        values(join.link_counts()),
    ) == brute_force_components(rows, percent, width)


def test_shared_passage_adds_no_candidate_groups_and_near_duplicates_skip_pairwise_comparison(
    spark, monkeypatch
):
    pairs = [
        replace_words(
            f"{random_text(3, 40)} {random_text(100 + seed // 2, 160)}", 1, seed
        )
        for seed in range(300)
    ]
    near_duplicates = [
        *(replace_words(random_text(1, 150), 2, seed) for seed in range(500)),
        random_text(1, 150),
    ]
    singletons = [
        f"{random_text(3, 40)} {random_text(900 + seed, 20)}" for seed in range(100)
    ]
    join = JaccardJoin.of(
        corpus(spark, enumerate(pairs + near_duplicates + singletons)),
        percent=85,
        shingle_words=4,
    )
    assert Counter(size for (size,) in values(join.matrix.groups, "rank.members")) == {
        2: 150,
        501: 1,
    }
    assert join.openings.filter(~F.col("is_own")).isEmpty()

    probe_counts = []
    original_map_cogroups = jaccard.map_cogroups

    def spy_map_cogroups(probe_df, *args):
        probe_counts.append(probe_df.count())
        return original_map_cogroups(probe_df, *args)

    monkeypatch.setattr(jaccard, "map_cogroups", spy_map_cogroups)
    expected = [
        *(doc_id // 2 * 2 for doc_id in range(300)),
        *[300] * 501,
        *range(801, 901),
    ]
    assert values(join.components(), "doc_id", "component_id") == list(
        enumerate(expected)
    ) and probe_counts == [0]


def test_large_group_members_do_not_probe_tokens_shared_with_singleton(
    spark, monkeypatch
):
    members_df = spark.range(301).selectExpr(
        "id AS node",
        "id DIV 300 AS group",
        "50L AS n_shingles",
        "50L AS shareable",
        "sequence(1L, 50L) AS tokens",
    )
    rank = F.struct(F.count("*").alias("members"), "group").alias("rank")
    groups_df = members_df.groupBy("group").agg(
        rank, F.lit(50).alias("smallest"), F.lit(50).alias("largest")
    )
    group_tokens_df = members_df.select(
        F.explode("tokens").alias("token"), "group"
    ).distinct()
    staged_dfs = {}
    monkeypatch.setattr(
        token_groups,
        "staged",
        lambda df, name: staged_dfs.setdefault(name, shared.staged(df, name)),
    )
    candidates_df = token_groups.TokenGroupMatrix(
        85, members_df, groups_df, group_tokens_df
    ).openings()
    assert values(candidates_df.filter(~F.col("is_own")), "node", "group") == [(300, 0)]
    assert values(staged_dfs["queries"], "node") == [(300,)]


def test_shared_token_counts_are_exact_for_rare_and_frequent_tokens(monkeypatch):
    monkeypatch.setattr(jaccard, "_DENSE_SHINGLES", 7)
    rng = random.Random(1)
    sides = [
        [
            {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(200))}
            for _ in range(n)
        ]
        for n in (60, 45)
    ]
    arrays = [
        (
            np.array([token for tokens in side for token in tokens]),
            np.array(list(map(len, side))),
        )
        for side in sides
    ]
    assert count_shared_tokens(*arrays[0], *arrays[1]).tolist() == [
        [len(a & b) for b in sides[1]] for a in sides[0]
    ]


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin.of(corpus(spark, [])).components().isEmpty()
