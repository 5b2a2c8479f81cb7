import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    with_clashing_columns,
    reference_split_words,
)
from tests.sample import sort_rows, values
from tillbook.llm.mixing import (
    Mixture,
    MixtureConfig,
    Schedule,
    compute_capped_targets,
    permute,
)
from tillbook.llm.queries import mixture_usage

RECIPE = MixtureConfig(volume=1.5, max_epochs=2, block_words=16, shard_blocks=25)
WEIGHTS = {"hot": 1, "rare": 5, "é": 2, None: 1}


def make_traceable_documents() -> list[tuple]:
    """Build documents in which each word encodes its document ID and position."""
    sources = [
        "hot",
        "hot",
        "hot",
        "hot",
        "é",
        "é",
        "é",
        None,
        None,
        "rare",
        "unwanted",
    ]
    return [
        (
            n,
            " \n".join(f"{n}:{pos}" for pos in range(n * 7 % 53)),
            sources[n % len(sources)],
        )
        for n in range(220)
    ]


def test_excess_from_capped_sources_is_redistributed_within_caps():
    assert compute_capped_targets([10, 25, 65, 100, 0], [3, 1, 2, 1, 9], RECIPE) == [
        20,
        50,
        130,
        100,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 2, 2], RECIPE) == [
        Fraction(450 * weight, 7) for weight in (3, 2, 2)
    ]
    assert compute_capped_targets([10, 90], [1, 0], RECIPE) == [20, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(count):
    first, second = (
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 16 or (first != second).mean() > 0.7


def test_source_counts_are_sampled_per_shard_and_sum_to_quotas():
    schedule = Schedule(
        np.array([16_000, 16_000, 0, 1_000]), np.array([24_000, 8_000, 0, 50]), RECIPE
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert counts.sum(axis=0).tolist() == [1500, 500, 0, 4] and counts.sum(
        axis=1
    ).tolist() == [25] * 80 + [4]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 1 < counts[:-1, 0].std() < 5
    large_schedule = Schedule(
        np.array([10**13, 10**13]), np.array([2 * 10**13, 10**13]), MixtureConfig()
    )
    assert large_schedule.source_counts(large_schedule.shards // 3)[
        1
    ] / 4096 == pytest.approx([2 / 3, 1 / 3], abs=0.05)


def test_blocks_documents_and_usage_are_consistent_and_meet_targets(spark):
    rows = make_traceable_documents()
    mixture = Mixture.of(corpus(spark, rows), WEIGHTS, RECIPE)
    blocks = mixture.blocks().collect()
    usage = mixture.usage().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in mixture.documents().collect() for word in row.text.split()
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in usage})

    assert sorted(block.shard * 25 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(block.n_words == len(block.text.split()) <= 16 for block in blocks)
    for source, size, target in {
        (row.source, row.source_size, row.target) for row in usage
    }:
        counts = [
            word_counts[word]
            for _, text, name in rows
            if name == source
            for word in text.split()
        ]
        assert (len(counts), sum(counts)) == (size, math.floor(target)) and (
            target > 0
        ) == (source in WEIGHTS)
        assert max(counts) - min(counts) <= 1 and max(counts) <= 2
        assert (
            sum(block.n_words < 16 for block in blocks if block.source == source) <= 2
        )


def test_mixture_usage_matches_greedy_per_word_allocation(spark, tmp_path):
    rows = make_traceable_documents()
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter(source for _, text, source in rows for _ in text.split())
    weights = dict(zip(["hot", "rare", "unwanted", "é", None], [3, 1, 2, 3, 1]))
    expected = Counter()
    for _ in range(sizes.total() * 3 // 2):
        sources_below_cap = (
            source for source in weights if expected[source] < 2 * sizes[source]
        )
        expected[
            min(
                sources_below_cap, key=lambda source: expected[source] / weights[source]
            )
        ] += 1
    actual = Counter()
    for row in mixture_usage(spark, str(tmp_path)).collect():
        assert row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        actual[row.source] += row.taken
    assert dict(actual) == pytest.approx(dict(expected), abs=2)


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs_df = corpus(spark, make_traceable_documents())
    reseeded_config = MixtureConfig(1.5, 2, 16, 25, seed=1)
    usage = values(Mixture.of(docs_df, WEIGHTS, RECIPE).usage())
    assert (
        values(Mixture.of(docs_df.repartition(5, "text"), WEIGHTS, RECIPE).usage())
        == usage
    )
    assert values(Mixture.of(docs_df, WEIGHTS, reseeded_config).usage()) != usage


def test_non_blank_edge_case_rows_are_preserved_and_sources_are_sorted_by_code_point(
    spark,
):
    source_names = ["b", None, "𝄞", "", "￿", "B"]
    seen_sources = []
    rows = [
        (*row, source_names[(row[0] or 0) % len(source_names)])
        for row in edge_case_rows()
    ]
    docs_df = with_clashing_columns(corpus(spark, rows))
    mixture = Mixture.of(
        docs_df,
        lambda sources: seen_sources.extend(sources) or [1] * len(sources),
        MixtureConfig(volume=2),
    )
    assert seen_sources == ["", "B", "b", "￿", "𝄞", None]
    assert values(mixture.usage(), "doc_id", "taken") == sort_rows(
        (n, 2 * len(reference_split_words(text))) for n, text, _ in rows
    )
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs_df.columns
    assert values(mixed_df, "doc_id", "text", "source") == sort_rows(
        row for row in rows * 2 if reference_split_words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    mixture = Mixture.of(corpus(spark, rows), {"a": 1})
    assert (
        values(mixture.usage()) == [(1, "a", 0, 0, 0, 0)] * len(rows)
        and mixture.documents().isEmpty()
    )
