import itertools
import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.sample import create_df, sort_rows, values
from tillbook.llm.edit_distance import bounded_edit_distance
from tillbook.llm.lines import (
    LineMatching,
    _candidates,
    _aggregate_distinct_lines,
    remove_repeated_lines,
    find_similar_lines,
)
from tillbook.llm.queries import line_deduplication

ALPHABET = "abé𝄞"


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_edit_distances(pairs: list[tuple[str, str]]) -> list[int]:
    """Compute Levenshtein distances in DuckDB. It counts bytes, so multibyte characters are mapped to ASCII first."""
    to_ascii = str.maketrans("é𝄞", "EG")
    table = pa.table(
        [[text.translate(to_ascii) for text in side] for side in zip(*pairs)],
        ["a", "b"],
    )
    return [
        distance
        for (distance,) in duckdb.from_arrow(table)
        .select("levenshtein(a, b)")
        .fetchall()
    ]


def test_bounded_edit_distance_matches_levenshtein_up_to_bound(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 2, 5, 12, 150])))
        for _ in range(1500)
    ]
    pairs = [
        (
            apply_random_edits(text, rng.randint(0, 4), rng),
            apply_random_edits(text, rng.randint(0, 4), rng),
        )
        for text in texts
    ]
    bounds = [0, 1, 2, 5]
    result_df = create_df(spark, "a string, b string", [*pairs, ("a", None)]).select(
        *(bounded_edit_distance(F.col("a"), F.col("b"), bound) for bound in bounds)
    )
    expected = [
        tuple(min(distance, bound + 1) for bound in bounds)
        for distance in reference_edit_distances(pairs)
    ]
    assert list(map(tuple, result_df.collect())) == [*expected, (None,) * len(bounds)]


@pytest.mark.parametrize(
    "matching",
    [LineMatching(), LineMatching(max_edits=3, min_length=8, crowd=2, tile_lines=5)],
)
def test_similar_lines_and_deduplication_match_brute_force(spark, matching):
    rng = random.Random(2)
    originals = [
        "".join(rng.choices("abcdefgh é", k=length))
        for length in (9, 20, 21, 22, 23, 40, 41, 130)
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randint(0, 4), rng)
        for _ in range(300)
    ]
    lines += [
        f"a fixed start that many lines have in common: {rng.randrange(3000)}"
        for _ in range(150)
    ]
    rng.shuffle(lines)
    docs_df = corpus(
        spark,
        {
            doc_id: "\n".join(batch)
            for doc_id, batch in enumerate(itertools.batched(lines, 9))
        },
    )

    long_lines = [
        line for line in dict.fromkeys(lines) if len(line) >= matching.min_length
    ]
    pairs = list(itertools.combinations(long_lines, 2))
    matches = [
        (*pair, distance)
        for pair, distance in zip(pairs, reference_edit_distances(pairs))
        if distance <= matching.max_edits
    ]
    assert values(
        find_similar_lines(docs_df, matching), "earlier_line", "line", "distance"
    ) == sorted(matches)

    near_duplicates = {later for _, later, _ in matches}
    actual = values(
        remove_repeated_lines(docs_df, matching), "doc_id", "text", "n_near"
    )
    remaining = [line for _, text, _ in actual if text for line in text.split("\n")]
    assert remaining == [
        line for line in dict.fromkeys(lines) if line not in near_duplicates
    ]
    assert sum(n_near for *_, n_near in actual) == len(near_duplicates) > 100


def test_candidate_pairs_are_bounded_for_templated_lines(spark):
    rng, matching = random.Random(3), LineMatching()
    templates = {
        "Your order number is {}": 2000,
        "Thank you. Parcel {} has left our warehouse today.": 12_000,
    }
    lines = [
        text.format(rng.randrange(10**9, 10**10))
        for text, count in templates.items()
        for _ in range(count)
    ]
    docs_df = corpus(
        spark,
        enumerate(
            apply_random_edits(line, i % 50 == 0, rng) for i, line in enumerate(lines)
        ),
    )
    later_df, earlier_df, same_tile = _candidates(
        docs_df, _aggregate_distinct_lines(docs_df, matching), matching
    )
    join_condition = "cell = earlier_cell AND tile = earlier_tile AND seeks_indexed = earlier_is_indexed"
    pairs_df = later_df.join(
        earlier_df, F.expr(f"{join_condition} AND earlier_first < first")
    )
    counts = values(
        pairs_df.groupBy(F.length("line") > 40).agg(F.count("*"), F.count_if(same_tile))
    )
    for (_, num_joined, num_compared), count in zip(
        counts, templates.values(), strict=True
    ):
        # Two partitioning passes assign a line to at most 25 cells, and it joins at most `matching.crowd` lines in each.
        assert (
            num_joined < 25 * matching.crowd / 2 * count
            and num_compared < 2 * matching.crowd * count
        )


def test_deduplication_matches_short_lines_exactly_and_preserves_blank_lines_and_edge_case_rows(
    spark, tmp_path
):
    long_line = random_text(1, 20_000)
    mistyped = f"{long_line[:-9]}#{long_line[-9:]}"
    rows = [
        (1, f"Menu\n\n{long_line}\n\nMenu"),
        (2, f"Menus\n\n{mistyped}\nMenu\n"),
        *edge_case_rows(),
    ]
    with_clashing_columns(corpus(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = line_deduplication(spark, str(tmp_path))
    actual = values(result_df, "doc_id", "text", "n_lines", "n_near", "removed_lines")
    assert actual[1:3] == [
        (1, f"Menu\n\n{long_line}\n", 5, 0, [4]),
        (2, "Menus\n\n", 5, 1, [2, 3]),
    ]
    assert [row[:2] for row in actual if not row[4]] == sort_rows(edge_case_rows())


def test_empty_corpus_returns_no_rows_and_plans_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch
):
    plans = []
    original_parquet = type(spark.range(1).write).parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", record_plan_and_write)
    assert remove_repeated_lines(corpus(spark, [])).isEmpty()
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
