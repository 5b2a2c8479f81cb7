"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.sample import create_df, sort_rows, values
from tillbook.llm import corpus as shared
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillbook.llm.wordlists import NUMBER_WORDS, UNITS

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market with {1} and then {5} rides home, while {6} runs for {3} {4} "
    "along the river. How much further than {0} does {1} travel in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "3", "12", "miles", "Tom", "Ann"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Which planet has the most moons?"),
    (3, "Why not?"),
    (4, None),
    (5, ""),
]


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


def embed_passage(seed: int, passage: str) -> str:
    return f"{random_text(seed, 40)} {passage} {random_text(seed + 5000, 40)}"


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_copies_and_consistent_substitutions_without_false_positives(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_LONGS", 1)
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", "!! \n"),
        3: QUESTION_TEMPLATE.format("Éric", "Mei", "2.5", "forty", "km", "Éric", "Mei"),
        4: ORIGINAL_QUESTION.lower().replace("12", "1,200"),
        5: "which planet has the most moons",
        6: QUESTION_TEMPLATE.format("Bob", "Bob", "7", "7", "km", "Sue", "Kay"),
        7: " ".join(ORIGINAL_QUESTION.split()[:10]),
        8: "Why not? Which planet has the most rings? Tom Ann 3 12 miles Tom Ann 3 12 miles",
    }
    docs = corpus(
        spark,
        {
            doc_id: embed_passage(doc_id, passage)
            for doc_id, passage in passages.items()
        },
    )
    assert values(
        find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS)),
        "doc_id",
        "item_id",
        "coverage",
        "reparameterised",
    ) == [
        (1, 1, 1, False),
        (2, 1, 1, False),
        (3, 1, 1, True),
        (4, 1, 1, True),
        (5, 2, 1, False),
    ]


def test_matched_terms_equal_brute_force_ngram_search(spark):
    rng = random.Random(1)
    items = {
        item_id: random_text(100 + item_id, rng.randint(9, 60)).split()
        for item_id in range(12)
    }
    texts = {}
    for doc_id in range(80):
        item, starts = rng.choice(list(items.values())), rng.sample(range(30), 2)
        texts[doc_id] = " ".join(
            embed_passage(200 + doc_id, " ".join(item[i : i + rng.randint(5, 16)]))
            for i in starts
        )
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            starts = [
                i
                for i in range(len(item) - 7)
                if f" {' '.join(item[i : i + 8])} " in text
            ]
            n_matched = len({i + offset for i in starts for offset in range(8)})
            if n_matched >= 13 or n_matched >= 0.6 * len(item):
                expected.append((doc_id, item_id, n_matched))
    leaks_df = find_leaks(
        corpus(spark, texts),
        benchmark(spark, [(n, " ".join(item)) for n, item in items.items()]),
    )
    assert (
        values(leaks_df, "doc_id", "item_id", "matched_terms") == expected
        and len(expected) > 15
    )


def test_multiword_substitutions_match_symmetrically_and_short_items_require_full_match(
    spark,
):
    template = "{0} has {2} apples and {1} gives him {3} more. How many apples does {0} have now?"
    param_sets = [
        ("Tom", "Ann", "3", "5"),
        ("Tom", "Ann", "twenty-five", "thirty-two"),
        ("John Smith", "Mary Jane", "3", "5"),
        ("Marie-Claire Dupont", "Ann", "one hundred and five", "2 1/2"),
    ]
    questions = {
        item_id: template.format(*params) for item_id, params in enumerate(param_sets)
    }
    short_items = {10: "Define photosynthesis briefly.", 11: "Why not?"}
    docs = {
        doc_id: embed_passage(doc_id, text)
        for doc_id, text in (questions | short_items).items()
    } | {12: "why not"}
    leaks_df = find_leaks(
        corpus(spark, docs), benchmark(spark, list((questions | short_items).items()))
    )
    expected = [
        (doc_id, item_id, 1, doc_id != item_id)
        for doc_id in questions
        for item_id in questions
    ]
    actual = values(leaks_df, "doc_id", "item_id", "coverage", "reparameterised")
    assert actual == [*expected, (10, 10, 1, False), (12, 11, 1, False)]


def reference_matched_terms(text: str, item: str) -> int:
    """Count matched item terms by checking every n-gram of the item at every position in the text."""

    def tokenize(source: str, merge_adjacent: bool) -> list[tuple[str, str, list[int]]]:
        slots = []
        for pos, term in enumerate(re.findall(r"\w+", source)):
            is_number = term.isdigit() or term in NUMBER_WORDS
            kind = (
                "number"
                if is_number
                else "unit" if term in UNITS else "name" if term.istitle() else ""
            )
            prev = (
                slots.pop()
                if merge_adjacent
                and kind in ("number", "name")
                and slots[-1][0] == kind
                else ("", "", [])
            )
            slots.append((kind, f"{prev[1]} {term.lower()}", [*prev[2], pos]))
        return slots

    def get_match_keys(window: list[tuple]) -> set[tuple]:
        masked_windows = [
            tuple(kind if kind in masked_kinds else value for kind, value, _ in window)
            for masked_kinds in ([], ["number", "unit"], ["number", "unit", "name"])
            if 2 * sum(kind in masked_kinds for kind, *_ in window) <= len(window)
        ]
        return set(masked_windows)

    matched_positions = set()
    for merge_adjacent in (False, True):
        tokenized = tokenize(text, merge_adjacent), tokenize(item, merge_adjacent)
        doc_windows, item_windows = (
            [slots[pos : pos + 8] for pos in range(len(slots) - 7)]
            for slots in tokenized
        )
        positions_by_key, matches_by_offset = defaultdict(set), defaultdict(list)
        for pos, window in enumerate(doc_windows):
            for key in get_match_keys(window):
                positions_by_key[key].add(pos)
        for start, window in enumerate(item_windows):
            for pos in set().union(
                *(positions_by_key[key] for key in get_match_keys(window))
            ):
                matches_by_offset[pos - start].append(
                    list(zip(window, doc_windows[pos]))
                )
        for windows in matches_by_offset.values():
            substitutions = {
                (item_slot[1], doc_slot[1])
                for window in windows
                for item_slot, doc_slot in window
                if item_slot[0]
            }
            is_consistent = all(
                len(set(side)) >= 0.75 * len(substitutions)
                for side in zip(*substitutions)
            )
            valid_windows = (
                w
                for w in windows
                if is_consistent
                or all(item_slot[1] == doc_slot[1] for item_slot, doc_slot in w)
            )
            matched_positions |= {
                i
                for window in valid_windows
                for item_slot, _ in window
                for i in item_slot[2]
            }
    return len(matched_positions)


def test_reparameterised_items_match_reference_implementation(spark):
    rng = random.Random(3)
    names = ["Tom", "Mei", "John Smith", "Mary Jane Lee", "Ann"]
    numbers = ["3", "250", "twenty-five", "two hundred six"]
    choices = [names, names, numbers, numbers, ["km", "miles", "euros"]]

    def render(template: list[str | int], consistent: bool = True) -> str:
        slot_values = list(map(rng.choice, choices))
        get_value = (
            slot_values.__getitem__
            if consistent
            else lambda slot: rng.choice(choices[slot])
        )
        return " ".join(
            get_value(part) if isinstance(part, int) else part for part in template
        )

    templates = [
        [
            part
            for i in range(7)
            for part in (
                random_text(100 * seed + i, rng.randint(2, 5)),
                rng.randrange(5),
            )
        ]
        for seed in range(1, 7)
    ]
    items = dict(enumerate(map(render, templates)))
    texts = {
        n: embed_passage(
            900 + n, render(rng.choice(templates)[: rng.randint(4, 20)], n % 4 > 0)
        )
        for n in range(80)
    }
    match_counts = (
        (n, item_id, reference_matched_terms(texts[n], items[item_id]))
        for n in texts
        for item_id in items
    )
    expected = [
        row
        for row in match_counts
        if row[2] >= min(13, 0.6 * len(re.findall(r"\w+", items[row[1]])))
    ]
    leaks_df = find_leaks(corpus(spark, texts), benchmark(spark, list(items.items())))
    assert (
        values(leaks_df, "doc_id", "item_id", "matched_terms") == expected
        and 30 < len(expected) < 75
    )


def test_keeps_edge_case_rows_and_matches_at_any_offset_but_not_across_documents(spark):
    split_item_rows = [(1, "which planet has"), (2, "the most moons")]
    rows = [
        *split_item_rows,
        *edge_case_rows(),
        (3, f"{random_text(3, 50_000)} {ORIGINAL_QUESTION}"),
        (9011, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows).coalesce(1)
    )
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, (None, ORIGINAL_QUESTION)])
    flags = values(
        flag_contaminated(docs, benchmark_df), "contaminated", "doc_id", "n_items"
    )
    assert len(flags) == len(rows) and flags[-4:] == [
        (False, 9011, 0),
        (True, None, 2),
        (True, 3, 2),
        (True, 9011, 2),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and values(
        clean_df, "doc_id", "text"
    ) == sort_rows(rows[:-3])


def test_shared_preamble_is_aligned_once_across_documents(spark):
    preamble = random_text(1, 14)
    items = [
        (item_id, f"{preamble} item {random_text(100 + item_id, 20)}")
        for item_id in range(200)
    ]
    texts = {
        n: f"{random_text(1000 + n, n % 50)} {preamble} text {random_text(2000 + n, 9)}"
        for n in range(300)
    }
    docs = corpus(spark, texts | {300: embed_passage(300, items[7][1])})
    benchmark_df = benchmark(spark, items)
    hits_df, leaks_df = decontamination._search(docs, benchmark_df, MatchConfig())
    assert hits_df.select(
        "pattern"
    ).distinct().count() == 2 and leaks_df.count() == 2 * len(items)
    flags = values(
        flag_contaminated(docs, benchmark_df), "doc_id", "n_items", "matched_terms"
    )
    assert flags == [*((doc_id, 200, 14) for doc_id in texts), (300, 200, 35)]


def test_same_windows_at_different_relative_offsets_are_aligned_separately(spark):
    def make_text(name_a: str, filler: str, name_b: str) -> str:
        return f"{random_text(1, 4)} {name_a} {random_text(2, 4)} {filler} {random_text(3, 4)} {name_b} {random_text(4, 4)}"

    docs = corpus(
        spark,
        {
            1: make_text("Bob", "later", "Sue"),
            2: make_text("Bob", "rather later", "Sue"),
        },
    )
    leaks_df = find_leaks(
        docs, benchmark(spark, [(1, make_text("Tom", "meanwhile", "Tom"))])
    )
    assert values(leaks_df, "doc_id", "matched_terms") == [(2, 18)]


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert values(
        flag_contaminated(corpus(spark, {1: ORIGINAL_QUESTION}), benchmark(spark, []))
    ) == [(1, False, 0, 0, 0, False)]
    assert flag_contaminated(
        corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
