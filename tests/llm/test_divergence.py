import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_rows, with_clashing_columns
from tests.sample import create_df, values
from tillbook.llm.divergence import (
    CubePartitioning,
    TermProfiles,
    compute_smoothed_frequencies,
)

COLUMNS = "lang string, source string, text string"
SMALL_BLOCKS = CubePartitioning(groups=3, text_bytes=300)


def make_synthetic_rows() -> list[tuple]:
    """Generate skewed sources with different vocabularies, plus languages with no retained terms or a single source."""
    rng = random.Random(1)
    words = [
        a + b for a in ("ba", "Dé", "É", "￿", "𝄞") for b in ("", "x", "Yz", " ", "ß")
    ]
    sources = ["hot"] * 5 + [None, "", "B", "a", "é", "￿", "𝄞", "s7", "s8", "s9"]
    rows = []
    for source in rng.choices(sources, k=150):
        source_vocab = [
            *words[sources.index(source) :],
            f"rare{chr(97 + len(rows) % 26)}",
        ]
        text = rng.choice([" ", "_", "1", "@[`{\x7f"]).join(
            rng.choices(source_vocab, k=rng.randrange(12))
        )
        rows.append((rng.choice(["en", "en", None, ""]), source, text))
    rows += [("en", "silent", "123"), *[("en", "twin", "ba bax")] * 3]
    return [*rows, ("xx", "a", "once"), ("xx", "b", None), *[("yy", "alone", "ba")] * 3]


def reference_audit(rows: list[tuple], top: int) -> tuple[list[tuple], list[tuple]]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def get_smoothed_freqs(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] for term in vocab) + len(vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def rank_by_score(group: tuple, scores: dict[str, int]) -> list[tuple]:
        sorted_scores = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*group, *entry, rank) for rank, entry in enumerate(sorted_scores, 1)]

    pairs, terms = [], []
    for lang, source_counts in term_counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= 3]
        baseline = get_smoothed_freqs(sum(source_counts.values(), Counter()), vocab)
        freqs = {
            source: get_smoothed_freqs(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in freqs.items():
            divergences = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in freqs.items()
                if other != source
            }
            term_scores = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocab
                if source_counts[source][t] and p[t] > baseline[t]
            }
            pairs += rank_by_score((lang, source), divergences)
            terms += rank_by_score((lang, source), term_scores)[:top]
    return sorted(pairs), sorted(terms)


def build_term_profiles(
    spark, rows: list[tuple], partitioning: CubePartitioning
) -> TermProfiles:
    docs = with_clashing_columns(create_df(spark, COLUMNS, rows).repartition(3))
    return TermProfiles.of(
        docs.withColumns(
            dict.fromkeys(["bytes", "member", "language", "id"], F.lit(0))
        ),
        3,
        partitioning,
    )


def test_divergences_and_terms_match_reference_with_edge_case_rows(spark):
    rows = make_synthetic_rows() + [("en", "odd", text) for _, text in edge_case_rows()]
    profiles = build_term_profiles(spark, rows, CubePartitioning())
    pairs, terms = reference_audit(rows, top=6)
    assert (
        values(profiles.divergences()) == pairs
        and values(profiles.distinctive_terms(top=6)) == terms
    )
    assert ("xx", "a", "b", 0, 1) in pairs and ("en", "silent") in {
        pair[:2] for pair in pairs
    }


def test_small_cells_hold_at_most_two_group_blocks_and_match_reference(spark):
    profiles = build_term_profiles(spark, make_synthetic_rows(), SMALL_BLOCKS)
    assert (
        values(profiles.divergences()),
        values(profiles.distinctive_terms(3)),
    ) == reference_audit(make_synthetic_rows(), top=3)
    english_group = profiles.groups.filter("lang = 'en'").first()
    replicas = (
        profiles.cells().filter(F.col("language") == english_group.language).collect()
    )
    rows_per_cell = Counter(
        (row.first_block, row.second_block, row.term_block) for row in replicas
    )
    assert (
        max(rows_per_cell.values()) == 2 * SMALL_BLOCKS.groups
        and english_group.term_blocks > 3
    )
    replicas_per_slice = Counter((row.member, row.term_block) for row in replicas)
    assert set(replicas_per_slice.values()) == {
        -(-english_group.n_groups // SMALL_BLOCKS.groups)
    }


def test_smoothed_frequencies_are_exact_for_large_counts():
    counts = [0, 1, 10**10, 3 * 10**14 - 1]
    total = 9 * 10**14 + 7
    n_terms = 10**9
    expected = [1 + 10**9 * (count + 1) // (total + n_terms) for count in counts]
    assert (
        compute_smoothed_frequencies(np.array(counts), total, n_terms).tolist()
        == expected
    )


def test_empty_corpus_has_no_groups(spark):
    profiles = TermProfiles.of(create_df(spark, COLUMNS, []))
    assert profiles.divergences().isEmpty() and profiles.distinctive_terms().isEmpty()
