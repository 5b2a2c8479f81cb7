"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sample import create_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "doc version row size key digest node cell line score kept block offset draw number a.b".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé xa yo zü ña".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is very unlikely to recur with a different seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def corpus(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame from an ID-to-text mapping or (doc_id, text[, source]) tuples."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return create_df(
        spark, "doc_id long, text string, source string", rows
    ).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, whitespace-free and very long texts, a duplicate row, a reused ID and a null ID."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "x" * 70_000,
        random_text(-first_id, 30_000),
        "É é 𝄞 \x00 漢字",
    ]
    duplicate_row = (first_id + 10, random_text(first_id + 1, 30))
    shared_id = first_id + 11
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (shared_id, random_text(first_id + 2, 30)),
        (shared_id, random_text(first_id + 3, 31)),
        (None, random_text(first_id + 4, 32)),
    ]


def reference_split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()
