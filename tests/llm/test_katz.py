import functools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    reference_split_words,
)
from tests.sample import sort_rows, values
from tillbook.llm import katz
from tillbook.llm.katz import KatzModel, Partitioning, good_turing_discounts
from tillbook.llm.queries import language_model_scores

END_TOKEN = None
ONE_WAVE = Partitioning(waves=1)


def generate_markov_text(seed: int, num_words: int = 40) -> str:
    """Generate text from a first-order Markov chain over words."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = (
            (word_id * 7 + int(rng.paretovariate(0.7))) % 900
            if rng.random() < 0.7
            else 0
        )
        words.append(f"W{word_id}")
    return " ".join(words)


TRAINING_ROWS = [
    *((seed, generate_markov_text(seed)) for seed in range(150)),
    *[(200, "always the same")] * 8,
    (201, None),
]


class ReferenceKatz:
    """In-memory reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        self.kinds = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )

    def events(self, text):
        tokens = [END_TOKEN, *reference_split_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def discounted(self, context, count):
        n_1, n_count, n_next, n_6 = (
            self.kinds[len(context), n] for n in (1, count, count + 1, 6)
        )
        if count > 5 or 6 * n_6 >= n_1:
            return count
        ratio = ((count + 1) * n_next / n_count / count - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return count * ratio if 0 < ratio < 1 else count

    def probability(self, context, token):
        counts = self.followers.get(context)
        if not counts:
            return self.probability(context[1:], token)
        discounted_counts = {
            next_token: self.discounted(context, count)
            for next_token, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        if token in counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass / (len(counts) + 1)
        unseen_mass = 1 - sum(
            self.probability(context[1:], next_token) for next_token in counts
        )
        return backoff_mass * self.probability(context[1:], token) / unseen_mass


@pytest.mark.parametrize(("order", "ngrams_per_shard"), [(1, 1000), (2, 1000), (4, 48)])
def test_token_scores_match_reference(
    spark, tmp_path, monkeypatch, order, ngrams_per_shard
):
    monkeypatch.setattr("tillbook.llm.vocabulary.COMMON_WORDS", 20)
    rows = [
        *TRAINING_ROWS[-12:],
        (300, generate_markov_text(300)),
        (301, "always W0 unheard of the same"),
        (None, "W0"),
    ]
    KatzModel.train(
        corpus(spark, TRAINING_ROWS),
        str(tmp_path),
        order,
        Partitioning(ngrams_per_shard, waves=2),
    )
    scored_df = KatzModel.read(spark, str(tmp_path)).score(
        corpus(spark, rows), per_token=True
    )
    reference = ReferenceKatz([text for _, text in TRAINING_ROWS], order)
    reference.probability = functools.cache(reference.probability)
    for (_, text), (*_, score, token_scores) in zip(
        sort_rows(rows), values(scored_df), strict=True
    ):
        assert token_scores == pytest.approx(
            [
                math.log10(reference.probability(*event))
                for event in reference.events(text)
            ]
        )
        assert score == pytest.approx(sum(token_scores))


def test_language_model_scores_match_trigram_reference(spark, tmp_path):
    corpus(spark, TRAINING_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    scored = values(
        language_model_scores(spark, str(tmp_path)), "doc_id", "held_out", "score"
    )
    texts = dict(TRAINING_ROWS)
    reference = ReferenceKatz(
        [texts[doc_id] for doc_id, held_out, _ in scored if not held_out], order=3
    )
    reference.probability = functools.cache(reference.probability)
    assert len(scored) == len(TRAINING_ROWS)
    for doc_id, _, score in scored:
        token_scores = [
            math.log10(reference.probability(*event))
            for event in reference.events(texts[doc_id])
        ]
        assert score == pytest.approx(sum(token_scores))


def test_conditional_probabilities_sum_to_one_and_depend_on_word_order(spark, tmp_path):
    model = KatzModel.train(corpus(spark, TRAINING_ROWS), str(tmp_path), 3, ONE_WAVE)
    vocabulary = sorted(
        {
            word.decode()
            for _, text in TRAINING_ROWS
            for word in reference_split_words(text)
        }
    )
    contexts = ["", "w0", "w0 w0", "w0 w1", "always the", "same w1", "unheard"]
    rows = [
        (context_id, f"{context} {word}")
        for context_id, context in enumerate(contexts)
        for word in [*vocabulary, ""]
    ]
    rows += [
        (100 + context_id, f"{context} unheard")
        for context_id, context in enumerate(contexts)
    ]
    held_out_text = generate_markov_text(999, 400)
    rows += [(200, held_out_text), (201, " ".join(reversed(held_out_text.split())))]
    scored = values(
        model.score(corpus(spark, rows), per_token=True),
        "doc_id",
        "token_scores",
        "score",
        "base_score",
    )

    totals = Counter()
    for doc_id, token_scores, *_ in scored[:-2]:
        is_unknown, context_id = divmod(doc_id, 100)
        weight = model.summary.distinct_tokens + 1 if is_unknown else 1
        totals[context_id] += (
            weight * 10 ** token_scores[len(contexts[context_id].split())]
        )
    assert list(totals.values()) == pytest.approx([1] * len(contexts), abs=1e-12)
    (*_, forward_score, base_score), (*_, reversed_score, _) = scored[-2:]
    assert forward_score > base_score > reversed_score


def test_frequent_phrase_does_not_cause_shard_skew(spark, tmp_path, monkeypatch):
    texts = {
        n: " ".join(
            f"the same old {word} {word}s {word}ed"
            for word in random_text(n, 20).split()
        )
        for n in range(300)
    }
    skew_ratios = []

    def record_skew(map_func):
        def wrapper(df, *args):
            sizes = [
                size
                for _, size in values(
                    df.groupBy("shard").agg(F.sum(F.length("records")))
                )
                if size
            ]
            skew_ratios.append(max(sizes, default=0) * len(sizes) / (sum(sizes) or 1))
            return map_func(df, *args)

        return wrapper

    for name in ("map_groups", "map_cogroups"):
        monkeypatch.setattr(katz, name, record_skew(getattr(katz, name)))
    model = KatzModel.train(
        corpus(spark, texts), str(tmp_path), 3, Partitioning(2000, waves=1)
    )
    oov_texts = {
        1000 + n: random_text(1000 + n, 120).replace(" ", "q ") for n in range(300)
    }
    assert model.score(corpus(spark, texts | oov_texts)).count() == 600
    # A shard holding every occurrence of one word from the phrase would exceed three times the mean shard size.
    assert model.summary.shards > 18 and len(skew_ratios) == 7 and max(skew_ratios) < 2


def test_edge_case_rows_are_fully_counted_and_scored(spark, tmp_path):
    rows = sort_rows(edge_case_rows())
    docs_df = with_clashing_columns(corpus(spark, rows))
    model = KatzModel.train(
        docs_df.filter("doc_id % 2 = 0"), str(tmp_path), 3, ONE_WAVE
    )
    counts = Counter(
        token
        for n, text in rows
        if n and n % 2 == 0
        for token in [*reference_split_words(text), END_TOKEN]
    )
    assert (model.summary.tokens, model.summary.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*reference_split_words(text), END_TOKEN]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    scored = values(model.score(docs_df))
    assert [row[:4] for row in scored] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[4] < 0 for row in scored)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, tmp_path):
    model = KatzModel.train(corpus(spark, []), str(tmp_path), 3, ONE_WAVE)
    assert values(model.score(corpus(spark, {1: "two words"}))) == [(1, 3, 0, 0, 0)]
    assert model.score(corpus(spark, [])).isEmpty()


def test_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(counts_of_counts)
    assert (
        sum(map(math.prod, zip(counts_of_counts, discounts))) == pytest.approx(1000)
        and discounts[6] == 0
    )
    assert good_turing_discounts([0, 0, 3, 0, 0, 0, 1]) == [0] * 7
