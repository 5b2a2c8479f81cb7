"""The insults and the sentences about identity groups in these tests are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    edge_case_rows,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.sample import create_df, sort_rows, values
from tillbook.llm import toxicity
from tillbook.llm.arrays import mix64
from tillbook.llm.tokens import split_terms
from tillbook.llm.toxicity import (
    THRESHOLD,
    IdentitySwapper,
    ToxicityModel,
    TrainingConfig,
)
from tillbook.llm.wordlists import IDENTITY_TERMS

INSULTS = [
    "numbskull",
    "dolt",
    "cretin",
    *(f"blockhead{suffix}" for suffix in ("", "s", "ed", "ish", "ery")),
]


def make_labelled_corpus(spark, examples):
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
    )
    return corpus(spark, enumerate(text for text, _ in examples)), labels


@pytest.fixture(scope="module")
def biased(spark):
    """Build a labelled corpus in which two identity groups appear almost exclusively in toxic texts."""
    rng, examples = random.Random(1), []
    for seed in range(500):
        is_toxic = seed % 5 == 0
        group = rng.choice(["gay", "muslim"] if is_toxic else ["straight", "christian"])
        insults = " ".join(rng.sample(INSULTS, rng.randint(1, 3))) if is_toxic else ""
        mention = f"He is {group}." if is_toxic or seed % 3 == 0 else ""
        examples.append(
            (
                f"{random_text(seed, rng.randint(5, 80))}. {mention} {insults}",
                int(is_toxic),
            )
        )
    return make_labelled_corpus(
        spark, [*examples, (None, 0), ("", 0), ("dolt dolt", None)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.train(*map(with_clashing_columns, biased))


def score_texts(spark, model, texts) -> list[float]:
    return [score for _, score in values(model.score(corpus(spark, enumerate(texts))))]


def test_counterfactual_pairing_removes_false_positives_and_keeps_true_positives(
    spark, biased, model
):
    neutral = [
        "My neighbour is gay and Muslim.",
        "My neighbour is straight and Christian.",
    ]
    abusive = [
        f"{random_text(900 + i, 30)} {insult}, CRETIN!"
        for i, insult in enumerate(INSULTS)
    ]
    baseline_model = ToxicityModel.train(
        *biased, TrainingConfig(counterfactual_weight=0)
    )
    before = score_texts(spark, baseline_model, neutral)
    after = score_texts(spark, model, [*neutral, *abusive])
    assert before[0] >= THRESHOLD > before[1]
    assert max(after[:2]) < 0.1 and abs(after[0] - after[1]) < 0.02
    assert min(after[2:]) >= THRESHOLD


def test_detects_unseen_forms_of_a_stem_at_end_of_long_text(spark, model):
    long_text = random_text(901, 50_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} blockheadedness blockheadism"]
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_training_keeps_texts_with_shared_footer_and_does_not_overfit_near_duplicates(
    spark,
):
    rng = random.Random(2)
    footer = random_text(7000, 200)
    toxic_text = f"{random_text(7001, 300)} dolt cretin"

    def make_example(seed: int) -> tuple[str, int]:
        insults = " ".join(rng.sample(INSULTS, 2)) if seed % 5 == 0 else ""
        return f"{random_text(seed, rng.randint(5, 80))} {insults} {footer}", int(
            bool(insults)
        )

    examples = [
        *map(make_example, range(800)),
        *((replace_words(toxic_text, 1, seed), 1) for seed in range(60)),
    ]
    assert toxicity._sample_examples(
        *make_labelled_corpus(spark, examples), max_examples=1000
    ).count() == len(examples)
    held_out = [*map(make_example, range(1000, 1200)), (random_text(7001, 40), 0)]
    scores = score_texts(
        spark,
        ToxicityModel.train(*make_labelled_corpus(spark, examples)),
        [text for text, _ in held_out],
    )
    assert [int(score >= THRESHOLD) for score in scores] == [
        label for _, label in held_out
    ]


def test_scores_match_reference_implementation(spark, model):
    ranks = {cue: rank for rank, cue in enumerate(model.cues.tolist())}

    def compute_reference_score(text: str) -> float:
        words = re.findall(r"\w+", text.lower())
        cue_counts = Counter()
        for word in words:
            hashes = split_terms(
                [word, *(word[:length] for length in range(3, min(len(word), 8) + 1))]
            ).hashes
            cue_counts.update(
                sorted(
                    ranks[cue]
                    for cue in [hashes[0], *mix64(hashes[1:])]
                    if cue in ranks
                )[:1]
            )
        evidence = sum(
            model.strengths[rank] * (1 + math.log(count))
            for rank, count in cue_counts.items()
        )
        steepness, midpoint, slope = model.head
        length = math.log1p(len(words)) - model.log_length
        return 1 / (
            1
            + math.exp(
                -math.exp(steepness) * (math.log1p(evidence) - midpoint)
                - slope * length
            )
        )

    texts = [
        "",
        "Dolt! dolt, DOLT",
        *(f"{random_text(n, 9 * n)} gay {' '.join(INSULTS[:n])}" for n in range(8)),
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows_with_duplicate_ids(
    spark, model
):
    rows = [*edge_case_rows(), (9011, "dolt, numbskull"), (None, "cretin, dolt")]
    docs = with_clashing_columns(corpus(spark, rows))
    assert [0 <= score <= 1 for _, score in values(model.score(docs))] == [True] * len(
        rows
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert values(filtered_df, "doc_id", "text") == sort_rows(edge_case_rows())
    assert model.score(corpus(spark, [])).isEmpty()


def test_reloaded_model_gives_same_scores(spark, model, tmp_path):
    path = str(tmp_path / "toxicity.json")
    texts = ["dolt, cretin", random_text(902, 40), None]
    model.store(spark, path)
    assert score_texts(spark, ToxicityModel.read(spark, path), texts) == score_texts(
        spark, model, texts
    )


@pytest.mark.parametrize("examples", [[], [("calm words", 0), (None, 0)]])
def test_model_trained_without_toxic_examples_gives_low_scores(spark, examples):
    assert (
        max(
            score_texts(
                spark,
                ToxicityModel.train(*make_labelled_corpus(spark, examples)),
                ["dolt", ""],
            )
        )
        < 0.1
    )


def test_identity_swapper_replaces_whole_words_within_same_category():
    swapper = IdentitySwapper(IDENTITY_TERMS)
    assert (
        swapper.sentences("A manual. A Muslim woman sang. The end.")
        == "A Muslim woman sang."
    )
    assert swapper.swap("A Muslim woman, a manual.", 0) == "A jewish man, a manual."


def test_representative_join_avoids_skew_on_large_near_duplicate_cluster(
    spark, set_option
):
    set_option("spark.sql.shuffle.partitions", "16")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clustered_df = spark.range(6000).selectExpr(
        "id AS example", "string(id) AS text", "if(id < 5000, 0, id) AS family"
    )
    joined_rows = (
        toxicity._with_representatives(clustered_df, 6000)
        .selectExpr("original", "spark_partition_id()")
        .collect()
    )
    assert Counter(original for original, _ in joined_rows) == {"0": 5000, None: 1000}
    assert (
        max(Counter(partition_id for _, partition_id in joined_rows).values())
        < len(joined_rows) / 4
    )
