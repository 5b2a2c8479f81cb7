"""A toxicity classifier trained to be invariant to the identity groups that a sentence mentions.

The model learns a strength between 0 and 1 for each cue, a word or stem feature. A text's evidence is the sum of
its cue strengths, so an insult counts as much at the end of a long text as in a short one. The score is a
logistic function of the evidence and the text length.

Training uses counterfactual logit pairing (Garg et al., 2019): the sentences of a labelled text that contain an
identity term are paired with copies that name other groups, and the logit gap within each pair is penalised. This
down-weights neutral words that happen to be frequent in abusive texts.

Every distinct labelled text is a training example. Near-duplicates share a single vote for the words they have in
common; otherwise every rare word in a heavily duplicated toxic text would look like a cue. Their remaining words
get full weight.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    hash_columns,
    hash_spans,
    mix64,
    lengths_to_run_ids,
)
from tillbook.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    broadcast_if_few_rows,
    explode_split_ids,
    with_document_key,
    hash_split_id,
    num_splits,
    staged,
    stage_and_count,
    row_struct,
)
from tillbook.llm.tasks import SLICE_BYTES, Columns, batch_to_columns, map_texts
from tillbook.llm.tokens import Terms, decode_texts, shingle_sets, split_terms
from tillbook.llm.wordlists import IDENTITY_TERMS
from tillbook.sources import files
from tillbook.sources.scratch import scratch_scope

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
# During cue selection, a text votes for a stem once per distinct word with that stem, up to this cap.
_VOTES_PER_TEXT = 3
# Votes are summed as fixed-point integers at this scale, so the model does not depend on summation order.
_VOTE_SCALE = 2**20
# Near-duplicates have the same minimum shingle hash and a Jaccard similarity at or above the threshold.
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.5
# Target texts per salt bucket when joining a near-duplicate family to its representative. Does not affect the result.
_FAMILY_PART = 128
_SENTENCE_END = re.compile(r"(?<=[.!?\n])\s")

# Bounds on a cue's initial strength, and the prior variances of its log-odds and of the head weights.
_WEAKEST_CUE, _STRONGEST_CUE = 0.005, 0.95
_CUE_VARIANCE = 2.0
_HEAD_VARIANCES = np.array([1.0, 0.25, 0.25])
# Initial head parameters: log steepness, midpoint and text length weight.
_INITIAL_HEAD = np.array([2.0, 0.7, 0.0])
_STEPS, _STEP_SIZE = 400, 0.1

_TRAINING_ROW_SCHEMA = "example long, variant int, toxic boolean, weight double, n_terms long, cues array<int>, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their ids. This
            also bounds the cues and per-example cue counts that fitting holds on the driver.
        counterfactual_weight: Weight of the logit pairing penalty; 0 disables it.
        swaps: Number of counterfactual copies of each example that contains an identity term.
        identity_terms: Sets of interchangeable lower-case words.
    """

    max_examples: int = 40_000
    counterfactual_weight: float = 1.0
    swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: hashed `cues` (best first), their `strengths`, the logistic `head` and the mean `log_length`."""

    cues: np.ndarray
    strengths: np.ndarray
    head: np.ndarray
    log_length: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the texts whose `doc_id` has a `toxic` label of 0 or 1.

        Null ids and labels are ignored, and an id with both labels is treated as toxic. Unless both classes
        are present, no cues are selected and every text scores low.
        """
        with scratch_scope():
            examples = _sample_examples(docs, labels, training.max_examples)
            cues, priors = _select_cues(examples)
            rows = map_texts(
                examples.drop("original"),
                partial(_build_training_rows, cues, training),
                _TRAINING_ROW_SCHEMA,
            ).toArrow()
        return _fit(
            cues,
            priors,
            rows.sort_by([("example", "ascending"), ("variant", "ascending")]),
            training,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, which produces exactly the same scores as the original."""
        payload = json.loads(files.read_text(spark, path))
        cues = np.array(payload["cues"], np.uint64)
        return cls(
            cues,
            np.array(payload["strengths"]),
            np.array(payload["head"]),
            payload["log_length"],
        )

    def store(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, so later crawls can be scored consistently without the labels."""
        files.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full text."""
        return self._keyed_scores(docs).drop(*KEY)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        toxic_keys = (
            self._keyed_scores(docs)
            .filter(F.col("score") >= threshold)
            .select(*KEY)
            .distinct()
        )
        rejected_keys = broadcast_if_few_rows(*stage_and_count(toxic_keys, "toxic"))
        return (
            with_document_key(docs, row_struct())
            .join(rejected_keys, KEY, "left_anti")
            .select("row.*")
        )

    def _keyed_scores(self, docs: DataFrame) -> DataFrame:
        def score_batch(batch: pa.RecordBatch) -> Columns:
            counts = _CueCounts.in_texts(decode_texts(batch["text"]), self.cues)
            logits = _logits(
                self.head,
                counts.evidence(self.strengths),
                np.log1p(counts.n_terms) - self.log_length,
            )
            return batch_to_columns(batch) | {"score": _sigmoid(logits)}

        return map_texts(
            with_document_key(docs),
            score_batch,
            f"{KEY_SCHEMA}, doc_id long, score double",
        )


class IdentitySwapper:
    """Generates counterfactual texts by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]) -> None:
        self._others = {
            term: [*terms[position + 1 :], *terms[:position]]
            for terms in identity_terms
            for position, term in enumerate(terms)
            if len(terms) > 1
        }
        self._index = HashIndex(split_terms(self._others).hashes)

    def mentions(self, texts: Sequence[str]) -> list[int]:
        """Return the indices of the texts that contain an identity term."""
        terms = split_terms(texts)
        return np.unique(
            lengths_to_run_ids(terms.counts)[self._index.find(terms.hashes) >= 0]
        ).tolist()

    def sentences(self, text: str) -> str:
        """Return only the sentences that contain an identity term."""
        sentences = _SENTENCE_END.split(text)
        return " ".join(sentences[position] for position in self.mentions(sentences))

    def swap(self, text: str, offset: int) -> str:
        """Replace each identity term with another from its set; successive offsets cycle through the alternatives."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[offset % len(alternatives)] if alternatives else match[0]
            )

        return re.sub(r"[^\W\d_]+", replace_term, text)


@dataclass(frozen=True)
class _CueCounts:
    """Sparse cue counts: distinct cues per text (`sizes`), their indices (`cues`) and log-scaled counts (`weights`)."""

    n_terms: np.ndarray
    sizes: np.ndarray
    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def in_texts(cls, texts: Sequence[str], cues: np.ndarray) -> Self:
        """Count the cues in each text. A term counts once, for the top-ranked cue among itself and its stems."""
        terms = split_terms(texts)
        index = HashIndex(cues)
        no_match = len(cues)
        best_cues = np.full(len(terms.starts), no_match)
        for positions, hashes in _extract_features(terms):
            matches = index.find(hashes)
            positions = positions[matches >= 0]
            matches = matches[matches >= 0]
            best_cues[positions] = np.minimum(best_cues[positions], matches)
        pairs, counts = np.unique(
            (lengths_to_run_ids(terms.counts) * (no_match + 1) + best_cues)[
                best_cues < no_match
            ],
            return_counts=True,
        )
        text_ids, cue_ids = np.divmod(pairs, no_match + 1)
        return cls(
            terms.counts,
            np.bincount(text_ids, minlength=len(texts)),
            cue_ids,
            1 + np.log(counts),
        )

    def evidence(self, strengths: np.ndarray) -> np.ndarray:
        return np.bincount(
            lengths_to_run_ids(self.sizes),
            self.weights * strengths[self.cues],
            len(self.sizes),
        )


def _extract_features(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term positions, hashes) for the whole terms, then for their stems of each length."""
    yield np.arange(len(terms.starts)), terms.hashes
    for length in _STEM_LENGTHS:
        positions = np.flatnonzero(terms.ends - terms.starts >= length)
        starts = terms.starts[positions]
        yield positions, mix64(hash_spans(terms.data, starts, starts + length))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return each distinct (`text`, `toxic`) pair with an `example` id and `weight`.

    Near-duplicates also carry their family's representative text in `original`. Those with the same label share
    the weight of one text. In a family with mixed labels the differences are informative, so each member with the
    opposite label adds one to that shared weight.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    texts = with_document_key(docs).select("doc_id", "text")
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_docs = texts.join(
        broadcast_if_few_rows(sampled_labels, max_examples), "doc_id"
    )
    distinct_examples = sampled_docs.select(
        F.xxhash64("text", "toxic").alias("example"), "toxic", "text"
    ).distinct()
    schema = "example long, toxic boolean, text string, family long"
    minhashed = staged(map_texts(distinct_examples, _sign, schema), "examples")

    is_comparable = F.octet_length(
        "original"
    ) * _NEAR_DUPLICATE_THRESHOLD <= 2 * F.octet_length("text")
    candidates = _with_representatives(minhashed, max_examples).withColumn(
        "original", F.when(is_comparable, F.col("original"))
    )
    verified = staged(
        map_texts(candidates, _verify_near_duplicates, f"{schema}, original string"),
        "examples",
    )

    label_counts = [
        F.count_if("toxic").alias("toxics"),
        F.count_if(~F.col("toxic")).alias("cleans"),
    ]
    family_counts = staged(
        verified.filter("original IS NOT NULL").groupBy("family").agg(*label_counts),
        "copies",
    )
    duplicate_weight = F.expr(
        "least(1, if(toxic, (1 + cleans) / toxics, (1 + toxics) / cleans))"
    )
    weight = (
        F.when(F.col("original").isNull(), 1.0)
        .otherwise(duplicate_weight)
        .alias("weight")
    )
    with_counts = verified.join(
        broadcast_if_few_rows(family_counts, max_examples), "family", "left"
    )
    return with_counts.select("example", "toxic", "text", "original", weight)


def _with_representatives(examples: DataFrame, max_examples: int) -> DataFrame:
    """Add `original`, the text of the lowest-id example in each `family`, or null for single-member families."""
    sizes = examples.groupBy("family").agg(
        F.min("example").alias("first"), F.count("*").alias("size")
    )
    families = sizes.filter("size > 1").select(
        "family", "first", num_splits(F.col("size"), _FAMILY_PART).alias("parts")
    )
    members = examples.join(
        broadcast_if_few_rows(staged(families, "families"), max_examples),
        "family",
        "left",
    )
    representatives = members.filter("example = first")
    replicated = representatives.select(
        "family",
        explode_split_ids("parts").alias("part"),
        F.col("text").alias("original"),
    )
    salted = members.withColumn("part", hash_split_id("parts", "example"))
    return salted.join(replicated.hint("merge"), ["family", "part"], "left").select(
        *examples.columns, "original"
    )


def _sign(batch: pa.RecordBatch) -> Columns:
    """Add `family`, the minimum shingle hash (MinHash) of each text."""
    shingles, sizes = shingle_sets(batch["text"], _SHINGLE_WORDS)
    min_hashes = np.append(shingles.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]]
    return batch_to_columns(batch) | {
        "family": np.where(sizes > 0, min_hashes, batch["example"].to_numpy())
    }


def _verify_near_duplicates(batch: pa.RecordBatch) -> Columns:
    """Set `original` to null unless its shingle Jaccard similarity to the text meets the threshold."""
    rows = np.flatnonzero(batch["original"].is_valid().to_numpy(zero_copy_only=False))
    is_duplicate = np.zeros(len(batch), bool)
    if len(rows):
        text_sets, original_sets = (
            shingle_sets(batch[name].take(rows), _SHINGLE_WORDS)
            for name in ("text", "original")
        )
        overlap = np.bincount(
            lengths_to_run_ids(text_sets[1]),
            _isin_per_text(*text_sets, *original_sets),
            len(rows),
        )
        is_duplicate[rows] = overlap >= _NEAR_DUPLICATE_THRESHOLD * (
            text_sets[1] + original_sets[1] - overlap
        )
    return batch_to_columns(batch) | {
        "original": batch["original"].take(
            pa.array(np.arange(len(batch)), mask=~is_duplicate)
        )
    }


def _isin_per_text(
    hashes: np.ndarray,
    sizes: np.ndarray,
    other_hashes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the `hashes` that also appear in `other_hashes` for the same text."""
    index = HashIndex(
        hash_columns([other_hashes, lengths_to_run_ids(other_sizes).view(np.uint64)])
    )
    return (
        index.find(hash_columns([hashes, lengths_to_run_ids(sizes).view(np.uint64)]))
        >= 0
    )


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Sum the votes from toxic and clean texts for each word and stem, scaled by `_VOTE_SCALE`."""
    terms, original_terms = (
        split_terms(decode_texts(batch[name])) for name in ("text", "original")
    )
    text_ids = lengths_to_run_ids(terms.counts)
    _, first_indices = np.unique(
        hash_columns([terms.hashes, text_ids.view(np.uint64)]), return_index=True
    )
    in_original = _isin_per_text(
        terms.hashes, terms.counts, original_terms.hashes, original_terms.counts
    )[first_indices]
    weights = np.where(
        in_original, batch["weight"].to_numpy()[text_ids[first_indices]], 1
    )
    distinct_terms = replace(
        terms, starts=terms.starts[first_indices], ends=terms.ends[first_indices]
    )
    positions, hashes = map(np.concatenate, zip(*_extract_features(distinct_terms)))
    features, feature_ids = np.unique(hashes, return_inverse=True)
    pairs, pair_ids = np.unique(
        feature_ids * len(batch) + text_ids[first_indices[positions]],
        return_inverse=True,
    )
    feature_ids, pair_text_ids = np.divmod(pairs, len(batch))
    votes = np.bincount(pair_ids, weights[positions]) * np.minimum(
        _VOTES_PER_TEXT / np.bincount(pair_ids), 1
    )
    votes = np.rint(votes * _VOTE_SCALE)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pair_text_ids]
    return {
        "cue": features.view(np.int64),
        "toxic": np.bincount(feature_ids, votes * is_toxic).astype(np.int64),
        "clean": np.bincount(feature_ids, votes * ~is_toxic).astype(np.int64),
    }


def _select_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the features clearly associated with toxic texts, and return their hashes and prior strengths.

    The prior is the squared effect size times the probability that the effect is real, given the number of features.
    """
    counts = map_texts(
        examples, _count_features, "cue long, toxic long, clean long", 4 * SLICE_BYTES
    )
    counts = counts.groupBy("cue").agg(
        *((F.sum(label) / _VOTE_SCALE).alias(label) for label in ("toxic", "clean"))
    )
    counts, feature_count = stage_and_count(counts, "features")
    toxic_votes, clean_votes = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_votes and clean_votes):
        return np.zeros(0, np.uint64), np.zeros(0)
    # Under the null hypothesis, a rare word follows the toxic share of words, and a common one the toxic share of texts.
    base_rate = max(
        toxic_votes / (toxic_votes + clean_votes),
        examples.selectExpr("sum(if(toxic, weight, 0)) / sum(weight)").first()[0],
    )
    rate = (F.col("toxic") + base_rate) / (F.col("toxic") + F.col("clean") + 1)
    log_likelihood_ratio = F.col("toxic") * F.log(rate / base_rate) + F.col(
        "clean"
    ) * F.log((1 - rate) / (1 - base_rate))
    prior = ((rate - base_rate) / (1 - base_rate)) ** 2 / (
        1 + feature_count * F.exp(-log_likelihood_ratio)
    )
    selected = counts.filter((rate > base_rate) & (prior >= _WEAKEST_CUE))
    cue_priors = selected.select(
        "cue",
        F.least(prior, F.lit(_STRONGEST_CUE)).alias("prior"),
        log_likelihood_ratio.alias("support"),
    )
    ranked = cue_priors.toArrow().sort_by(
        [("prior", "descending"), ("support", "descending"), ("cue", "ascending")]
    )
    return ranked["cue"].to_numpy().view(np.uint64), ranked["prior"].to_numpy()


def _build_training_rows(
    cues: np.ndarray, training: TrainingConfig, batch: pa.RecordBatch
) -> Columns:
    """Build a row per example variant: 0 is the text, 1 its sentences with identity terms, 2+ their counterfactuals."""
    swapper = IdentitySwapper(training.identity_terms)
    texts = decode_texts(batch["text"])
    rows = list(range(len(texts)))
    variants = [0] * len(texts)
    for row in swapper.mentions(texts):
        sentences, base_offset = (
            swapper.sentences(texts[row]),
            batch["example"][row].as_py(),
        )
        texts += [
            sentences,
            *(
                swapper.swap(sentences, base_offset + offset)
                for offset in range(training.swaps)
            ),
        ]
        rows += [row] * (training.swaps + 1)
        variants += range(1, training.swaps + 2)
    counts = _CueCounts.in_texts(texts, cues)
    return batch_to_columns(batch.select(["example", "toxic", "weight"]).take(rows)) | {
        "variant": variants,
        "n_terms": counts.n_terms,
        "cues": to_list_array(counts.cues.astype(np.int32), counts.sizes),
        "weights": to_list_array(counts.weights.astype(np.float32), counts.sizes),
    }


def _fit(
    cues: np.ndarray, priors: np.ndarray, rows: pa.Table, training: TrainingConfig
) -> ToxicityModel:
    """Fit with Adam, minimising cross-entropy, squared counterfactual logit gaps and distance from the priors."""
    variants, labels, sample_weights = (
        rows[name].to_numpy() for name in ("variant", "toxic", "weight")
    )
    cue_ids, cue_weights = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("cues", "weights")
    )
    counts = _CueCounts(
        rows["n_terms"].to_numpy(),
        pc.list_value_length(rows["cues"]).to_numpy(),
        cue_ids,
        cue_weights,
    )
    is_labelled = variants == 0
    swapped_rows = np.flatnonzero(variants > 1)
    original_rows = swapped_rows - variants[swapped_rows] + 1
    log_length = (
        float(np.log1p(counts.n_terms[is_labelled]).mean()) if len(rows) else 0.0
    )
    centred_log_lengths = np.log1p(counts.n_terms) - log_length
    if not len(cues):
        return ToxicityModel(cues, priors, _INITIAL_HEAD, log_length)

    initial_params = np.concatenate([_INITIAL_HEAD, np.log(priors / (1 - priors))])
    variances = np.concatenate([_HEAD_VARIANCES, np.full(len(cues), _CUE_VARIANCE)])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        head, log_odds = np.split(params, [len(_INITIAL_HEAD)])
        strengths = _sigmoid(log_odds)
        steepness = np.exp(head[0])
        evidence = counts.evidence(strengths)
        logits = _logits(head, evidence, centred_log_lengths)
        errors = np.where(is_labelled, sample_weights * (_sigmoid(logits) - labels), 0)
        gaps = (
            training.counterfactual_weight
            * (logits[swapped_rows] - logits[original_rows])
            / max(training.swaps, 1)
        )
        logit_grad = (
            errors
            + np.bincount(swapped_rows, gaps, len(rows))
            - np.bincount(original_rows, gaps, len(rows))
        )
        strength_grad = np.bincount(
            cue_ids,
            np.repeat(logit_grad / (1 + evidence), counts.sizes) * cue_weights,
            len(cues),
        )
        # Apply the penalty to the cues only: a flatter head would shrink the gaps without removing any bias.
        head_grad = [
            steepness * errors @ (np.log1p(evidence) - head[1]),
            -steepness * errors.sum(),
            errors @ centred_log_lengths,
        ]
        log_odds_grad = steepness * strength_grad * strengths * (1 - strengths)
        return (
            np.concatenate([head_grad, log_odds_grad])
            + (params - initial_params) / variances
        )

    params, first_moment, second_moment = initial_params.copy(), 0.0, 0.0
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = first_moment / np.sqrt((1 - 0.9**step) * second_moment + 1e-12)
        params -= _STEP_SIZE * (1 - step / _STEPS) * direction
    head, log_odds = np.split(params, [len(_INITIAL_HEAD)])
    return ToxicityModel(cues, _sigmoid(log_odds), head, log_length)


def _logits(
    head: np.ndarray, evidence: np.ndarray, centred_log_lengths: np.ndarray
) -> np.ndarray:
    return (
        np.exp(head[0]) * (np.log1p(evidence) - head[1]) + head[2] * centred_log_lengths
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
