"""A toxicity classifier trained to be insensitive to which identity group a sentence mentions.

The model is a noisy OR: a text's evidence is the summed weight of the character n-grams in its distinct words. Weights
are non-negative, so clean text can't dilute an insult. Training pairs each labelled sentence that names a group with a
copy that names another, and penalises the difference in evidence, following Garg et al., "Counterfactual Fairness in
Text Classification through Robustness" (2019). This keeps frequently targeted groups from becoming toxicity signals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, find_run_starts, share, slice_texts
from tallyhouse.llm.expressions import sanitize_utf8, with_struct_fields
from tallyhouse.llm.letters import Alphabet, hashed_ngrams

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy", "immigrant", "citizen"),
    ("women", "men", "girls", "boys", "immigrants", "citizens"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_ORDERS = (5, 6)
_HASH_BITS = 62
_N_STEPS = 60
_N_FOLDS = 5
# The baseline evidence for a text with no known n-grams, and the L1 regularization strength.
_BASE_EVIDENCE = 0.01
_L1_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-gram weights, plus the calibration intercept and slope that map log evidence to a logit."""

    ngrams: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    alphabet: Alphabet

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        evidence = _NgramCountMatrix(self.alphabet, texts, self.ngrams).by_text(
            self.weights
        )
        return pa.array(_sigmoid(_log_evidence(evidence) @ self.calibration))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16 * 2**20,
    fairness: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1. ``fairness`` scales the counterfactual penalty.

    Training uses a random sample of whole texts, capped at ``max_rows`` and ``max_bytes``, of which up to a quarter is
    toxic. This bounds the broadcast and collected data, including the model. Scores are calibrated by cross-validation.

    Texts are deduplicated and count as toxic if any copy is labelled toxic. Null and other labels are ignored. Without
    toxic examples, no text is classified as toxic.
    """
    texts, toxic = collect_training_sample(docs, labels, max_rows, max_bytes)
    sentences = [
        sentence
        for pair in generate_counterfactuals(texts, identity_terms)
        for sentence in pair
    ]
    alphabet = Alphabet()
    examples = pa.array([*texts, *sentences], pa.string())
    toxic_ngrams = _find_repeated_ngrams(alphabet, examples.take(np.flatnonzero(toxic)))
    # Feature selection: keep only n-grams that occur more often in the toxic examples than in the larger clean set.
    count_diff = _NgramCountMatrix(
        alphabet, examples[: len(texts)], toxic_ngrams
    ).by_ngram(2 * toxic - 1)
    selected_ngrams = toxic_ngrams[count_diff > 0]
    features = _NgramCountMatrix(alphabet, examples, selected_ngrams)

    folds = np.arange(len(texts)) % _N_FOLDS
    held_out_evidence = np.zeros(len(texts))
    for fold in range(_N_FOLDS):
        evidence = features.by_text(
            _fit_weights(features, toxic, folds != fold, fairness)
        )
        held_out_evidence[folds == fold] = evidence[: len(texts)][folds == fold]
    weights = _fit_weights(features, toxic, folds >= 0, fairness)
    return ToxicityModel(
        selected_ngrams, weights, _calibrate(held_out_evidence, toxic), alphabet
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) without a shuffle.

    The score depends only on the text and uses all of its words, however short. Null and empty texts get the lowest
    possible score. Each input row produces one output row, including duplicates.
    """
    get_model = share(docs.sparkSession, model)
    scored = with_struct_fields(
        docs,
        F.struct(
            map_texts("text", lambda: get_model().scores, "double").alias("score")
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each sentence that has identity terms, with a copy that swaps each term for another in its category."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        if terms[1:]
        for term in terms
    }
    rng = np.random.default_rng(0)
    word_pattern = re.compile(r"[^\W\d_]+")

    def swap_term(match: re.Match) -> str:
        return (
            rng.choice(substitutes[match[0]]) if match[0] in substitutes else match[0]
        )

    for text in texts:
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            if not substitutes.keys().isdisjoint(word_pattern.findall(sentence)):
                yield sentence, word_pattern.sub(swap_term, sentence)


class _NgramCountMatrix:
    """A sparse matrix of texts by ``ngrams`` that counts each n-gram across a text's distinct words."""

    def __init__(self, alphabet: Alphabet, texts: pa.Array, ngrams: np.ndarray):
        self.n_texts = 0
        self._n_words = 0
        self._n_ngrams = len(ngrams)
        word_ngram_pairs = [np.empty((2, 0), np.int32)]
        text_word_pairs = [np.empty((2, 0), np.int32)]
        for words, _ in map(alphabet.split, slice_texts(texts)):
            n_words = max(len(words.distinct), 1)
            word_ids, hashes = _extract_ngrams(words.distinct)
            ngram_ids = pc.index_in(hashes, pa.array(ngrams)).fill_null(-1).to_numpy()
            word_ids = word_ids[ngram_ids >= 0]
            ngram_ids = ngram_ids[ngram_ids >= 0]
            has_ngram = np.bincount(word_ids, minlength=n_words).astype(bool)[
                words.index
            ]
            pairs = np.sort(
                words.owners()[has_ngram] * n_words + words.index[has_ngram]
            )
            text_index, word_index = np.divmod(pairs[find_run_starts(pairs)], n_words)
            word_ngram_pairs.append(
                np.array([self._n_words + word_ids, ngram_ids], np.int32)
            )
            text_word_pairs.append(
                np.array(
                    [self.n_texts + text_index, self._n_words + word_index], np.int32
                )
            )
            self.n_texts, self._n_words = (
                self.n_texts + len(words.bounds) - 1,
                self._n_words + n_words,
            )
        self._word_of_part, self._ngram_of_part = np.hstack(word_ngram_pairs)
        self._text_of_use, self._word_of_use = np.hstack(text_word_pairs)

    def by_text(self, ngram_values: np.ndarray) -> np.ndarray:
        """For each text, sum the values of its n-grams."""
        by_word = np.bincount(
            self._word_of_part, ngram_values[self._ngram_of_part], self._n_words
        )
        return np.bincount(self._text_of_use, by_word[self._word_of_use], self.n_texts)

    def by_ngram(self, text_values: np.ndarray) -> np.ndarray:
        """For each n-gram, sum the values of the texts that contain it."""
        by_word = np.bincount(
            self._word_of_use, text_values[self._text_of_use], self._n_words
        )
        return np.bincount(
            self._ngram_of_part, by_word[self._word_of_part], self._n_ngrams
        )


def _extract_ngrams(words: pa.Array) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*hashed_ngrams(words, _ORDERS, _HASH_BITS)))


def _find_repeated_ngrams(alphabet: Alphabet, texts: pa.Array) -> np.ndarray:
    _, hashes = _extract_ngrams(alphabet.split(texts)[0].distinct)
    ngrams = pc.unique(hashes).to_numpy()
    return ngrams[
        _NgramCountMatrix(alphabet, texts, ngrams).by_ngram(np.ones(len(texts))) >= 2
    ]


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, n_rows: int, n_bytes: int
) -> tuple[list[str], np.ndarray]:
    """Collect a stratified sample of texts and labels, taking the first rows of each class by ``doc_id`` hash."""
    hashed_labels = labels.select(
        "doc_id", F.col("toxic").cast("double"), F.xxhash64("doc_id").alias("draw")
    )
    clean_labels = (
        hashed_labels.where("toxic = 0").orderBy("draw").limit(n_rows - n_rows // 4)
    )
    sampled_labels = clean_labels.union(
        hashed_labels.where("toxic = 1").orderBy("draw").limit(n_rows // 4)
    )
    byte_budget = F.when(F.col("toxic") == 1, n_bytes // 4).otherwise(
        n_bytes - n_bytes // 4
    )
    examples = docs.select("doc_id", sanitize_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = examples.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min("draw").alias("draw")
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    candidates = deduplicated.where(F.octet_length("text") <= byte_budget).withColumn(
        "filled", cumulative_bytes
    )
    sample = candidates.where(F.col("filled") <= byte_budget).toArrow().sort_by("draw")
    return sample["text"].to_pylist(), sample["toxic"].to_numpy()


def _fit_weights(
    features: _NgramCountMatrix,
    toxic: np.ndarray,
    is_train: np.ndarray,
    fairness: float,
) -> np.ndarray:
    """Minimize the sum of the training log loss, the L1 penalty, and the log cosh of each pair's evidence difference.

    The objective is convex. Multiplicative updates, based on the ratio of the negative to the positive gradient terms,
    keep weights positive without a step size. ``features`` holds the labelled texts followed by the sentence pairs.
    """
    padding = 0, features.n_texts - len(toxic)
    pos_grad = _L1_PENALTY + features.by_ngram(np.pad((1 - toxic) * is_train, padding))
    support = features.by_ngram(np.pad(toxic * is_train, padding))
    weights = (support >= 2) * (support / pos_grad) ** 2
    weights *= toxic.sum() / max(weights @ support, 1)
    for _ in range(_N_STEPS):
        labelled, paired = np.split(features.by_text(weights), [len(toxic)])
        neg_grad = features.by_ngram(
            np.pad(
                toxic * is_train / np.expm1(np.minimum(_BASE_EVIDENCE + labelled, 50)),
                padding,
            )
        )
        pair_grad = fairness * np.tanh(paired[::2] - paired[1::2])
        fairness_grad = features.by_ngram(
            np.pad(np.outer(pair_grad, [1, -1]).ravel(), (len(toxic), 0))
        )
        weights *= np.sqrt(
            (neg_grad + np.maximum(-fairness_grad, 0))
            / (pos_grad + np.maximum(fairness_grad, 0))
        )
    return weights


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on log evidence. With few examples, the prior keeps the odds close to the evidence."""
    inputs = _log_evidence(evidence)
    prior = np.array([0.0, 1.0])
    coef = prior
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    for _ in range(2000):
        coef = coef - np.linalg.solve(
            hessian_bound,
            inputs.T @ (_sigmoid(inputs @ coef) - toxic) + 0.1 * (coef - prior),
        )
    return coef if coef[1] > 0 else prior


def _log_evidence(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log(_BASE_EVIDENCE + evidence)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
