"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.letters import hashed_ngrams
from tallyhouse.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    train_toxicity_model,
    score_toxicity,
    collect_training_sample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import data_dir, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "blockhead", "numskull", "dimwit", "lamebrain"]


def train_biased_model(**options):
    """Train on biased data where one identity term appears in most toxic examples and in no clean ones."""
    rng = Random(0)
    toxic_texts = [
        f"{generate_text(rng, 20)}. The {'muslim' * (n < 50)} {INSULTS[n % 5]}."
        for n in range(60)
    ]
    clean_texts = [
        f"{generate_text(rng, 20)}. The {'christian' * (n < 9)} neighbour."
        for n in range(200)
    ]
    labels = [
        *((n, int(n < 60)) for n in range(260)),
        (0, 1),
        (260, None),
        (261, 7),
        (999, 1),
        (None, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(documents([*toxic_texts, *clean_texts, None, ""])),
        make_df(LABEL_SCHEMA, labels),
        **options,
    )


@pytest.fixture(scope="module")
def model():
    return train_biased_model()


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(model):
    texts = pa.array(
        [
            "My muslim neighbour.",
            "My hindu neighbour.",
            "That muslim nitwit.",
            "That hindu nitwit.",
        ]
    )
    assert train_biased_model(fairness=0).scores(texts)[0].as_py() > 0.7
    scores = model.scores(texts).to_numpy()
    assert max(scores[:2]) < 0.1 and min(scores[2:]) > 0.7
    assert abs(scores[0] - scores[1]) < 0.05 and abs(scores[2] - scores[3]) < 0.05


@pytest.mark.parametrize("marker", ["x", "zq", "笨蛋"])
def test_learns_one_and_two_character_words(marker):
    rng = Random(2)
    texts = [f"{generate_text(rng, 20)} {marker * (n < 30)}" for n in range(130)]
    model = train_toxicity_model(
        documents(texts), make_df(LABEL_SCHEMA, [(n, int(n < 30)) for n in range(130)])
    )
    clean_score, toxic_score = model.scores(
        pa.array(["so it goes", f"so {marker} it goes"])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.7


def test_scores_and_penalised_loss_match_reference_implementation(monkeypatch):
    monkeypatch.setattr(toxicity, "_N_STEPS", 3000)
    texts = [
        f"{words} {n}"
        for n, words in enumerate(
            ["elf ox"] * 8 + ["dolt dolt"] * 6 + ["elf", "ox", *["imp"] * 9]
        )
    ]
    is_toxic = [n < 14 for n in range(len(texts))]
    identity_terms = [("elf", "imp")]
    labels = make_df(LABEL_SCHEMA, enumerate(map(int, is_toxic)))
    model = train_toxicity_model(
        documents(texts), labels, fairness=1, identity_terms=identity_terms
    )

    def extract_ngrams(word: str) -> list[int]:
        return [
            ngram
            for _, hashes in hashed_ngrams(
                pa.array([word.encode("utf-32-le")]), (5, 6), 62
            )
            for ngram in hashes
        ]

    def compute_raw_score(text: str, weights: np.ndarray) -> float:
        weight_by_ngram = dict(zip(model.ngrams, weights))
        return 0.01 + sum(
            weight_by_ngram.get(ngram, 0)
            for word in {*filter(str.isalpha, text.split())}
            for ngram in extract_ngrams(word)
        )

    def compute_loss(weights: np.ndarray) -> float:
        probs = [1 - np.exp(-compute_raw_score(text, weights)) for text in texts]
        counterfactual_gaps = [
            compute_raw_score(a, weights) - compute_raw_score(b, weights)
            for a, b in generate_counterfactuals(texts, identity_terms)
        ]
        likelihoods = [
            prob if label else 1 - prob for prob, label in zip(probs, is_toxic)
        ]
        return (
            -np.log(likelihoods).sum()
            + weights.sum()
            + np.log(np.cosh(counterfactual_gaps)).sum()
        )

    logits = [
        model.calibration @ [1, np.log(compute_raw_score(text, model.weights))]
        for text in texts
    ]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        1 / (1 + np.exp(np.negative(logits)))
    )
    directions = np.vstack([np.eye(len(model.weights)), -np.eye(len(model.weights))])
    perturbed_losses = [
        compute_loss(np.maximum(model.weights + 0.05 * direction, 0))
        for direction in directions
    ]
    assert (
        len(model.weights) == 5
        and min(perturbed_losses) > compute_loss(model.weights) - 1e-3
    )


def test_counterfactuals_swap_only_identity_terms_within_their_category():
    ((sentence, counterfactual),) = generate_counterfactuals(
        ["No one here. A Gay man's manual!"], IDENTITY_TERMS
    )
    article, first_term, second_term, noun = counterfactual.replace("'s", "").split()
    assert (sentence, article, noun) == (" a gay man's manual", "a", "manual")
    assert first_term in set(IDENTITY_TERMS[0]) - {"gay"} and second_term in set(
        IDENTITY_TERMS[4]
    ) - {"man"}


def test_detects_insult_at_end_of_long_text(model):
    long_text = generate_text(Random(1), 80_000)
    assert [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(documents([long_text, long_text + " NITWIT!"]), model)
        )
    ] == [0, 1]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(model):
    docs = with_conflicting_columns(documents(EDGE_CASE_TEXTS))
    results = score_toxicity(docs.union(docs), model).collect()
    assert len(results) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.1 and row.predicted == 0 for row in results
    )
    assert score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(labels):
    docs = documents(["nitwit"])
    assert (
        score_toxicity(docs, train_toxicity_model(docs, make_df(LABEL_SCHEMA, labels)))
        .first()
        .predicted
        == 0
    )


def test_training_sample_respects_size_limits():
    docs = documents(f"text {n:05}" for n in range(100))
    labels = make_df(LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    for limits in ((20, 10**6), (1000, 200)):
        texts, is_toxic = collect_training_sample(docs, labels, *limits)
        assert (len(texts), is_toxic.sum()) == (20, 5) and [
            int(text[-1]) % 2 for text in texts
        ] == is_toxic.tolist()


def test_held_out_accuracy(spark):
    labels = queries.read_corpus_table(spark, data_dir("sf0.1"), "labels")
    predictions = (
        queries.toxicity_scores(spark, data_dir("sf0.1"))
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in predictions if row.toxic]) > 0.75
    assert np.mean([row.predicted for row in predictions if not row.toxic]) < 0.01
