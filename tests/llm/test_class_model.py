from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.class_model import ClassModel, learn_class_model, score_texts
from tallyhouse.llm.exchange import (
    class_bigrams,
    exchange_classes,
    exchange_classes_distributed,
)
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import to_multiset, data_dir, make_df

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "owl"],
    ["sees", "hears", "likes"],
]


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    class_counts = class_bigrams(bigrams, classes, classes.max() + 1)
    return sum(n * np.log(n) for n in class_counts.ravel() if n) - 2 * sum(
        n * np.log(n) for n in class_counts.sum(axis=0) if n
    )


def get_word_classes(model: ClassModel, words: list[str]) -> np.ndarray:
    classes = {word: class_id for word, _, class_id in model.vocabulary.collect()}
    return np.array(
        [
            classes.get(word) or pool_class
            for word, pool_class in zip(words, model.pools.of(pa.array(words)))
        ]
    )


def test_exchange_converges_to_local_optimum():
    tokens = [0, *Random(0).choices(range(15), range(1, 16), k=400), 0]
    bigrams = np.zeros((15, 15))
    for pair in pairwise(tokens):
        bigrams[pair] += 1
    classes = exchange_classes(bigrams, 5, max_sweeps=99)
    assert np.flatnonzero(classes == 0).tolist() == [0]
    candidates = [
        np.where(np.arange(15) == row, target, classes)
        for row in range(1, 15)
        for target in range(1, 5)
    ]
    assert max(
        log_likelihood(bigrams, candidate) for candidate in candidates
    ) == pytest.approx(log_likelihood(bigrams, classes))


@pytest.mark.parametrize("n_shared", [4, 9])
def test_distributed_exchange_converges_from_poor_initialization(spark, n_shared):
    tokens = [0, *Random(0).choices(range(9), range(1, 10), k=400), 0]
    bigrams = np.zeros((9, 9))
    for pair in pairwise(tokens):
        bigrams[pair] += 1
    counts_df = neighbours.count_neighbours(
        spark.range(1), lambda _: np.array(tokens[1:]), [2, 1, 3], n_shared
    )
    table = materialize(counts_df)
    assert [row.unit for row in table.orderBy("unit").collect()] == [
        0,
        0,
        1,
        2,
        2,
        *range(2, 9),
    ]
    initial_classes = np.array([0, 1, 2, 3, 1, 2, 3, 1, 2])
    initial_df = make_df("unit int, class int", enumerate(initial_classes.tolist()))
    classes_df, class_counts = exchange_classes_distributed(
        neighbours.NeighbourTable(table, n_shared), initial_df, 4, tolerance=0
    )
    classes = np.array([class_id for _, class_id in sorted(classes_df.collect())])
    assert (class_counts == class_bigrams(bigrams, classes, 4)).all()
    assert log_likelihood(bigrams, classes) > log_likelihood(bigrams, initial_classes)
    candidates = [
        np.where(np.arange(9) == row, target, classes)
        for row in range(1, 9)
        for target in range(1, 4)
    ]
    assert max(
        log_likelihood(bigrams, candidate) for candidate in candidates
    ) == pytest.approx(log_likelihood(bigrams, classes))


def test_learns_parts_of_speech_and_word_order():
    rng = Random(1)
    model = learn_class_model(
        documents(" ".join(map(rng.choice, WORD_CLASSES * 4)) for _ in range(40)),
        n_classes=4,
    )
    classes = [set(get_word_classes(model, words)) for words in WORD_CLASSES]
    assert sorted(map(tuple, classes)) == [(1,), (2,), (3,)]
    fluent, reordered = collect_sorted_by_id(
        score_texts(documents(["The owl hears", "hears owl the"]), model)
    )
    assert (
        fluent.unigram_score == pytest.approx(reordered.unigram_score)
        and fluent.perplexity < reordered.perplexity / 10
    )


def test_words_with_same_suffix_are_classified_by_context():
    # Synthetic words whose class can only be inferred from the preceding "the" or "to".
    texts = [f"the n{n:04}ing to v{n:04}ing" for n in range(2500)]
    model = learn_class_model(documents(texts * 5), n_classes=5)
    results = collect_sorted_by_id(
        score_texts(
            documents([*texts, "the v2499ing to n2499ing"]), model, n_broadcast=10
        )
    )
    assert [row.score for row in results[:-1]] == pytest.approx(
        [2 * log10(1 / 2500)] * 2500, abs=0.01
    )
    assert results[-1].perplexity > 10 * results[-2].perplexity


def test_blockwise_training_reaches_local_optimum_regardless_of_broadcast_size(
    monkeypatch,
):
    monkeypatch.setattr(neighbours, "RUN_TOKENS", 100)
    rng = Random(3)
    words = [f"w{n}" for n in range(15)]
    bigrams = np.zeros((15, 15))
    texts = [rng.choices(range(1, 15), k=30) for _ in range(15)]
    for pair in (pair for text in texts for pair in pairwise([0, *text, 0])):
        bigrams[pair] += 1
    docs = documents(" ".join(words[n] for n in text) for text in texts)
    join_model, broadcast_model = (
        learn_class_model(docs, 5, n_words=8, tolerance=0, n_broadcast=n, n_shared=n)
        for n in (4, 99)
    )
    assert (
        to_multiset(join_model.vocabulary) == to_multiset(broadcast_model.vocabulary)
        and join_model.n_tokens == bigrams.sum()
    )
    classes = np.array([0, *get_word_classes(join_model, words[1:])])
    candidates = [
        np.where(np.arange(15) == row, target, classes)
        for row in range(1, 15)
        for target in range(1, 5)
    ]
    assert max(
        log_likelihood(bigrams, candidate) for candidate in candidates
    ) == pytest.approx(log_likelihood(bigrams, classes))


@pytest.mark.parametrize("n_broadcast", [0, 7, 250_000])
def test_scores_match_reference_implementation(n_broadcast):
    rng = Random(2)
    training = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80) for _ in range(20)),
        "x" * 100,
    ]
    texts = [*training, *training[:9], generate_text(rng, 20_000)]
    model = learn_class_model(
        with_conflicting_columns(documents(training)),
        n_classes=6,
        n_words=20,
        n_endings=10,
    )
    vocabulary = sorted(
        {word for text in texts for word in split_words(text, lower=True)}
    )
    class_by_word = {
        "": 0,
        **dict(zip(vocabulary, get_word_classes(model, vocabulary))),
    }
    bigrams = [
        pair
        for text in training
        for pair in pairwise(["", *split_words(text, lower=True), ""])
    ]
    counts = Counter(word for _, word in bigrams)
    transitions = Counter((class_by_word[a], class_by_word[b]) for a, b in bigrams)
    tokens_per_class = Counter(class_by_word[word] for _, word in bigrams)
    types_per_class = Counter(class_by_word[word] for word in counts)

    def log_probability(prev_word: str, word: str) -> float:
        a = class_by_word[prev_word]
        b = class_by_word[word]
        n_emitted = types_per_class[b] + 1 if word else 1
        return log10(
            (transitions[a, b] + 0.5)
            / (tokens_per_class[a] + 3)
            * (counts[word] + 0.5)
            / (tokens_per_class[b] + 0.5 * n_emitted)
        )

    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            score_texts(with_conflicting_columns(documents(texts)), model, n_broadcast)
        ),
        strict=True,
    ):
        tokens = [*split_words(text, lower=True), ""]
        unigram = sum(
            log10((counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for word in tokens
        )
        score = sum(log_probability(*pair) for pair in pairwise(["", *tokens]))
        assert tuple(row)[1:5] == pytest.approx(
            (len(tokens), sum(word in counts for word in tokens), unigram, score)
        )


def test_class_assignment_breaks_frequency_ties_by_code_point():
    model = learn_class_model(
        documents(["é z b"] * 5), n_classes=4, n_words=3, n_endings=1
    )
    assert get_word_classes(model, ["b", "z", "é"]).tolist() == [1, 2, 3]


def test_handles_empty_input_and_duplicate_rows():
    model = learn_class_model(documents([]), n_words=5, n_endings=5)
    docs = documents(["two words"])
    results = score_texts(docs.union(docs), model).collect()
    assert [
        (row.n_tokens, row.n_known, round(row.unigram_score, 9)) for row in results
    ] == [(3, 0, 0)] * 2
    assert score_texts(documents([]), model).collect() == []


def test_outperforms_unigram_model_on_held_out_texts(spark):
    results = (
        queries.text_probabilities(spark, data_dir("sf0.001"))
        .where("held_out")
        .collect()
    )
    assert np.mean([row.score > row.base_score for row in results]) > 0.9
