from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from math import exp, log
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.batches import TokenizedTexts, lengths_to_offsets
from tallyhouse.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import data_dir, make_df

# Three synthetic languages, each defined by its syllables and common words.
LANGUAGES = {
    "north": ("th sh ing er wh ea".split(), "the and"),
    "south": ("ción ñe que ado rr ja".split(), "el los"),
    "east": ("ко ла ни ст во ре".split(), "и не"),
}


def generate_language_text(language: str, n_words: int, seed: int = 99) -> str:
    return generate_text(Random(seed), n_words, *LANGUAGES[language])


@pytest.fixture(scope="module")
def profiles():
    rows = [
        (n, generate_language_text(language, 50, n), language)
        for n, language in enumerate([*LANGUAGES] * 8)
    ]
    rows += [(100, None, "north"), (101, "unlabelled", None), (102, "123", "wordless")]
    return train_language_profiles(
        with_conflicting_columns(
            make_df("doc_id bigint, text string, lang string", rows)
        )
    )


def test_viterbi_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    lengths = [0, 1, 6, 0, 3, 7, 7, 2, 0]
    for penalty in (0.0, 0.5, 2.0, 50.0):
        scores, offsets = rng.normal(size=(sum(lengths), 3)), lengths_to_offsets(
            lengths
        )
        labels = viterbi_decode(
            scores, TokenizedTexts(None, np.arange(len(scores)), offsets), penalty
        )
        for start, stop in pairwise(offsets):

            def score_path(path):
                n_switches = sum(np.diff(path) != 0)
                return (
                    sum(scores[pos, label] for pos, label in enumerate(path, start))
                    - penalty * n_switches
                )

            assert score_path(labels[start:stop]) == pytest.approx(
                max(map(score_path, product(range(3), repeat=stop - start)))
            )


def test_spans_split_at_language_switches(profiles):
    segments = [
        ("north", "😀 " + generate_language_text("north", 60) + ". "),
        ("south", generate_language_text("south", 20) + " "),
        ("east", "Кола!"),
    ]
    (row,) = identify_languages(
        documents(["".join(text for _, text in segments)]), profiles
    ).collect()
    assert [
        (span.lang, row.text[span.start : span.start + span.length])
        for span in row.spans
    ] == segments
    assert row.lang_pred == "north" and 0.6 < row.score < 0.85


def test_single_foreign_word_switches_language_only_if_script_differs(profiles):
    texts = [
        f"{generate_language_text('north', 20)} {word} {generate_language_text('north', 20)}"
        for word in ("ciónado", "кола")
    ]
    assert [
        len(row.spans)
        for row in collect_sorted_by_id(identify_languages(documents(texts), profiles))
    ] == [1, 3]


def test_handles_edge_case_texts(profiles):
    texts = [
        None,
        "",
        "12 ?! 😀 \u0301",
        "漢字",
        generate_language_text("north", 100)
        + " "
        + generate_language_text("south", 30_000),
    ]
    docs = with_conflicting_columns(documents(texts))
    predictions = collect_sorted_by_id(
        identify_languages(docs.union(docs), profiles).drop("text")
    )
    assert predictions[::2] == predictions[1::2]
    assert [(row.lang_pred, row.score, row.spans) for row in predictions[:6]] == [
        ("und", 0.0, [])
    ] * 6
    assert predictions[6].lang_pred in LANGUAGES and predictions[
        6
    ].score == pytest.approx(1 / 3, abs=0.1)
    assert predictions[8].lang_pred == "south"


def test_predictions_match_naive_bayes_with_brute_force_decoding():
    training = {"one": "abba cab bab ab dab", "two": "dad cad add ad cab bad"}
    texts = ["ab", "cab", "dad ab add", "abba bab dad add ad", "bad dab"]
    train_df = make_df(
        "doc_id bigint, lang string, text string",
        [(0, *pair) for pair in training.items()],
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(texts), train_language_profiles(train_df), switch_penalty=7
        )
    )

    def ngrams(word: str) -> list[str]:
        return [
            f" {word} "[pos : pos + n]
            for n in (1, 2, 3, 4)
            for pos in range(min(len(word) + 3 - n, len(word) + 1))
        ]

    def get_relative_scores(word: str) -> dict[str, float]:
        ngram_counts = {
            lang: Counter(gram for token in text.split() for gram in ngrams(token))
            for lang, text in training.items()
        }
        scores = {
            lang: sum(log(n[g] / n.total() + 0.1 / 2**17) for g in ngrams(word)) / 4
            for lang, n in ngram_counts.items()
        }
        return {
            lang: max(score - max(scores.values()), -6)
            for lang, score in scores.items()
        }

    for words, row in zip(map(str.split, texts), predictions, strict=True):

        def score_path(path: tuple[str, ...]) -> float:
            n_switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(get_relative_scores(word)[lang] for word, lang in zip(words, path))
                - 7 * n_switches
            )

        best_path = max(product(training, repeat=len(words)), key=score_path)
        words_by_lang = {
            lang: [word for word, label in zip(words, best_path) if label == lang]
            for lang in training
        }
        main_lang = max(training, key=lambda lang: len("".join(words_by_lang[lang])))
        odds = {
            lang: exp(
                sum(
                    get_relative_scores(word)[lang] for word in words_by_lang[main_lang]
                )
            )
            for lang in training
        }
        char_fraction = len("".join(words_by_lang[main_lang])) / len("".join(words))
        assert (row.lang_pred, row.score) == (
            main_lang,
            pytest.approx(
                char_fraction * odds[main_lang] / sum(odds.values()), rel=1e-4
            ),
        )


def test_supports_many_languages_and_breaks_ties_by_document_count():
    words = [chr(0x4E00 + 2 * n) * 2 + chr(0x4E01 + 2 * n) for n in range(600)]
    train_df = make_df(
        "doc_id bigint, text string, lang string",
        [(n, words[n], f"l{n}") for n in [*range(600), 8]],
    )
    texts = [*words, f"{words[7]} {words[8]}", f"{words[5]} {words[4]}"]
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(texts), train_language_profiles(train_df), switch_penalty=1
        )
    )
    assert [row.lang_pred for row in predictions] == [
        f"l{n}" for n in [*range(600), 8, 4]
    ]
    assert 20 < len(train_language_profiles(train_df, max_rows=50).languages) < 80


def test_handles_empty_input(profiles):
    empty_profiles = train_language_profiles(
        make_df("doc_id bigint, text string, lang string")
    )
    assert (
        identify_languages(documents(["some words"]), empty_profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(documents([]), profiles).collect() == []
    assert identify_languages(documents([None]), profiles).first().lang_pred == "und"


def test_held_out_accuracy(spark):
    docs = queries.read_corpus_table(spark, data_dir("sf0.01"))
    predictions = (
        queries.predicted_languages(spark, data_dir("sf0.01"))
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)
