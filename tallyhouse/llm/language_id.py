"""Span-level language identification.

A word's script determines its candidate languages, which are scored by naive Bayes on its character n-grams. The
Viterbi algorithm then finds the best label sequence over all words, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    to_list_array,
    map_texts,
    records,
    find_run_starts,
    share,
    slice_texts,
)
from tallyhouse.llm.expressions import sanitize_utf8, is_sampled, with_struct_fields
from tallyhouse.llm.letters import N_SCRIPTS, Alphabet, hashed_ngrams
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"

_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 17
_N_FEATURES = 2**_HASH_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Per-word penalties in nats: the cap for candidate languages, and the fixed penalty for all others.
_MAX_EVIDENCE = 6.0
_SCRIPT_MISMATCH_PENALTY = 1000.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start bigint, length bigint, lang string>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The hashed n-grams observed for each language, and the scripts it is written in.

    An n-gram's gain is its log-probability minus that of an unseen n-gram, which is the same in every language.
    """

    languages: list[str]
    ngram_gains: list[tuple[np.ndarray, np.ndarray]]
    candidates: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: pa.Array, scripts: np.ndarray) -> np.ndarray:
        """Return each word's score per language, relative to its best candidate language."""
        scores = np.zeros((len(self.languages), len(words)))
        gain_lookup = np.zeros(_N_FEATURES, np.float32)
        for word_ids, features in hashed_ngrams(words, _ORDERS, _HASH_BITS):
            for language_scores, (seen_features, gains) in zip(
                scores, self.ngram_gains
            ):
                gain_lookup[seen_features] = gains
                language_scores += np.bincount(
                    word_ids, gain_lookup[features], len(words)
                ) / len(_ORDERS)
                gain_lookup[seen_features] = 0
        is_candidate = self.candidates[:, scripts]
        relative_scores = scores - scores.max(
            axis=0, where=is_candidate, initial=-np.inf
        )
        return np.where(
            is_candidate,
            np.maximum(relative_scores, -_MAX_EVIDENCE),
            -_SCRIPT_MISMATCH_PENALTY,
        ).T.astype(np.float32, order="C")


def train_language_profiles(
    labelled: DataFrame, docs_per_language: int = 4000, max_rows: int = 1_000_000
) -> LanguageProfiles:
    """Train profiles on the ``text`` and ``lang`` of about ``docs_per_language`` full documents per language.

    Any number of languages is supported. If the sample would exceed ``max_rows`` documents, that limit is split evenly
    between them. Only n-grams from the sample are stored, so it also bounds the model size. Unlabelled rows and labels
    with no words are ignored.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", sanitize_utf8().alias("text")
    )
    doc_counts = materialize(labelled.groupBy("lang").count())
    alphabet = Alphabet()
    quota = min(docs_per_language, max_rows / max(doc_counts.count(), 1))
    sample = (
        join_lookup(labelled, doc_counts, "lang")
        .where(is_sampled(quota / F.col("count")))
        .select("lang", "text")
    )
    partial_counts = sample.mapInArrow(
        partial(_count_features, alphabet), "lang string, feature int, n double"
    )
    feature_counts = partial_counts.groupBy("lang", "feature").agg(
        F.sum("n").alias("n")
    )
    features_by_lang = feature_counts.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("feature", "n"))).alias("seen")
    )
    lang_stats = (
        features_by_lang.join(doc_counts, "lang")
        .toArrow()
        .sort_by([("count", "descending"), ("lang", "ascending")])
    )

    gains = []
    candidates = np.zeros((len(lang_stats), N_SCRIPTS), bool)
    for lang_features, is_candidate in zip(lang_stats["seen"], candidates):
        features, n = (values.to_numpy() for values in lang_features.values.flatten())
        n_ngrams = np.searchsorted(features, _N_FEATURES)
        # Smooth relative frequencies rather than counts so that an unseen n-gram costs the same in every language.
        gains.append(
            (
                features[:n_ngrams].copy(),
                np.log1p(10 * _N_FEATURES * n[:n_ngrams] / n[:n_ngrams].sum()).astype(
                    np.float32
                ),
            )
        )
        is_candidate[features[n_ngrams:] - _N_FEATURES] = (
            n[n_ngrams:] >= _MIN_SCRIPT_SHARE * n[n_ngrams:].sum()
        )
    candidates[:, ~candidates.any(axis=0)] = True
    return LanguageProfiles(lang_stats["lang"].to_pylist(), gains, candidates, alphabet)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from the full text alone and without a shuffle.

    ``spans`` cover the text. Each has a zero-based ``start`` and a ``length``, both in characters, and a ``lang``.
    ``lang_pred`` is the language with the most letters, with ties broken by most training documents and then by name.
    ``score`` is its fraction of the letters times its probability for those words. ``switch_penalty`` is in nats.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if ``profiles`` has no
    languages. There is one output row per input row, including duplicates.
    """
    get_profiles = share(docs.sparkSession, profiles)
    slice_bytes = SLICE_BYTES * 8 // max(len(profiles.languages), 8)
    return with_struct_fields(
        docs,
        map_texts(
            "text",
            lambda: partial(_predict_batch, get_profiles(), switch_penalty),
            _RESULT_SCHEMA,
            slice_bytes,
        ),
    )


def viterbi_decode(
    scores: np.ndarray, words: TokenizedTexts, penalty: float
) -> np.ndarray:
    """Return the word labels that maximize each text's sum of ``scores`` minus ``penalty`` per label switch.

    The forward pass is vectorized across texts, one word position at a time. Where the top label leads all others by
    more than ``penalty``, it is on the best path regardless of later words, so only the short ambiguous segments in
    between need backtracking.
    """
    lengths = np.diff(words.bounds)
    longest_first = np.argsort(-lengths)
    starts = words.bounds[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = scores[words.index]
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, n_texts in enumerate(n_active.tolist()):
        positions = starts[:n_texts] + step
        totals = np.maximum(prev_scores[:n_texts], -penalty) + path_scores.take(
            positions, axis=0
        )
        path_scores[positions] = prev_scores = totals - totals.max(
            axis=1, keepdims=True
        )

    labels = path_scores.argmax(axis=1)
    is_ambiguous = (path_scores >= -penalty).sum(axis=1) > 1
    is_ambiguous[words.bounds[1:][lengths > 0] - 1] = False
    positions = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while len(positions):
        next_labels = labels[positions + 1]
        labels[positions] = np.where(
            path_scores[positions, next_labels] >= -penalty,
            next_labels,
            labels[positions],
        )
        positions = positions[is_ambiguous[positions - 1]] - 1
    return labels


def _count_features(
    alphabet: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count hashed n-grams and scripts per language. Script feature ids are offset by ``_N_FEATURES``."""
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = np.zeros(_N_FEATURES + N_SCRIPTS)
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words, _ = alphabet.split(texts)
                word_counts = np.bincount(words.index)
                counts[_N_FEATURES:] += np.bincount(
                    alphabet.describe(words.distinct)[0], word_counts, N_SCRIPTS
                )
                for word_ids, features in hashed_ngrams(
                    words.distinct, _ORDERS, _HASH_BITS
                ):
                    counts[:_N_FEATURES] += np.bincount(
                        features, word_counts[word_ids], _N_FEATURES
                    )
            seen_features = np.flatnonzero(counts)
            names = pa.repeat(language, len(seen_features))
            yield pa.record_batch(
                {
                    "lang": names,
                    "feature": seen_features.astype(np.int32),
                    "n": counts[seen_features],
                }
            )


def _predict_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> pa.Array:
    names = pa.array([*profiles.languages, UNDETERMINED])
    n_labels = max(len(profiles.languages), 1)
    words, word_starts = profiles.alphabet.split(texts)
    scripts, n_letters = profiles.alphabet.describe(words.distinct)
    scores = (
        profiles.word_scores(words.distinct, scripts)
        if profiles.languages
        else np.zeros((len(scripts), 1))
    )
    labels = viterbi_decode(scores, words, penalty)
    text_ids = words.owners()

    text_label_keys = text_ids * n_labels + labels
    letter_counts = np.bincount(
        text_label_keys, n_letters[words.index], len(texts) * n_labels
    ).reshape(-1, n_labels)
    main_labels = letter_counts.argmax(axis=1)
    is_known = letter_counts.any(axis=1) & bool(profiles.languages)
    has_main_label = labels == main_labels[text_ids]
    main_text_ids = text_ids[has_main_label]
    main_word_ids = words.index[has_main_label]
    log_scores = np.array(
        [
            np.bincount(main_text_ids, language_scores[main_word_ids], len(texts))
            for language_scores in scores.T
        ],
        float,
    )
    odds = np.exp(log_scores - log_scores.max(axis=0))
    confidence = odds[main_labels, np.arange(len(texts))] / odds.sum(axis=0)
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    run_starts = find_run_starts(text_label_keys)
    run_starts = run_starts[is_known[text_ids[run_starts]]]
    return records(
        lang_pred=names.take(np.where(is_known, main_labels, len(names) - 1)),
        score=np.where(is_known, letter_fraction * confidence, 0.0),
        spans=_build_spans(
            texts,
            text_ids[run_starts],
            word_starts[run_starts],
            names.take(labels[run_starts]),
        ),
    )


def _build_spans(
    texts: pa.Array, text_ids: np.ndarray, starts: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Build spans by extending each run of words to the next run, and the first and last to the text boundaries."""
    starts[find_run_starts(text_ids)] = 0
    next_starts = np.roll(starts, -1)
    ends = np.where(
        next_starts > 0, next_starts, pc.utf8_length(texts).to_numpy()[text_ids]
    )
    spans = records(start=starts, length=ends - starts, lang=languages)
    return to_list_array(spans, np.searchsorted(text_ids, np.arange(len(texts) + 1)))
