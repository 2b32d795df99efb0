from __future__ import annotations

import re
from itertools import combinations, takewhile
from random import Random
from zlib import crc32

import pytest

from tallyhouse.llm.fingerprints import (
    ANCHORS,
    STOP_WORDS,
    fingerprint,
    likeness,
    find_matched_documents,
    find_matching_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import to_multiset, make_df


def spot_signatures(text: str | None, length: int = 2, distance: int = 1) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(pos: int, skip_words: frozenset) -> tuple:
        following = [
            word for word in words[pos + 1 : pos + 200] if word not in skip_words
        ]
        return words[pos], *following[distance - 1 :: distance][:length]

    def hash_bucket(word: str) -> int:
        return crc32(word.encode()) % 8

    anchor_chains = {
        build_chain(pos, ANCHORS | STOP_WORDS)
        for pos, word in enumerate(words)
        if word in ANCHORS
    }
    unanchored_positions = [
        pos
        for pos in range(len(words))
        if (ANCHORS | STOP_WORDS).isdisjoint(words[max(pos - 5, 0) : pos + 6])
    ]
    hash_chains = {
        (words[pos], *takewhile(hash_bucket, words[pos + 1 : pos + 33]))
        for pos in unanchored_positions
        if hash_bucket(words[pos]) == 0
    }
    return frozenset(anchor_chains | hash_chains or [text] * bool(text))


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a != b else 1.0


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_likeness_equals_jaccard_similarity_of_signatures(length, distance):
    rng = Random(0)
    base = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of the",
        "red green blue",
        "red green pink",
        base,
        base.upper(),
        make_near_duplicate(rng, base, 9),
    ]
    pairs = [*combinations(texts, 2), (long_text, long_text[:100_000])]
    fingerprints = [fingerprint(side, length, distance) for side in "ab"]
    pairs_df = make_df(
        "doc_id bigint, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    results = collect_sorted_by_id(pairs_df.select("doc_id", likeness(*fingerprints)))
    expected = [
        jaccard(*(spot_signatures(text, length, distance) for text in pair))
        for pair in pairs
    ]
    assert [row[1] for row in results] == pytest.approx(expected)


def test_fingerprint_ignores_navigation_boilerplate():
    article = "The mayor opened a bridge over the wide river"
    texts = [article, f"Home | News | Sport\n{article}\nContact | Imprint", None, ""]
    fingerprints = [
        row.print
        for row in collect_sorted_by_id(
            documents(texts).withColumn("print", fingerprint())
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(fingerprints[0].split()) == 3
        and fingerprints[2:] == ["", ""]
    )


@pytest.mark.parametrize("n_footers", [1, 10])
def test_shared_footer_does_not_dominate_body_without_anchors(n_footers):
    # The bodies and the licence line are synthetic.
    footer = " This page is licensed under the Open Sample Terms." * n_footers
    text_a, text_b = (
        " ".join(f"{stem}{n}" for n in range(200)) + footer for stem in ("kala", "vesi")
    )
    pairs = make_df(
        "doc_id bigint, a string, b string",
        [(0, text_a, text_b), (1, text_a, text_a.replace("kala100", "muu"))],
    )
    unrelated_score, near_duplicate_score = (
        row[1]
        for row in collect_sorted_by_id(
            pairs.select("doc_id", likeness(fingerprint("a"), fingerprint("b")))
        )
    )
    assert unrelated_score < 0.1 and 0.9 < near_duplicate_score < 1


@pytest.mark.parametrize("n_anchors", [0, 1, 2, 3, 12])
def test_fingerprint_is_robust_to_appended_word_at_any_anchor_density(n_anchors):
    words = [
        "the" if n % 8 == 0 and n < 8 * n_anchors else f"kala{n}" for n in range(160)
    ]
    texts = [(n, " ".join(words[:n]), " ".join(words[: n + 1])) for n in range(90, 160)]
    similarities = make_df("doc_id bigint, a string, b string", texts).select(
        likeness(fingerprint("a"), fingerprint("b"))
    )
    assert min(row[0] for row in similarities.collect()) > 0.7


def test_pairs_are_pruned_by_length():
    fingerprints = make_df(
        "a string, b string",
        [("1 2 3 4 5", "1 2 3 4"), ("1 2 3 4 5", "1 2 3"), (None, "")],
    )
    assert [
        row[0]
        for row in fingerprints.select(likeness("a", "b", threshold=0.8)).collect()
    ] == [0.8, 0.0, 1.0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matching_agrees_with_brute_force(threshold):
    rng = Random(1)
    base = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(make_near_duplicate(rng, base[:n], n % 7) for n in range(200, 900, 10)),
    ]
    signature_sets = [spot_signatures(text) for text in texts]
    canonical_ids = {
        n: signature_sets.index(signatures)
        for n, signatures in enumerate(signature_sets)
        if signatures
    }
    fingerprints = with_conflicting_columns(documents(texts)).withColumn(
        "fingerprint", fingerprint()
    )
    pairs, members = find_matching_pairs(fingerprints.union(fingerprints), threshold)
    scored_pairs = [
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(sorted(set(canonical_ids.values())), 2)
    ]
    assert to_multiset(pairs) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= threshold
    ) and to_multiset(members) == to_multiset(canonical_ids.items())
    matched_ids = {
        n
        for pair in combinations(canonical_ids, 2)
        if jaccard(*(signature_sets[n] for n in pair)) >= threshold
        for n in pair
    }
    assert to_multiset(
        find_matched_documents(fingerprints.union(fingerprints), threshold)
    ) == to_multiset(zip(matched_ids))


def test_empty_or_null_input_returns_no_matches():
    assert [
        df.collect()
        for df in find_matching_pairs(make_df("doc_id bigint, fingerprint string"))
    ] == [[], []]
    assert find_matched_documents(
        make_df("doc_id bigint, fingerprint string", [(None, "A"), (1, "A"), (2, None)])
    ).isEmpty()
