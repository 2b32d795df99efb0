from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import duckdb_sql, queries
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyhouse.llm.parity import JaccardSimilarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    make_near_duplicate,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset, data_dir, make_df


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(
    shingle_sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    non_empty = [
        (n, shingle_set) for n, shingle_set in enumerate(shingle_sets) if shingle_set
    ]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(non_empty, 2)
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def generate_corpus(seed: int) -> list[str | None]:
    """Generate exact duplicates, borderline near-duplicates, successive edits, prefixes and shared boilerplate."""
    rng = Random(seed)
    base = generate_text(rng, 130)
    footer = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(15):
        edit_chain.append(make_near_duplicate(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        *edit_chain,
        *[base] * 5,
    ]
    texts += [make_near_duplicate(rng, base, rng.randint(1, 5)) for _ in range(90)]
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {footer}" for _ in range(40)]
    texts += [
        " ".join(base.split()[:n])
        for n in (*range(1, 24), 30, 34, 35, 37, 62, 66, 67, 70)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "tile"),
    [(3, 0.9, 1500), (5, 0.8, 700), (1, 0.4, 250_000), (2, 1, 500)],
)
def test_clusters_match_brute_force(width, threshold, tile):
    texts = generate_corpus(width)
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for a, b in all_links(shingle_sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    results = collect_sorted_by_id(
        cluster_near_duplicates(
            with_conflicting_columns(documents(texts)), width, threshold, tile
        )
    )
    assert [(row.n_shingles, row.component_id) for row in results] == list(
        zip(map(len, shingle_sets), labels)
    )


def test_similar_pairs_and_membership_match_brute_force():
    texts = generate_corpus(0)
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = {
        n: shingle_sets.index(shingle_set)
        for n, shingle_set in enumerate(shingle_sets)
        if shingle_set
    }
    pairs, members = find_similar_pairs(documents(texts), tile_shingles=3000)
    assert to_multiset(members) == to_multiset(canonical_ids.items())
    expected = [
        (a, b, score)
        for (a, b), score in all_links(shingle_sets, 0.8).items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert to_multiset(pairs) == to_multiset(expected)


def test_similar_sets_share_a_band_and_differ_within_slack():
    rng = Random(1)
    words = [f"w{n}" for n in range(400)]
    for threshold in (Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)):
        for size in range(1, 300):
            superset = rng.sample(words, size)
            subset = superset[: -(-size * threshold.numerator // threshold.denominator)]
            rows = (
                JaccardSimilarity(1, threshold)
                .sketch(pa.array([" ".join(subset), " ".join(superset)]))
                .to_pylist()
            )
            subset_sketch = rows[0]["sketches"][-1]
            (superset_sketch,) = [
                sketch
                for sketch in rows[1]["sketches"]
                if sketch["band"] == subset_sketch["band"]
            ]
            shared = set(subset_sketch["cells"]) & set(superset_sketch["cells"])
            assert shared and all(
                len(sketch["cells"]) - len(shared) <= sketch["slack"]
                for sketch in (subset_sketch, superset_sketch)
            )


def test_handles_long_texts_and_duplicate_or_null_ids():
    rng = Random(2)
    long_text = generate_text(rng, 50_000)
    short_text = generate_text(rng, 50)
    other_text = generate_text(rng, 50)
    half_overlap = (
        " ".join(long_text.split()[:25_000]) + " " + generate_text(rng, 25_000)
    )
    rows = [
        (1, long_text),
        (2, make_near_duplicate(rng, long_text, 99)),
        (3, half_overlap),
        (4, short_text),
        (4, short_text),
        (5, other_text),
        (None, short_text),
    ]
    docs = with_conflicting_columns(
        make_df("doc_id bigint, text string", [*rows, (6, short_text), (6, other_text)])
    )
    expected_clusters = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 4),
        (6, 4),
        (None, None),
    ]
    assert to_multiset(cluster_near_duplicates(docs).drop("n_shingles")) == to_multiset(
        expected_clusters
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.where("doc_id IN (1, 3, 4)").distinct()
    )


def test_keeps_longest_text_for_duplicate_id():
    docs = make_df(
        "doc_id bigint, text string",
        [(1, None), (1, "a b"), (1, "c d e"), (1, "f"), (2, None)],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [(1, "c d e"), (2, None)]
    )


def test_handles_empty_input_and_empty_texts():
    assert cluster_near_duplicates(documents([])).collect() == []
    assert to_multiset(cluster_near_duplicates(documents([None, ""]))) == to_multiset(
        [(0, 0, 0), (1, 0, 1)]
    )


def test_near_duplicate_classes_matches_sql(spark):
    data_path = data_dir("sf0.01")
    result = queries.near_duplicate_classes(spark, data_path)
    assert assert_matches_sql(result, duckdb_sql.NEAR_DUPLICATE_CLASSES, data_path) > 0


def test_census_sketch_keeps_all_cells_and_caps_counts_at_two():
    def count_cells(sketch_rows: pa.Array) -> Counter:
        return Counter(
            cell % 2**48
            for row in sketch_rows.to_pylist()
            for band in row["sketches"]
            for cell in band["cells"]
        )

    duplicate_text, unique_text = (
        " ".join(f"{stem}{n}" for n in range(200)) for stem in ("copy", "own")
    )
    texts = pa.array([duplicate_text] * 300 + [unique_text, ""])
    similarity = JaccardSimilarity(5, Fraction(4, 5))
    expected = {
        cell: min(n, 2) for cell, n in count_cells(similarity.sketch(texts)).items()
    }
    assert count_cells(similarity.census_sketch(texts)) == expected and set(
        expected.values()
    ) == {1, 2}
    assert not count_cells(similarity.census_sketch(pa.array([""])))
