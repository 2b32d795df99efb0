"""Compare posting index matches with a brute-force search. All documents and benchmark items are synthetic."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_passages,
    measure_contamination,
)
from tallyhouse.llm.duckdb_sql import BENCHMARK_OVERLAP
from tallyhouse.llm.postings import PostingIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql, to_multiset, data_dir, make_df

RANDOM = Random(0)
PASSAGE = generate_text(RANDOM, 14)
BENCHMARK_ITEMS = [*EDGE_CASE_TEXTS, PASSAGE, PASSAGE, "a a a a a", "Éé", "b_a"]
BENCHMARK_ITEMS += [" ".join(RANDOM.choices("abc", k=7)) for _ in range(6)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "éé ONE",
    "a " * 30,
    PASSAGE.upper().replace(" ", ",\n"),
    PASSAGE.replace(" ", " so ", 2),
    f"{generate_text(RANDOM, 20_000, common='of')} {PASSAGE}",
    *(" ".join(RANDOM.choices("abcd", k=40)) for _ in range(10)),
]


def terms_of(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_expected_matches(width: int, slop: int) -> list[tuple]:
    matches = []
    tokenized_docs = list(map(terms_of, TEXTS))
    for item_id, item in enumerate(map(terms_of, BENCHMARK_ITEMS)):
        for item_start in range(max(len(item) - width + 1, bool(item))):
            window = item[item_start : item_start + width]
            for doc_id, words in enumerate(tokenized_docs):
                for start in (
                    pos for pos, word in enumerate(words) if word == window[0]
                ):
                    for end in range(
                        start + len(window), start + len(window) + slop + 1
                    ):
                        remaining = iter(words[start:end])
                        if all(term in remaining for term in window):
                            matches.append(
                                (
                                    doc_id,
                                    start,
                                    end,
                                    end - start == len(window),
                                    item_id,
                                    item_start,
                                )
                            )
                            break
    return matches


def benchmark(items: list[str | None]):
    return make_df("item_id bigint, text string", enumerate(items))


@pytest.fixture(scope="module")
def index():
    return PostingIndex.build(
        with_conflicting_columns(documents(TEXTS)).selectExpr(
            "*", "0 AS pos", "0 AS term", "0 AS words"
        )
    )


def test_every_word_has_a_posting(index):
    postings = (
        index.postings.drop("doc_id").where("term <> ''").join(index.documents(), "row")
    )
    expected = [
        (term, doc_id, pos)
        for doc_id, text in enumerate(TEXTS)
        for pos, term in enumerate(terms_of(text))
    ]
    assert to_multiset(postings.select("term", "doc_id", "pos")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("width", "slop"), [(10, 0), (4, 0), (4, 2), (1, 1)])
def test_phrase_and_proximity_search_match_brute_force(index, width, slop):
    assert to_multiset(
        find_passages(index, benchmark(BENCHMARK_ITEMS), width, slop)
    ) == to_multiset(find_expected_matches(width, slop))


def test_metrics_count_overlaps_and_duplicate_items_once_with_broadcast_disabled(
    index, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = with_conflicting_columns(benchmark(BENCHMARK_ITEMS))
    matches = find_expected_matches(5, 0)
    for row, text in zip(
        collect_sorted_by_id(measure_contamination(index, items.union(items), width=5)),
        TEXTS,
        strict=True,
    ):
        doc_matches = [match for match in matches if match[0] == row.doc_id]
        hit_positions = {
            pos for _, start, end, *_ in doc_matches for pos in range(start, end)
        }
        assert tuple(row)[1:] == (
            len(terms_of(text)),
            len(hit_positions),
            sorted({match[4] for match in doc_matches}),
        )


def test_rows_with_null_or_duplicate_ids_are_searched_independently(spark, tmp_path):
    docs = make_df(
        "doc_id bigint, text string",
        [(1, "red x"), (1, "x fox"), (None, "red fox"), (2, "a red fox ran by")],
    )
    PostingIndex.build(docs, str(tmp_path))
    items = make_df("item_id string, text string", [(None, "Red fox.")])
    metrics = measure_contamination(PostingIndex.open(spark, str(tmp_path)), items)
    actual = [(*row[:3], len(row.item_ids)) for row in metrics.collect()]
    assert to_multiset(actual) == to_multiset(
        [(1, 2, 0, 0), (1, 2, 0, 0), (None, 2, 2, 0), (2, 5, 2, 0)]
    )
    assert to_multiset(
        drop_contaminated(docs, metrics).select("doc_id")
    ) == to_multiset([(1,), (1,)])
    assert to_multiset(
        drop_contaminated(docs, metrics, max_share=0.4).select("doc_id")
    ) == to_multiset([(1,), (1,), (2,)])


def test_handles_empty_input(index):
    assert [
        row.n_hit for row in measure_contamination(index, benchmark([])).collect()
    ] == [0] * len(TEXTS)
    assert (
        measure_contamination(
            PostingIndex.build(documents([])), benchmark(BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_sql(spark):
    data_path = data_dir("sf0.01")
    result = queries.benchmark_overlap(spark, data_path)
    assert (
        assert_matches_sql(result, BENCHMARK_OVERLAP, data_path)
        > result.where("contaminated").count()
        > 0
    )
