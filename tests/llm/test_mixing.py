from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import to_multiset, make_df

SCHEMA = "doc_id bigint, source string, text string"


def weights(**source_weights: float | None):
    return make_df("source string, weight double", source_weights.items())


@pytest.fixture
def docs():
    """Return documents from sources of 60, 3000, 600, 0 and 340 words, which the tests weight 5, 2, 1, 5 and 2."""
    sizes = (
        [("B", 6)] * 10
        + [("a", 7), ("a", 13)] * 150
        + [("b", 30)] * 20
        + [("c", 0)]
        + [(None, 17)] * 20
    )
    rows = [
        (n, source, " w\n" * size or None) for n, (source, size) in enumerate(sizes)
    ]
    return make_df(SCHEMA, Random(0).sample(rows, len(rows)))


def test_assigns_weights_in_code_point_order_with_nulls_last(docs):
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "c": 5,
        None: 2,
    }


def test_redistributes_excess_from_capped_sources_and_meets_exact_budgets(
    docs, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plan = plan_mix(
        with_conflicting_columns(docs), assign_round_robin_weights(docs, (5, 2, 1))
    ).collect()
    targets = {"B": 180, "a": 2800 * 2 / 3, "b": 2800 / 3, "c": 0, None: 1020}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row.draw
        )
        word_doc_ids = [
            row.doc_id for _ in range(3) for row in rows for _ in range(row.size)
        ]
        assert +Counter({row.doc_id: row.taken for row in rows}) == Counter(
            word_doc_ids[: round(target)]
        )
    configure({"spark.sql.shuffle.partitions": "7"})
    assert to_multiset(
        plan_mix(docs.repartition(5), assign_round_robin_weights(docs, (5, 2, 1)))
    ) == to_multiset(map(tuple, plan))


def test_mixed_word_counts_match_plan(docs):
    weights_df = assign_round_robin_weights(docs, (5, 2, 1))
    mixed = mix_sources(with_conflicting_columns(docs), weights_df)
    word_counts = Counter()
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text) and row.group == "extra"
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == +Counter(
        dict(plan_mix(docs, weights_df).select("doc_id", "taken").collect())
    )
    assert mixed.columns == with_conflicting_columns(docs).columns


def test_handles_duplicate_rows_unweighted_sources_and_long_text():
    rows = [(1, "a", "w w")] * 5 + [
        (2, "b", "w " * 99_990),
        (3, "c", ""),
        (None, "d", "w " * 100),
    ]
    plan = plan_mix(
        make_df(SCHEMA, rows),
        weights(a=7.0, b=993.0, c=float("nan"), d=None),
        share=1000 / 100_100,
    )
    expected = [("a", 2)] * 3 + [("a", 1), ("a", 0), ("b", 993), ("c", 0), ("d", 0)]
    assert to_multiset(plan.select("source", "taken")) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows",
    [[(1, 3), (1, 197)], [(1, 8)] * 25, [(None, 3), (None, 17)] * 10],
    ids=["texts that share an id", "repeated rows", "missing ids"],
)
def test_mix_meets_budget_with_duplicate_or_null_ids(rows):
    docs = make_df(
        SCHEMA, [(doc_id, "a", "w " * size) for doc_id, size in rows]
    ).repartition(3)
    mixed = mix_sources(docs, weights(a=1.0), share=1.25).collect()
    assert sum(len(split_words(row.text)) for row in mixed) == 250


def test_handles_empty_input():
    assert (
        mix_sources(
            make_df(SCHEMA), assign_round_robin_weights(make_df(SCHEMA), (1,))
        ).collect()
        == []
    )
