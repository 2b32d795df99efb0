from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tallyhouse.llm import duckdb_sql, queries
from tallyhouse.llm.quality_rules import (
    DEFAULT_RULES,
    evaluate_quality,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset, data_dir


def measured(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_implementation():
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\n \n"], [9, 5, 1, 1, 1], k=n))
        for n in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        generate_text(rng, 30_000) * 2,
    ]
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = collect_sorted_by_id(
        evaluate_quality(documents(texts), reported=metrics).drop("text")
    )
    assert [tuple(row[name] for name in metrics) for row in results] == list(
        map(measured, texts)
    )


def test_each_rule_rejects_its_defect_and_accepts_clean_text():
    words = generate_text(Random(1), 60).split()
    # Synthetic texts, each with a deliberate defect.
    bad_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:15]),
        "repeated_lines": " ".join(words) + "\nread more" * 4,
        "stutter": " ".join(f"{word} {word}" for word in words),
        "symbols": "### ".join(words),
        "few_letters": " 12345 ".join(words),
        "shouting": " ".join(words).upper(),
        "odd_word_length": " ".join(word * 5 for word in words),
    }
    assert bad_text_by_rule.keys() == DEFAULT_RULES.keys()
    for name, text in bad_text_by_rule.items():
        result_df = evaluate_quality(
            documents([text, " ".join(words[:20])]), {name: DEFAULT_RULES[name]}
        )
        assert [
            (row.rejected_by, row.kept) for row in collect_sorted_by_id(result_df)
        ] == [(name, False), (None, True)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rng = Random(2)
    docs = documents(
        ("!" if n % 2 else "") + ("?" if n % 10 == 0 else "") + generate_text(rng, 2000)
        for n in range(60)
    )
    rules = {
        "costly": lambda get_column: (get_column("n_repeat_words") >= 0)
        & get_column("text").startswith("!"),
        "rare": lambda get_column: get_column("text").startswith("?"),
        "cheap": lambda get_column: get_column("text").startswith("!"),
    }
    estimates = order_rules(docs, rules)
    assert {estimate.name: estimate.rejection for estimate in estimates} == {
        "cheap": 0.5,
        "rare": 0.1,
        "costly": 0.0,
    }
    assert (
        estimates[-1].name == "costly"
        and estimates[-1].nanoseconds > estimates[0].nanoseconds
    )


def test_evaluation_short_circuits_after_first_rejection():
    rules = {
        "all": lambda get_column: get_column("n_words") >= 0,
        "unreached": lambda get_column: F.raise_error(get_column("text")).cast(
            "boolean"
        ),
    }
    assert (
        evaluate_quality(documents(["a", "b"]), rules, sample_size=0)
        .where("rejected_by = 'all'")
        .count()
        == 2
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input():
    docs = with_conflicting_columns(documents([generate_text(Random(3), 50), None]))
    assert to_multiset(filter_by_quality(docs.union(docs))) == to_multiset(
        docs.union(docs).where("doc_id = 0")
    )
    assert [
        (row.kept, row.n_words) for row in collect_sorted_by_id(evaluate_quality(docs))
    ] == [(True, 50), (False, 0)]
    assert (
        filter_by_quality(documents([])).collect() == []
        and filter_by_quality(docs, rules={}).count() == 2
    )


def test_quality_verdicts_query_matches_duckdb(spark):
    folder = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.quality_verdicts(spark, folder), duckdb_sql.QUALITY_VERDICTS, folder
        )
        > 0
    )
