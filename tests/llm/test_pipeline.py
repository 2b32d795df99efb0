from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.chat import format_turns
from tallyhouse.llm.fingerprints import fingerprint
from tests.llm.corpus import with_conflicting_columns, make_near_duplicate, split_words
from tests.llm.test_language_id import generate_language_text
from tests.llm.test_packing import assert_gapless
from tests.llm.test_token_counts import encode
from tests.support import data_dir, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (generate_language_text(language, 150, n), language)
        for n, language in enumerate(["north", "south"] * 10)
    ]
    # Synthetic bad records that the pipeline should filter out.
    unknown_language = [
        (None, None),
        ("", "north"),
        ("1 2 3", "north"),
        (
            f"{generate_language_text('north', 60)} {generate_language_text('south', 50)}",
            None,
        ),
    ]
    low_quality = [
        (generate_language_text("north", 9), "north"),
        (generate_language_text("north", 99).replace(" ", "### "), "north"),
    ]
    duplicates = [clean[0], (make_near_duplicate(Random(0), clean[2][0], 1), "north")]
    texts = [*clean, *duplicates, *low_quality, *unknown_language]
    records = [
        (n, text, lang, [None, "a", "b"][n % 3], len(text or ""))
        for n, (text, lang) in enumerate(texts)
    ]
    docs = input_df = with_conflicting_columns(make_df(SCHEMA, [*records, records[1]]))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())

    language_filtered, quality_filtered, deduplicated, mixed, packed = results
    assert sorted(row.doc_id for row in language_filtered) == sorted([1, *range(24)])
    assert sorted(row.doc_id for row in quality_filtered) == sorted([1, *range(22)])
    assert sorted(row.doc_id for row in deduplicated) == list(range(20))
    assert Counter(row.source for row in mixed for _ in split_words(row.text)) == {
        "a": 1875,
        "b": 750,
        None: 375,
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert sum(row.length for row in packed) == sum(
        len(encode(row.text)) + 1 for row in mixed
    )
    assert_gapless(packed, 1024)


def test_packs_long_text_without_truncation_and_drops_null_id(spark, tmp_path):
    long_text = generate_language_text("north", 60_000)
    make_df(
        SCHEMA,
        [(1, long_text, "north"), (None, generate_language_text("north", 150, 1))],
    ).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    assert packed.collect() == [(1, len(encode(long_text)) + 1)]


def test_handles_empty_corpus(spark, tmp_path):
    make_df(SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.source_mix,
        lambda spark, data_path: queries.read_corpus_table(spark, data_path).select(
            fingerprint()
        ),
        lambda spark, data_path: format_turns(
            queries.read_corpus_table(spark, data_path, "conversations")
        ),
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, capsys, query):
    query(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
