"""Pipeline that turns raw documents into packed training sequences using the ``tallyhouse.llm`` operators.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage except the last
preserves its input columns. Null and empty texts are dropped in the first stage, duplicate rows in the third, and
empty input produces empty output. Texts are never truncated. Extra columns pass through unchanged, even if their
names collide with columns used by an operator.

Usage: spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_profiles,
)
from tallyhouse.llm.mixing import assign_round_robin_weights, mix_sources
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.quality_rules import filter_by_quality
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import RollingTable

MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language matches a profile trained on the labelled documents.

    Texts with no letters or a tie between languages are dropped. Duplicate rows and null ids get no special handling.
    """
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), train_language_profiles(docs)
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Only the text is checked, and null counts as too short."""
    return filter_by_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    For duplicate ids the longest text is kept, with ties broken by text hash. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, using the input word count as the budget.

    Null is treated as its own source. Documents are sampled in hash order, and those with no words are dropped.
    """
    mixed = mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return (
        mixed.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, assigned sequence and offset in that sequence.

    Null text yields only the end-of-document id. Duplicate rows are packed separately; length ties are broken by hash.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_LENGTH, END_OF_DOCUMENT), SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_table = RollingTable()
    for _, stage in STAGES:
        docs = scratch_table.advance(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
