"""Queries that run each operator on the full ``documents`` table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import align_tokenizers
from tallyhouse.llm.class_model import learn_class_model, score_texts
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.expressions import assign_fold, text_or_empty
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.language_id import identify_languages, train_language_profiles
from tallyhouse.llm.mixing import assign_round_robin_weights, plan_mix
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.postings import PostingIndex
from tallyhouse.llm.quality_rules import DEFAULT_RULES, evaluate_quality
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import train_toxicity_model, score_toxicity

TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, an over-limit flag, and how many characters fit the token limit."""
    return count_tokens(
        read_corpus_table(spark, data_dir), budgets=[TOKEN_LIMIT]
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("chars_within")[0].alias("chars_within_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether they flag it as short or repetitive, and whether all rules pass."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = DEFAULT_RULES["too_short"](F.col) | DEFAULT_RULES[
        "repeated_passages"
    ](F.col)
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir), reported=measures)
    return quality_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and span count, with one of five folds held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(5) == 0
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, using up to three epochs."""
    docs = read_corpus_table(spark, data_dir)
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with the labels of one of three folds held out from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    is_held_out = assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and class-based models, holding out one of five folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(5) == 1
    model = learn_class_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum replacing its token IDs."""
    pieces_df = tokenize_into_pieces(
        read_corpus_table(spark, data_dir), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark``, with a checksum of the matching item IDs."""
    index = PostingIndex.build(read_corpus_table(spark, data_dir))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), width=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across the two default tokenizers, with a checksum of the alignment groups."""
    alignment = align_tokenizers(
        read_corpus_table(spark, data_dir), condense=lambda groups: F.sha2(groups, 256)
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")
