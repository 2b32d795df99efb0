"""Score texts with a class bigram model. See Brown et al., "Class-Based n-gram Models of Natural Language" (1992).

P(word | previous word) = P(class | previous class) * P(word | class), both with additive smoothing. A text is
tokenized into its words, with ASCII letters lowercased, plus one end token.

Every word in the corpus has its own count. Each word that occurs at least ``min_count`` times is its own clustering
unit, with no cap on their number. Rarer words have too few neighbours to cluster reliably, so they are bucketed by
suffix, as are unknown words. The vocabulary, bigrams and class assignments grow with the corpus and stay distributed.
A bounded number of the most frequent entries (the hot keys) are broadcast, and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    map_texts,
    broadcast_lazy,
    pack_binary,
    records,
    share,
    slice_texts,
    limit_arrow_batch_size,
    split_words,
    unpack_binary,
)
from tallyhouse.llm.exchange import exchange_classes, exchange_classes_distributed
from tallyhouse.llm.expressions import sanitize_utf8
from tallyhouse.llm.neighbours import (
    NeighbourTable,
    count_neighbours,
    collect_first_classes,
)
from tallyhouse.llm.word_index import WordIndex
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.operators.skew import TILES_PER_TASK
from tallyhouse.sources.catalog import create_literal_df
from tallyhouse.sources.scratch import RollingTable, materialize, eager_shuffle_cleanup

# Pseudocount added to every count. An unknown word gets only this.
SMOOTHING = 0.5

_SUFFIX_LENGTH = 3
_N_SUFFIX_HASHES = 2**18
# Only short words are collected to the driver, so limiting their number also limits their size in bytes.
_IS_SHORT_WORD = "octet_length(word) <= 64"
_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, path binary, rest array<string>"


@dataclass(frozen=True)
class SuffixBuckets:
    """A lookup from suffix hash to a positive id: the unit or class of rare and unknown words with that suffix."""

    values: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up each word's unit or class id by its suffix."""
        return self.values[_hash_suffixes(words)]


@dataclass(frozen=True)
class ClassModel:
    """A vocabulary of ``word``, ``count`` and ``class``, with smoothed class transition probabilities.

    ``class`` is null for words that take their class from the suffix buckets in ``pools``.
    ``log_steps[a, b]`` is log10(P(b | a) / smoothed size of b). Add log10 of a word's smoothed count to score it.
    """

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    pools: SuffixBuckets
    log_steps: np.ndarray


def learn_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_words: int = 2048,
    n_endings: int = 1024,
    min_count: int = 5,
    tolerance: float = 0.001,
    n_broadcast: int = 250_000,
    n_shared: int = 2**21,
) -> ClassModel:
    """Train on the full corpus, clustering each word that occurs at least ``min_count`` times by its own neighbours.

    ``n_words`` and ``n_endings`` only size the coarse clustering that initializes the sweeps over all units. Sweeps
    continue until the relative drop in perplexity is below ``tolerance``. ``n_broadcast`` limits how many words are
    broadcast, and ``n_shared`` how many units have their class broadcast. Neither affects the result.

    A null or empty text is a single end token, duplicate rows all count, and frequency ties are broken by code point.
    """
    if not 2 <= n_classes < 2**14 or n_words + n_endings >= 2**14:
        raise ValueError(
            "There must be at least two classes, and under 16,384 classes or rough groups"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitize_utf8().alias("text"))
    bigrams = RollingTable()
    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        rare = counts.where(F.col("count") < min_count)
        buckets = _build_suffix_buckets(rare, min_count)
        n_buckets = int(buckets.values.max()) + 1
        frequent = counts.where(F.col("count") >= min_count)
        word_units = with_row_number(
            frequent, [F.desc("count"), "word"], "unit", after=n_buckets - 1
        )
        word_units = word_units.selectExpr("word", "count", "INT(unit) AS unit")
        units = materialize(
            _build_units(
                word_units.unionByName(rare, allowMissingColumns=True),
                buckets,
                n_words,
                n_endings,
            )
        )

        def build_neighbours(texts: DataFrame) -> DataFrame:
            paths = RollingTable().advance(
                texts,
                lambda df: _paths(df, word_units, buckets, n_broadcast)[
                    "path", "found"
                ],
            )
            n_shards = _shards_per_unit(units)
            n_tokens = units.agg(F.sum("size")).first()[0]
            return count_neighbours(
                paths,
                lambda batch: _resolve_paths(*batch.columns)[0],
                n_shards,
                n_shared,
                n_tokens,
            )

        neighbours = NeighbourTable(bigrams.advance(texts, build_neighbours), n_shared)
        groups = units.selectExpr("unit", "group AS class")
        coarse = exchange_classes(
            neighbours.class_bigrams(groups, 2 + n_endings + n_words), n_classes
        )
        initial = groups.withColumn(
            "class",
            F.get(F.from_json(F.lit(str(coarse.tolist())), "array<int>"), "class"),
        )
        classes, pairs = exchange_classes_distributed(
            neighbours, initial, n_classes, tolerance
        )
        bigrams.discard()
        type_counts = _sum_partial_counts(
            classes.join(units, "unit").selectExpr("class AS key", "n_types AS n"),
            n_classes,
        )
        word_classes = materialize(word_units.join(classes, "unit").drop("unit"))

    transitions = (pairs + SMOOTHING) / (pairs + SMOOTHING).sum(axis=1, keepdims=True)
    # Besides its known words, each class emits one extra token: the end token in class 0, the unknown word elsewhere.
    class_sizes = pairs.sum(axis=0) + SMOOTHING * (type_counts + 1)
    n_texts = int(pairs[0].sum())
    n_types = int(type_counts.sum()) + bool(n_texts)
    suffix_classes = SuffixBuckets(
        collect_first_classes(classes, n_buckets).astype(
            np.min_scalar_type(-n_classes)
        )[buckets.values]
    )
    vocabulary = word_classes.unionByName(rare, allowMissingColumns=True)
    return ClassModel(
        vocabulary,
        n_texts,
        int(pairs.sum()),
        n_types,
        suffix_classes,
        np.log10(transitions / class_sizes),
    )


def score_texts(
    docs: DataFrame, model: ClassModel, n_broadcast: int = 250_000
) -> DataFrame:
    """Return each ``doc_id`` with its text's log10 probability as ``score`` and its per-token ``perplexity``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score`` (the score without classes).
    ``n_broadcast`` limits how many words are broadcast and does not affect the result.

    A null or empty text is a single end token. Texts are never truncated. Every input row, including duplicates,
    produces one output row, and other columns are ignored. A model trained on an empty corpus has no known tokens.
    """
    get_log_steps = share(docs.sparkSession, model.log_steps)
    class_dtype = model.pools.values.dtype

    def score_transitions(paths: pa.Array, matches: pa.Array) -> pa.Array:
        path, offsets = _resolve_paths(paths, matches, class_dtype)
        return pa.array(
            np.add.reduceat(get_log_steps()[np.roll(path, 1), path], offsets[:-1])
        )

    with limit_arrow_batch_size(docs.sparkSession):
        paths = _paths(
            docs.select("doc_id", "text"), model.vocabulary, model.pools, n_broadcast
        )
    log_counts = F.col("log_counts") + log10(model.n_texts + SMOOTHING)
    score = log_counts + F.col("log_classes")
    unigram_total = model.n_tokens + SMOOTHING * (model.n_types + 1)
    return paths.withColumn(
        "log_classes", F.arrow_udf(score_transitions, "double")("path", "found")
    ).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + int(model.n_texts > 0)).alias("n_known"),
        (log_counts - F.col("n_tokens") * log10(unigram_total)).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _build_suffix_buckets(rare: DataFrame, min_count: int) -> SuffixBuckets:
    """Map suffix hashes to units. Unit 0 is the text boundary, rare suffixes share 1, and frequent ones start at 2."""
    is_frequent = _sum_partial_counts(
        rare.mapInArrow(_count_suffixes, "key int, n bigint"), _N_SUFFIX_HASHES
    ) >= max(min_count, 1)
    return SuffixBuckets(
        np.where(is_frequent, 1 + np.cumsum(is_frequent), 1).astype(np.int32)
    )


def _build_units(
    words: DataFrame, pools: SuffixBuckets, n_words: int, n_endings: int
) -> DataFrame:
    """Return each ``unit`` with its token count (``size``), ``n_types``, and ``group`` in the coarse clustering.

    The ``n_words`` most frequent words each get their own group. The rest are grouped by their most frequent suffixes.
    """
    get_buckets = share(words.sparkSession, pools)
    rank = F.col("unit") - (int(pools.values.max()) + 1)
    with_suffix = words.withColumn("ending", F.right("word", F.lit(_SUFFIX_LENGTH)))
    suffix_counts = (
        with_suffix.where(F.coalesce(rank >= n_words, F.lit(True)))
        .groupBy("ending")
        .agg(F.sum("count").alias("n"))
    )
    suffixes = (
        suffix_counts.orderBy(F.desc("n"), "ending")
        .limit(n_endings)
        .toArrow()["ending"]
    )
    suffix_ranks = words.sparkSession.createDataFrame(
        pa.table({"ending": suffixes, "place": np.arange(len(suffixes))})
    )
    group = F.when(rank < n_words, 2 + n_endings + rank).otherwise(
        F.coalesce(2 + F.col("place"), F.lit(1))
    )
    unit = F.coalesce(
        "unit",
        map_texts(
            "word", lambda: lambda batch: pa.array(get_buckets().of(batch)), "int"
        ),
    )
    assigned = with_suffix.join(
        F.broadcast(suffix_ranks), "ending", "left"
    ).withColumns({"group": group.cast("int"), "unit": unit})
    top_word_group = F.max(F.struct("count", "group"))["group"].alias("group")
    units = assigned.groupBy("unit").agg(
        F.sum("count").alias("size"), F.count("*").alias("n_types"), top_word_group
    )
    with_reserved = units.union(
        create_literal_df(
            words.sparkSession, [(0, 0, 0, 0), (1, 0, 0, 1)], units.schema
        )
    )
    return with_reserved.groupBy("unit").agg(
        *[F.max(name).alias(name) for name in units.columns[1:]]
    )


def _shards_per_unit(units: DataFrame) -> np.ndarray:
    """Return how many rows to shard each leading unit's neighbours across, so that no row exceeds one tile's share."""
    n_tiles = TILES_PER_TASK * get_shuffle_partitions(units)
    n_shards = F.ceil(F.try_divide("size", units.agg(F.sum("size")).scalar()) * n_tiles)
    hot_unit_shards = dict(
        units.select("unit", n_shards.alias("n")).where("n > 1").collect()
    ) | {0: n_tiles}
    return np.array(
        [hot_unit_shards.get(unit, 1) for unit in range(max(hot_unit_shards) + 1)]
    )


def _paths(
    docs: DataFrame, vocabulary: DataFrame, pools: SuffixBuckets, n_broadcast: int
) -> DataFrame:
    """Replace each text with its ``n_tokens``, the ``n_known`` and ``log_counts`` of its words, and their ``path``.

    A path holds one id per token, taken from the vocabulary's last column with the suffix buckets as a fallback.
    Ids looked up by the join are returned in ``found``, and ``_resolve_paths`` merges them into the path.
    """
    vocabulary = vocabulary.toDF("word", "count", "value")
    words, *numeric_columns = (
        column.combine_chunks()
        for column in _collect_frequent_words(vocabulary, n_broadcast).columns
    )
    # Words that aren't broadcast have index -1, which selects the appended zero.
    counts, values = (
        np.append(column.fill_null(0).to_numpy(), 0) for column in numeric_columns
    )
    get_scorer = broadcast_lazy(
        docs.sparkSession,
        lambda: partial(
            _compute_partial_scores, WordIndex(words), counts, values, pools
        ),
    )
    partial_scores = F.inline(
        F.array(map_texts("text", get_scorer, _PARTIAL_SCORE_SCHEMA))
    )
    rows = materialize(
        docs.select("*", partial_scores)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )

    unresolved = rows.select("row", F.posexplode("rest").alias("place", "word"))
    matches = unresolved.join(vocabulary.hint("shuffle_hash"), "word")
    matches_by_row = (
        matches.repartition("row")
        .groupBy("row")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("logs"),
            F.collect_list(
                F.shiftleft(F.col("place").cast("bigint"), 32) + F.col("value")
            ).alias("found"),
        )
    )
    joined = (
        rows.withColumn("rest", F.size("rest"))
        .join(matches_by_row, "row", "left")
        .fillna(0, ["n", "logs"])
    )
    log_counts = (
        F.col("log_counts")
        + F.col("logs")
        + (F.col("rest") - F.col("n")) * log10(SMOOTHING)
    )
    return joined.withColumns(
        {"n_known": F.col("n_known") + F.col("n"), "log_counts": log_counts}
    )


def _collect_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words. Takes as many whole frequency bands as fit to avoid a sort."""
    banded = counts.where(_IS_SHORT_WORD).withColumn(
        "band", F.floor(8 * F.log2("count"))
    )
    sizes = sorted(banded.groupBy("band").agg(F.count("*")).collect(), reverse=True)
    top_bands = [
        band
        for (band, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= limit
    ]
    return (
        banded.where(F.col("band").isin(top_bands))
        .drop("band")
        .toArrow()
        .combine_chunks()
    )


def _sum_partial_counts(partial_counts: DataFrame, n_keys: int) -> np.ndarray:
    totals = np.zeros(n_keys)
    for batch in (
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")).toArrow().to_batches()
    ):
        totals[batch["key"].to_numpy()] = batch["n"].to_numpy()
    return totals


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (
        split_words(texts) for batch in batches for texts in slice_texts(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.index)}
        )


def _count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"key": _hash_suffixes(batch["word"]), "n": batch["count"]}
        )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    suffixes = (
        pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
        .cast(pa.binary())
        .dictionary_encode()
    )
    hashes = (
        np.fromiter(map(xxh3_64_intdigest, suffixes.dictionary.to_pylist()), np.uint64)
        % _N_SUFFIX_HASHES
    )
    return hashes.astype(np.int32)[suffixes.indices.to_numpy()]


def _compute_partial_scores(
    common: WordIndex,
    counts: np.ndarray,
    values: np.ndarray,
    pools: SuffixBuckets,
    texts: pa.Array,
) -> pa.Array:
    """Score each text's broadcast words. Other words go to ``rest``, with their negated suffix bucket id in the path."""
    words = split_words(texts)
    indices = common.places(words.distinct)
    counts = counts[indices]
    values = values[indices].astype(pools.values.dtype)
    unassigned = np.flatnonzero(values == 0)
    values[unassigned] = pools.of(words.distinct.take(unassigned))
    signed_ids = np.where(counts > 0, values, -values).take(words.index)
    path = np.insert(signed_ids, words.bounds[1:], 0)
    unresolved = np.flatnonzero((counts == 0).take(words.index))
    log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0).take(words.index)
    unresolved_offsets = np.searchsorted(unresolved, words.bounds)
    n_words = np.diff(words.bounds)
    return records(
        n_tokens=n_words + 1,
        n_known=n_words - np.diff(unresolved_offsets),
        log_counts=np.bincount(words.owners(), log_counts, len(texts)).astype(float),
        path=pack_binary(path, lengths_to_offsets(n_words + 1)).cast(pa.binary()),
        rest=to_list_array(
            words.distinct.take(words.index[unresolved]), unresolved_offsets
        ),
    )


def _resolve_paths(
    paths: pa.Array, matches: pa.Array, dtype: type | np.dtype = np.int32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened paths and their offsets, filling in the ids of joined words that have their own."""
    signed_ids, offsets = unpack_binary(paths, dtype)
    path = np.abs(signed_ids)
    unresolved = np.flatnonzero(signed_ids < 0)
    positions, values = np.divmod(matches.flatten().to_numpy(), 2**32)
    starts = np.repeat(
        np.searchsorted(unresolved, offsets[:-1]),
        pc.list_value_length(matches).fill_null(0).to_numpy(),
    )
    path[unresolved[starts + positions]] = values
    return path, offsets
