"""Token alignment between two tokenizers over a corpus, for cross-tokenizer model distillation.

1. Deduplicate the corpus by full text. Duplicates are pre-aggregated before the shuffle, so they don't cause skew.
2. Tokenize and align each distinct text once (see ``token_pairs``), and materialize its token id pairs.
3. Count pairs across the corpus, weighting each text by its number of occurrences.
4. Score each distinct text against these counts, and join the metrics back to every document with that text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    broadcast_lazy,
    records,
    find_run_starts,
    share,
)
from tallyhouse.llm.token_pairs import (
    ALIGNMENT_SCHEMA,
    Aligner,
    decode_pair_counts,
    make_tokenizer_loader,
)
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize

DEFAULT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SCORE_SCHEMA = "key binary, n_best bigint, count_sum bigint, rest array<struct<pair: bigint, n: bigint>>"

# Approximate number of text bytes, or token pairs, that a task processes at a time.
_SLICE_BYTES = 2**19
_SLICE_PAIRS = 2**18


class Alignment(NamedTuple):
    """Metrics for ``documents``, and the linked token id ``pairs``: ``a_id``, ``b_id``, ``count`` and ``is_best``."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    condense: Callable[[Column], Column] = lambda groups: groups,
    n_broadcast: int = 500_000,
) -> Alignment:
    """Align two tokenizers on each full text, prefixed with a space.

    The tokenizers default to ``DEFAULT_TOKENIZER_FILES`` in ``TOKENIZER_DIR``.

    Each ``doc_id`` gets token counts ``n_a`` and ``n_b``, and ``n_groups`` ``groups`` of token ids that span the same
    bytes, serialized as ``a1,a2|b1;a3|b2,b3``. This string is several times as long as the text, so ``condense`` can
    map it to another string before it is materialized. ``n_links`` counts the links, or pairs of overlapping tokens.
    An id pair's ``count`` is its document frequency. ``count_sum`` sums that over a document's links, and ``n_best``
    is the number of links that have the highest count for their ``a_id``, including ties.

    The ``n_broadcast`` most frequent pairs (the hot keys) are broadcast and the rest are joined. This setting does not
    affect the result.

    Texts that are null, empty or invalid UTF-8, or that a tokenizer doesn't reproduce byte for byte, get zero counts
    and empty ``groups``. Every input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.
    """
    load_a, load_b = (
        make_tokenizer_loader(path or os.path.join(os.environ["TOKENIZER_DIR"], name))
        for path, name in zip((a_path, b_path), DEFAULT_TOKENIZER_FILES)
    )
    get_aligner = broadcast_lazy(docs.sparkSession, lambda: Aligner(load_a(), load_b()))

    texts = docs.select(
        "doc_id", F.coalesce(F.try_validate_utf8("text"), F.lit("")).alias("text")
    )
    text_hash = F.unhex(F.sha2("text", 256)).alias("key")
    distinct_texts = (
        texts.groupBy("text")
        .agg(F.count("*").alias("n_copies"))
        .where(F.col("text") != "")
    )
    aligned = distinct_texts.select(
        text_hash,
        "n_copies",
        F.inline(
            F.array(map_texts("text", get_aligner, ALIGNMENT_SCHEMA, _SLICE_BYTES))
        ),
    )
    aligned = materialize(
        aligned.where("n_links > 0").withColumn("groups", condense(F.col("groups")))
    )

    pair_counts = materialize(_count_pairs(aligned))
    metrics = aligned.drop("n_copies", "n_pairs", "pairs").join(
        _score_alignments(aligned, pair_counts, n_broadcast), "key"
    )
    joined = join_skewed(
        texts.select("doc_id", text_hash), metrics, ["key"], "doc_id", "left"
    )
    doc_metrics = joined.select("doc_id", *_COUNT_COLUMNS, "groups").fillna(
        {"groups": "", **dict.fromkeys(_COUNT_COLUMNS, 0)}
    )
    id_exprs = "INT(shiftright(pair, 32)) AS a_id", f"INT(pair % {2**32}) AS b_id"
    return Alignment(doc_metrics, pair_counts.selectExpr(*id_exprs, "count", "is_best"))


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """Compute ``count`` and ``is_best`` for each ``pair``. Window partitions are bounded by the vocabulary size."""
    partial_counts = aligned.select("n_copies", "n_pairs", "pairs").mapInArrow(
        _count_weighted_pairs, "pair bigint, n bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("count"))
    max_count = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("is_best", F.col("count") == max_count)


def _score_alignments(
    aligned: DataFrame, pair_counts: DataFrame, n_broadcast: int
) -> DataFrame:
    """Return ``key``, ``n_best`` and ``count_sum`` for each distinct text."""
    frequent_pairs = (
        pair_counts.orderBy(F.desc("count"), "pair")
        .limit(n_broadcast)
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair so binary search always returns a valid index.
    lookup_table = [
        np.append(values.to_numpy(), np.iinfo(np.int64).max)
        for values in frequent_pairs.columns
    ]
    score_fn = partial(
        _score_with_frequent_pairs, share(aligned.sparkSession, lookup_table)
    )
    scored = materialize(
        aligned.select("key", "n_pairs", "pairs").mapInArrow(score_fn, _SCORE_SCHEMA)
    )
    rare_pair_scores = (
        scored.select("key", F.inline("rest"))
        .join(pair_counts, "pair")
        .selectExpr("key", "n * INT(is_best)", "n * count")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    return scored.drop("rest").union(rare_pair_scores).groupBy("key").agg(*sum_exprs)


def _count_weighted_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        pairs, _, bounds = decode_pair_counts(batch["n_pairs"], batch["pairs"])
        weighted = pa.table(
            {
                "pair": pairs,
                "n": np.repeat(batch["n_copies"].to_numpy(), np.diff(bounds)),
            }
        )
        partial_counts = weighted.group_by("pair", use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from partial_counts.rename_columns({"n_sum": "n"}).to_batches()


def _score_with_frequent_pairs(
    commonest: Callable[[], list[np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        frequent_pairs, counts, is_best = commonest()
        pairs, n_links, bounds = decode_pair_counts(batch["n_pairs"], batch["pairs"])
        indices = np.searchsorted(frequent_pairs, pairs)
        is_unmatched = frequent_pairs[indices] != pairs
        n_matched = np.where(is_unmatched, 0, n_links)
        n_best, count_sum = (
            np.add.reduceat(n_matched * values[indices], bounds[:-1])
            for values in (is_best, counts)
        )
        unmatched = to_list_array(
            records(pair=pairs[is_unmatched], n=n_links[is_unmatched]),
            lengths_to_offsets(is_unmatched)[bounds],
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_best": n_best,
                "count_sum": count_sum,
                "rest": unmatched,
            }
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = find_run_starts(
            np.cumsum(batch["n_pairs"].to_numpy()) // _SLICE_PAIRS
        ).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )
