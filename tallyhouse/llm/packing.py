"""Pack tokenized documents into as few fixed-length training sequences as possible.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece a sequence and an offset,
and ``assemble_sequences`` concatenates the token ids. Only the histogram of piece lengths is collected to the driver.
The resulting plan maps the n-th piece of each length to a position, so the corpus is packed globally with one shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    broadcast_lazy,
    pack_binary,
    records,
)
from tallyhouse.llm.patterns import Layout, plan_layouts
from tallyhouse.llm.tokenizer import ChunkCache, ChunkEncoder, read_tokenizer
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_PIECES_SCHEMA = "array<struct<piece int, start bigint, length bigint, ids binary>>"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text with a byte-level BPE file, append ``end_id``, and split texts longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (binary
    packed little-endian uint32). Only a document's first piece may be shorter than ``capacity``. A null or empty text
    produces just ``end_id``. Duplicate rows produce duplicate pieces, a null ``doc_id`` is preserved, and other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = read_tokenizer(tokenizer_path)

    def build_encoder() -> Callable[[pa.Array], pa.Array]:
        return partial(_pieces, ChunkCache(ChunkEncoder(definition)), capacity, end_id)

    return docs.select(
        "doc_id",
        F.inline(
            map_texts(
                "text", broadcast_lazy(docs.sparkSession, build_encoder), _PIECES_SCHEMA
            )
        ),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Each row gets its own position, including
    duplicates, and empty input gives empty output. Ties in length are broken by a hash of ``doc_id`` and ``piece``, so
    results are deterministic for a given number of shuffle partitions. Raises ``ValueError`` if a length is not between
    1 and ``capacity``.
    """
    spark = pieces.sparkSession
    tiebreaker = F.xxhash64("doc_id", "piece").alias("draw")
    materialized = materialize(
        pieces.select("length", tiebreaker, F.struct("*").alias("piece"))
    )
    histogram = _length_histogram(materialized, capacity)
    slots = spark.createDataFrame(_slots(plan_layouts(histogram)))
    assigned = _rank_within_length(materialized, histogram).join(
        F.broadcast(slots), "length"
    )
    assigned = assigned.where("first_rank <= rank AND rank < end_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    packed_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(packed_piece.alias("piece")).select("piece.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Duplicate documents appear at each assigned position. Empty input gives empty output.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    return (
        packed_pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
    )


def _pieces(cache: ChunkCache, capacity: int, end_id: int, texts: pa.Array) -> pa.Array:
    ids, bounds = cache.gather(texts)
    doc_lengths = np.diff(bounds) + 1
    n_pieces = -(-doc_lengths // capacity)
    piece_bounds = lengths_to_offsets(n_pieces)
    lengths = np.full(piece_bounds[-1], capacity)
    lengths[piece_bounds[:-1]] = doc_lengths - (n_pieces - 1) * capacity
    token_offsets = lengths_to_offsets(lengths)
    first_piece = np.repeat(piece_bounds[:-1], n_pieces)
    pieces = records(
        piece=(np.arange(len(lengths)) - first_piece).astype(np.int32),
        start=token_offsets[:-1] - token_offsets[first_piece],
        length=lengths,
        ids=pack_binary(np.insert(ids, bounds[1:], end_id), token_offsets).cast(
            pa.binary()
        ),
    )
    return to_list_array(pieces, piece_bounds)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by length, collecting one row per valid length and a single row for all invalid lengths."""
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}"
        )
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    To avoid skew, each length gets salt buckets (``lane``) in proportion to its frequency, so a common length is ranked
    by many tasks. The broadcast table of bucket offsets has at most one row per length plus eight per shuffle
    partition.
    """
    salts_per_length = 1 + (
        histogram / max(histogram.sum(), 1) * 8 * get_shuffle_partitions(pieces)
    ).astype(int)
    n_salts = F.get(
        F.from_json(F.lit(str(salts_per_length.tolist())), "array<int>"),
        F.col("length").cast("int"),
    )
    salted = pieces.withColumn("lane", F.pmod("draw", n_salts))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    ranked = salted.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")),
    )
    return ranked.join(F.broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", F.expr("before + rank - 1")
    )


def _slots(layouts: list[Layout]) -> pa.Table:
    """Map the rank ranges of each length to their slots in each layout. Each length has at most a few layouts."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for repeats, contents in layouts:
        offset = 0
        for length, n in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * n,
                    n,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += repeats * n
            offset += length * n
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
