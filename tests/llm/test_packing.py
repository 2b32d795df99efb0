from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tallyhouse.llm.patterns import pack_best_fit, fit_pattern_counts, plan_layouts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.llm.test_token_counts import encode
from tests.support import to_multiset, data_dir, make_df

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


def assert_gapless(packed_rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    patterns = [
        pattern
        for pattern in combinations_with_replacement(range(40, -1, -1), 3)
        if sum(pattern) == 40
    ]
    demand = np.random.default_rng(0).integers(0, 500, 41).astype(float)
    matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    ).T
    selected_patterns, counts = fit_pattern_counts(demand, tolerance=1e-8)
    repeats = np.bincount(
        [patterns.index(tuple(pattern)) for pattern in selected_patterns],
        counts,
        len(patterns),
    )
    neg_gradient = matrix.T @ (demand[1:] - matrix @ repeats)
    assert len(patterns) == round(43**2 / 12)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def test_long_sequences_are_fitted_on_exact_lengths():
    histogram = np.zeros(2049, int)
    histogram[[921, 615, 512]] = 10**6
    assert plan_layouts(histogram) == [(10**6, ((921, 1), (615, 1), (512, 1)))]


def test_small_plans_are_within_one_sequence_of_optimal():
    def count_min_bins(lengths: list[int], loads: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(loads)
        first, *rest = lengths
        candidates = {
            tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
            for n, load in enumerate((*loads, 0))
        }
        return min(
            count_min_bins(rest, candidate)
            for candidate in candidates
            if max(candidate) <= 20
        )

    cases = [Random(seed).choices(range(3, 14), k=8) for seed in range(60)]
    excess = [
        count_sequences(plan_layouts(np.bincount(lengths, minlength=21)))
        - count_min_bins(lengths)
        for lengths in cases
    ]
    assert {*excess} <= {0, 1} and sum(excess) <= 3


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 2050])
def test_plan_packs_each_piece_exactly_once(capacity):
    rng = np.random.default_rng(capacity)
    for n_pieces in (0, 1, 300):
        histogram = np.bincount(
            rng.integers(1, capacity + 1, n_pieces), minlength=capacity + 1
        )
        packed = np.zeros_like(histogram)
        for repeats, contents in plan_layouts(histogram):
            assert (
                repeats > 0
                and 0 < sum(length * n for length, n in contents) <= capacity
            )
            for length, n in contents:
                packed[length] += repeats * n
        assert packed.tolist() == histogram.tolist()


def test_pattern_packing_outperforms_best_fit():
    histogram = np.zeros(101, int)
    histogram[[45, 30, 25]] = 10**9
    assert (
        count_sequences(plan_layouts(histogram))
        == 10**9
        < 0.95 * count_sequences(pack_best_fit([], histogram.tolist()))
    )


def test_documents_round_trip_through_packed_sequences():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in range(30)),
        " a" * 31,
        " a" * 32,
        generate_text(rng, 20_000),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(with_conflicting_columns(documents(texts)), 32, end_id=2),
        32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 32
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored.values()) == [[*encode(text), 2] for text in texts]
    assert_gapless(rows, 32)


def test_distributes_skewed_length_across_partitions_and_keeps_duplicate_rows(
    configure,
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, 0, 5) for n in range(3000)] + [(None, 0, 3)] * 3 + [(1, 1, 7)] * 3
    packed_df = pack_pieces(
        make_df(PIECE_SCHEMA, rows).selectExpr(
            "*", "'extra' AS rank", "'extra' AS offset"
        ),
        10,
    )
    assert to_multiset(packed_df.select("doc_id", "piece", "length")) == to_multiset(
        rows
    )
    assert assert_gapless(packed_df.collect(), 10) == 1503
    partition_sizes = Counter(
        row[0]
        for row in packed_df.selectExpr("spark_partition_id()", "sequence_id").collect()
    )
    assert max(partition_sizes.values()) < 1500


def test_handles_empty_input_and_rejects_invalid_lengths():
    assert pack_pieces(tokenize_into_pieces(documents([]), 8, 2), 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(PIECE_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 8)]), 8)


def test_packed_pieces_query_needs_minimal_padding(spark):
    packed_rows = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    token_ids = {
        row.doc_id: [*encode(row.text), 2]
        for row in queries.read_corpus_table(spark, data_dir("sf0.01")).collect()
    }
    for row in packed_rows:
        assert row.ids_crc32 == crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in packed_rows) == n_tokens
        and assert_gapless(packed_rows, 1024) < 1.01 * n_tokens / 1024
    )
