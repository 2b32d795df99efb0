"""Tests that the class model's cost scales with the number of blocks and batches, not with vocabulary size."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.neighbours import count_neighbours
from tallyhouse.llm.word_index import WordIndex
from tests.support import count_shuffled_rows


@pytest.mark.parametrize("n_known", [0, 1, 5000])
def test_word_index_lookup_is_exact(n_known):
    # Synthetic words. The long ones differ only in the middle, so their hashes all collide.
    words = [
        word
        for n in range(3000)
        for word in (f"é{n}", f"é{n}\0", f"samestart{n:04}sameending")
    ]
    index = WordIndex(pa.array(words[:n_known], pa.string()))
    assert index.places(pa.array(["", *words])[1:]).tolist() == [
        *range(n_known),
        *[-1] * (len(words) - n_known),
    ]
    assert index.places(pa.array([], pa.string())).tolist() == []


def test_count_neighbours_shuffles_few_rows_for_large_vocabulary(spark):
    tokens = np.append(np.random.default_rng(0).integers(1, 5000, 20_000), 0)
    counts_df = count_neighbours(
        spark.range(1), lambda _: tokens, np.array([2, 1, 3]), n_shared=5000
    )
    assert max(count_shuffled_rows(counts_df, "others")) < 100
    bigrams = Counter(pairwise([0, *tokens.tolist()]))
    rows = counts_df.collect()
    for side, step in (("after", 1), ("before", -1)):
        actual = {
            (row.unit, neighbour)[::step]: n
            for row in rows
            for neighbour, n in zip(
                *[
                    np.frombuffer(row[name], np.uint32).tolist()
                    for name in (side, f"n_{side}")
                ]
            )
        }
        assert actual == bigrams
