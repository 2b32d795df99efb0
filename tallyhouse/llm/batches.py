"""Arrow batch utilities for text operators that use NumPy inside Spark tasks.

Words repeat often in natural text, so expensive work runs once per distinct word in a batch and is gathered by index.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import sanitize_utf8
from tallyhouse.session import setting

T = TypeVar("T")

# Approximate number of text bytes that a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a value in an Arrow UDF. The mapper is initialized once per task and gets texts in slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or mapper_factory()
            yield from map(mapper, slice_texts(batch, slice_bytes))

    return F.arrow_udf(apply, result_type)(sanitize_utf8(text))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 4 MB. Both the JVM and Python retain the memory of their largest batch."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Return memory freed by this Python worker's earlier tasks to the OS. Its allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size along with its class definitions, and return a getter for tasks to call."""
    return broadcast_lazy(spark, lambda: model)


def broadcast_lazy(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast a factory and return a lazy getter. Python workers cache the broadcast and its result across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["built"]

    return get_or_create


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole, non-null texts. A slice exceeds ``max_bytes`` by at most the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(
        [*find_run_starts(end_offsets // max_bytes).tolist(), len(texts)]
    ):
        yield texts[start:stop]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_index = int(np.searchsorted(keys, keys[-1]))
        if split_index or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
        pending.append(batch[split_index:])
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return dictionary_encode_words(
        tokens.values.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
    )


def dictionary_encode_words(words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
    """Encode words as indices into a dictionary of distinct words."""
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unpack_binary(
    strings: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat numeric array, along with each value's offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat numeric values and the offsets in ``bounds``. Inverse of ``unpack_binary``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat values and the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
