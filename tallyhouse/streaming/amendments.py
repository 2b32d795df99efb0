"""Convert a stream of amended results into additions and retractions that downstream aggregations can sum.

The state holds only the latest version of each enrolment. Each state row covers one block of consecutive student ids
within one shard of the courses. Every state row costs a Python call, so this amortises the overhead across small
courses. It also limits skew: a huge course is spread over all blocks, and a student with many courses over all shards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STUDENTS_PER_BLOCK = 8192

# Prime, so that course ids with a fixed stride are still distributed over all shards.
COURSE_SHARDS = 151

_DELTA_SCHEMA = "course_id bigint, mark bigint, n bigint"
_STATE_SCHEMA = "versions binary"

# A version is five int64 values. Null is encoded as the minimum value so that it sorts first, as it does in Spark.
_VERSION_FIELDS = ("student_id", "recorded_at", "entry_id", "mark", "course_id")
_STUDENT, _TIME, _ENTRY, _MARK, _COURSE = range(len(_VERSION_FIELDS))
_NULL_SENTINEL = np.iinfo(np.int64).min


def compute_mark_deltas(
    entries: DataFrame, students_per_block: int = STUDENTS_PER_BLOCK
) -> DataFrame:
    """Return each batch's signed change in student count, ``n``, by ``course_id`` and ``mark``.

    Only an enrolment's latest version by ``recorded_at`` and ``entry_id`` is counted. Duplicates and versions older
    than the one in the state produce no delta. Students without a mark are counted under a null ``mark``.
    """
    micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', recorded_at)"
    )
    block = F.expr(f"student_id DIV {students_per_block}").alias("block")
    shard = F.pmod("course_id", F.lit(COURSE_SHARDS)).alias("lane")
    encoded_cols = [
        F.coalesce(F.col(name).cast("bigint"), F.lit(_NULL_SENTINEL)).alias(name)
        for name in _VERSION_FIELDS
    ]
    versions = entries.withColumn("recorded_at", micros).select(
        shard, block, *encoded_cols
    )
    grouped = versions.groupBy("lane", "block")
    deltas = grouped.applyInPandasWithState(
        _update_block_state,
        _DELTA_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    course, mark = (
        F.nullif(name, F.lit(_NULL_SENTINEL)) for name in ("course_id", "mark")
    )
    return deltas.withColumns({"course_id": course, "mark": mark.cast("int")})


def unpack_versions(packed: bytes) -> np.ndarray:
    """Decode a block's state into one row per enrolment: student, time in microseconds, entry, mark and course."""
    return np.frombuffer(packed, "<i8").reshape(-1, len(_VERSION_FIELDS))


def _update_block_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = updated = unpack_versions(state.get[0] if state.exists else b"")
    for batch in batches:
        updated = _get_latest_versions(
            np.vstack(
                [
                    updated,
                    np.column_stack(
                        [batch[name].to_numpy() for name in _VERSION_FIELDS]
                    ),
                ]
            )
        )
    if np.array_equal(previous, updated):
        return
    state.update((updated.astype("<i8").tobytes(),))
    course_marks = np.vstack([previous, updated])[:, [_COURSE, _MARK]]
    order = np.lexsort(course_marks.T)
    is_group_end = _is_last_in_group(course_marks[order])
    deltas = np.diff(
        np.cumsum(np.where(order < len(previous), -1, 1))[is_group_end], prepend=0
    )
    if (is_changed := deltas != 0).any():
        courses, marks = course_marks[order[is_group_end][is_changed]].T
        yield pd.DataFrame(
            {"course_id": courses, "mark": marks, "n": deltas[is_changed]}
        )


def _get_latest_versions(versions: np.ndarray) -> np.ndarray:
    sorted_versions = versions[
        np.lexsort(versions.T[[_MARK, _ENTRY, _TIME, _STUDENT, _COURSE]])
    ]
    return sorted_versions[_is_last_in_group(sorted_versions[:, [_COURSE, _STUDENT]])]


def _is_last_in_group(keys: np.ndarray) -> np.ndarray:
    return np.append((keys[1:] != keys[:-1]).any(axis=1), True)
