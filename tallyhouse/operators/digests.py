"""Bucketed checksums for diffing large tables without shuffling their matching rows.

Each row is assigned to a bucket by hash. A table's digest for a bucket is its row count plus the sum of a second row
hash, so it is independent of row order and partitioning, and can be partially aggregated before the shuffle. Buckets
with equal digests contain the same rows, with a collision probability of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.functions.names import column

# More buckets mean fewer rows to compare per mismatch, but more digests to shuffle per task.
N_BUCKETS = 2**14


def filter_mismatched_buckets(
    tagged_df: DataFrame,
    table_pairs: Sequence[tuple[int, int]],
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Return the rows needed to diff the given table pairs. ``_table`` must hold each row's table index.

    A table's rows in a bucket are kept if its digest for that bucket differs from that of a table it is paired with.
    Adds ``_unsettled``, a bitmask of the tables whose rows in the bucket are kept. A difference in duplicate counts
    alone is also a mismatch. Reads the input twice and broadcasts one bitmask per bucket.
    """
    fields = [field for field in tagged_df.schema if field.name != "_table"]
    bucketed = tagged_df.withColumn(
        "_bucket",
        F.pmod(F.hash(*[column(field.name) for field in fields]), F.lit(n_buckets)),
    )
    row_hash = F.xxhash64(
        *[expr for field in fields for expr in _null_safe_hash_inputs(field)]
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    digest = F.struct(
        F.count("*"),
        F.sum(F.shiftright(row_hash, 32)),
        F.sum(row_hash.bitwiseAND(2**32 - 1)),
    )
    digests = bucketed.groupBy("_bucket", "_table").agg(digest.alias("digest"))

    def get_table_digest(table_index: int) -> Column:
        return F.max(F.when(F.col("_table") == table_index, F.col("digest")))

    masks = [
        F.when(get_table_digest(a).eqNullSafe(get_table_digest(b)), 0).otherwise(
            1 << a | 1 << b
        )
        for a, b in table_pairs
    ]
    bucket_masks = digests.groupBy("_bucket").agg(
        reduce(Column.bitwiseOR, masks).cast("bigint").alias("_unsettled")
    )
    mismatched = bucketed.join(
        F.broadcast(bucket_masks.where("_unsettled <> 0")), "_bucket"
    )
    return mismatched.where(F.bit_get("_unsettled", "_table") == 1).drop("_bucket")


def _null_safe_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Pair a value with a null marker. Spark's hashes skip nulls, so (1, null) and (null, 1) would otherwise collide."""
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, StructType)):
        return F.coalesce(F.to_json(value), F.lit("")), value
    return value.isNull(), value
