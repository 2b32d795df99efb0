"""Global sorts, row numbers and running totals.

An unpartitioned window would move every row into one task. These operators range-partition by the sort order, process
each partition independently, and collect only one total per partition. The partitions are materialized first, because
Spark samples to choose range boundaries and would choose different ones on recomputation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def sort_balanced(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows, breaking ties by input partition ID so that a skewed sort key is spread across tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add a global row number as the first column, ordered by ``order_by`` and starting at ``after + 1``."""
    position_cols = {
        "_range": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    partitioned = materialize(sort_balanced(df, *order_by).withColumns(position_cols))
    row_number = (
        _compute_partition_offsets(partitioned, F.lit(1))
        + F.col("_index")
        + (after + 1)
    )
    return partitioned.select(row_number.alias(output_col), *map(column, df.columns))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``amount`` over all preceding rows. The ordering must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = _compute_partition_offsets(partitioned, amount) + F.coalesce(
        F.sum(amount).over(preceding_window), F.lit(0)
    )
    return partitioned.withColumn(output_col, prefix_sum).drop("_range")


def _compute_partition_offsets(partitioned: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over all preceding partitions. Collects only one row per partition."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(index) or 0 for index in range(max(totals, default=0))), initial=0
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), F.col("_range")
    )
