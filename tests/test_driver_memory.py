"""Test that jobs keep driver memory usage low, even with highly compressed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tests.test_plans import plan


@pytest.fixture
def compressed(spark, configure) -> DataFrame:
    """Return a table that is below the broadcast threshold on disk but several times larger in memory."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "150k"})
    return materialize(
        spark.range(0, 20_000, numPartitions=1).selectExpr(
            "id AS child", "id DIV 100 AS parent"
        )
    )


def test_publish_does_not_broadcast_highly_compressed_table(
    spark, compressed, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    plans = []
    original_write_part = store.write_part
    monkeypatch.setattr(
        store,
        "write_part",
        lambda *args: plans.append(plan(args[1])) or original_write_part(*args),
    )
    published = store.publish(
        {"joined": compressed.join(compressed.select("child"), "child")}
    )
    assert ["BroadcastExchange" in plan_text for plan_text in plans] == [False]
    assert published.read("joined").count() == 20_000
    assert spark.conf.get("spark.sql.sources.fileCompressionFactor") == "1.0"


def test_bloom_filter_appears_once_in_query_plan(spark):
    filtered_df = apply_bloom_filter(spark.range(10_000), spark.range(100), ["id"])
    subqueries = filtered_df._jdf.queryExecution().optimizedPlan().subqueries()
    assert (
        sum(
            "array" in subqueries.apply(n).schema().simpleString()
            for n in range(subqueries.size())
        )
        == 1
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(100)) and len(matched_ids) < 300
