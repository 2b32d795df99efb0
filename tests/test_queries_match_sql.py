"""Tests that every query with an exact result returns the same columns and rows as its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.cli import named_queries
from tests.messy import write_tables
from tests.support import assert_matches_sql, data_dir

REFERENCE_SQL = {
    f"{domain}.{name.lower()}": sql
    for domain in ("films", "indicators", "university", "quality")
    for name, sql in vars(
        import_module(f"tallyhouse.plans.{domain}.duckdb_sql")
    ).items()
    if name.isupper() and not name.startswith("_")
}


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    queries = named_queries()
    sample_dir = data_dir("sf0.01")
    messy_dir = write_tables(tmp_path_factory.mktemp("messy"), seed=1)
    # Disable broadcast joins and partition coalescing so small tables exercise the same code paths as large ones.
    large_table_session = spark.newSession()
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_table_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )

    def compare(name: str) -> None:
        assert (
            assert_matches_sql(
                queries[name](spark, sample_dir), REFERENCE_SQL[name], sample_dir
            )
            > 0
        )
        assert_matches_sql(
            queries[name](large_table_session, messy_dir),
            REFERENCE_SQL[name],
            messy_dir,
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
