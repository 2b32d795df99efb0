"""Row-level constraint audits for the ``academic_groups`` and ``group_members`` tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import within_max_length
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.university.groups import (
    GROUP_KINDS,
    MEMBER_COLUMNS,
    DEFINITION_TYPES,
)
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.schemas import TABLE_SCHEMAS, as_struct
from tallyhouse.sources.scratch import materialize

# Limits in Unicode code points.
MAX_NAME_LENGTH = 128
MAX_DEFINITION_LENGTH = 16384

_VIOLATIONS_SCHEMA = f"rule string, {TABLE_SCHEMAS['group_members']}, n_rows bigint"


def find_group_violations(records: Catalog) -> DataFrame:
    """Return one row per ``rule`` and distinct group or member that violates it, with its row count as ``n_rows``.

    Group expansion silently ignores most of these violations. Rules are evaluated independently, and a null violates
    only those that require a value.
    """
    return union_all(
        [*_check_groups(records.academic_groups), *_check_members(records)]
    )


def _check_groups(groups: DataFrame) -> list[DataFrame]:
    kind = F.col("kind")
    defined_by = F.col("defined_by")
    value_predicates = {
        "bad_kind": ~kind.isin(*GROUP_KINDS),
        "bad_logic": ~F.col("logic").isin("and", "or"),
        "bad_defined_by": ~defined_by.isin(*DEFINITION_TYPES),
        "long_name": ~within_max_length("group_name", MAX_NAME_LENGTH),
        "long_definition": ~within_max_length("definition", MAX_DEFINITION_LENGTH),
        "no_definition": F.col("definition").isNull()
        & (defined_by.isin("pattern", "query") | (kind == "student")),
    }
    group_rows = groups.withColumn("n_rows", F.lit(1))
    student_groups = group_rows.where(kind == "student").select(
        "group_id", "group_name", "n_rows"
    )
    with_name_counts = join_skewed(
        student_groups,
        student_groups.groupBy("group_name").count(),
        ["group_name"],
        "group_id",
        "left",
    )
    children = group_rows.dropna(subset=["parent_id"]).select(
        "group_id", "kind", "parent_id", "n_rows"
    )
    parents = groups.selectExpr("group_id AS parent_id", "kind AS parent_kind")
    parent_predicates = {
        "unknown_parent": F.col("parent_kind").isNull(),
        "parent_kind": F.col("parent_kind") != kind,
    }
    return [
        _select_violations(group_rows, value_predicates),
        _select_violations(
            with_name_counts, {"bad_student_name": ~F.col("count").eqNullSafe(1)}
        ),
        _select_violations(
            join_skewed(children, parents, ["parent_id"], "group_id", "left"),
            parent_predicates,
        ),
    ]


def _check_members(records: Catalog) -> list[DataFrame]:
    raw_members = records.group_members
    members = materialize(
        raw_members.groupBy(raw_members.columns).agg(F.count("*").alias("n_rows"))
    )
    members = members.withColumn("row", F.xxhash64(*raw_members.columns))

    def find_orphans(kind: str, target: DataFrame) -> DataFrame:
        join_key = MEMBER_COLUMNS[kind]
        target_keys = target.select(join_key).distinct()
        orphans = join_skewed(
            members.dropna(subset=[join_key]),
            target_keys,
            [join_key],
            "row",
            "left_anti",
        )
        return _select_violations(orphans, {f"unknown_{kind}": F.lit(True)})

    member_kinds = F.array_compact(
        F.array(
            *[
                F.when(F.col(column).isNotNull(), kind)
                for kind, column in MEMBER_COLUMNS.items()
            ]
        )
    )
    predicates = {
        "unknown_group": F.col("kind").isNull(),
        "repeated_member": F.col("n_rows") > 1,
        "member_kind": F.col("kind").isNotNull() & (member_kinds != F.array("kind")),
    }
    with_group_kind = join_skewed(
        members,
        records.academic_groups.select("group_id", "kind"),
        ["group_id"],
        "row",
        "left",
    )
    targets = {
        "subject": records.subjects,
        "program": records.programs,
        "stream": records.streams,
    }
    return [
        _select_violations(with_group_kind, predicates),
        *(find_orphans(kind, target) for kind, target in targets.items()),
    ]


def _select_violations(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    schema = as_struct(_VIOLATIONS_SCHEMA)
    rule = F.explode(
        F.array_compact(
            F.array(
                *[F.when(predicate, name) for name, predicate in predicates.items()]
            )
        )
    )
    return conform_to_schema(
        df.select(
            rule.alias("rule"),
            *[column for column in df.columns if column in schema.names],
        ),
        schema,
    )
