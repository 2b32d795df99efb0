"""Resolve the nested groups of subjects, streams (majors), programs or students used in program rules and quotas.

* ``defined_by`` selects the source of a group's direct members. ``enumerated`` groups list them in ``group_members``.
  A ``pattern`` definition is a comma-separated list of LIKE patterns: ``_`` matches one character, ``%`` any number.
  A ``query`` definition is SQL that returns IDs or stream codes. Students have no code and are never enumerated.
* A group also includes the union of its subgroups of the same kind, or their intersection if ``logic`` is ``and``.
* A ``negated`` group resolves to its complement within its kind, whether it is top-level or nested.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import compute_depths
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.university.stored_queries import query_key, run_stored_queries
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import Catalog, create_literal_df
from tallyhouse.sources.scratch import materialize

GROUP_KINDS = ("subject", "stream", "program", "student")
DEFINITION_TYPES = ("enumerated", "pattern", "query")

# Maps each group kind to its member column in ``group_members``.
MEMBER_COLUMNS = {
    "subject": "subject_id",
    "program": "program_id",
    "stream": "stream_code",
}

_MEMBER_SET_SCHEMA = (
    "group_id bigint, member string, whole bigint, inverted boolean, problem string"
)


class GroupExpansion(NamedTuple):
    """The ``members`` of resolved groups, and all ``groups``, with ``problem`` set for those that failed to resolve."""

    members: DataFrame
    groups: DataFrame

    def listing(self) -> DataFrame:
        """Return members with status ``resolved``, plus one null-member row per empty or ``broken`` group."""
        status = (
            F.when(F.col("problem").isNull(), "resolved")
            .otherwise("broken")
            .alias("status")
        )
        empty_groups = self.groups.where("n_members = 0").select(
            "group_id", "kind", status
        )
        return self.members.withColumn("status", F.lit("resolved")).unionByName(
            empty_groups, allowMissingColumns=True
        )


def expand_groups(records: Catalog, chunk_size: int = 64) -> GroupExpansion:
    """Resolve ``academic_groups`` into rows of ``group_id``, ``kind``, ``member_id`` (null for streams) and ``code``.

    A group is broken if it has an unknown kind or definition type, a missing pattern, an invalid query or a broken
    subgroup, or if it is part of a cycle. Unknown members are ignored. Stored queries run in batches of ``chunk_size``.
    """
    objects = materialize(_get_candidate_members(records))
    tasks = partial(_evaluate_group_definitions, records, objects, chunk_size), partial(
        _build_group_hierarchy, records.academic_groups
    )
    (definitions, direct_members), hierarchy = run_concurrently(
        objects.sparkSession, tasks
    )
    problem = F.coalesce("problem", F.when(F.col("on_loop"), "circular"))
    groups = materialize(
        definitions.join(hierarchy, "group_id").withColumn("problem", problem),
        by="depth",
    )
    member_sets = _resolve_nested_groups(groups, direct_members)

    exceptions = member_sets.dropna(subset=["member"]).select(
        "group_id", "member", "inverted"
    )
    headers = member_sets.where(F.col("member").isNull()).join(
        groups.select("group_id", "kind"), "group_id"
    )
    counts_by_kind = (
        objects.groupBy("kind")
        .count()
        .agg(F.map_from_entries(F.collect_list(F.struct("kind", "count"))))
        .scalar()
    )
    headers_with_counts = headers.join(
        exceptions.groupBy("group_id").count(), "group_id", "left"
    ).fillna(0, "count")
    n_objects = F.zeroifnull(counts_by_kind[F.col("kind")])
    n_members = F.when(F.col("inverted"), n_objects - F.col("count")).otherwise(
        F.col("count")
    )
    headers = materialize(
        headers_with_counts.select(
            "group_id", "kind", "inverted", "problem", n_members.alias("n_members")
        )
    )

    non_inverted, inverted = (
        headers.where(F.col("inverted") == flag).select("group_id", "kind")
        for flag in (False, True)
    )
    explicit_members = join_skewed(
        exceptions.where(~F.col("inverted")).drop("inverted"),
        non_inverted,
        ["group_id"],
        "member",
    )
    complement_candidates = join_skewed(
        objects, inverted, ["kind"], "member", size=F.lit(1)
    )
    members = [
        join_skewed(explicit_members, objects, ["kind", "member"], "group_id"),
        complement_candidates.join(
            exceptions.where("inverted"), ["group_id", "member"], "left_anti"
        ),
    ]
    return GroupExpansion(
        union_all(members).select("group_id", "kind", "member_id", "code"),
        headers.drop("inverted"),
    )


def _get_candidate_members(records: Catalog) -> DataFrame:
    """Return all entities that can belong to a group. ``member`` is the ID as a string, or the code for streams."""
    entities_with_ids = (
        records.subjects.selectExpr(
            "'subject' AS kind", "subject_id AS member_id", "subject_code AS code"
        )
        .union(records.programs.selectExpr("'program'", "program_id", "program_code"))
        .union(records.students.selectExpr("'student'", "person_id", "NULL"))
    )
    streams = (
        records.streams.select("stream_code")
        .dropna()
        .distinct()
        .selectExpr("'stream'", "NULL", "stream_code")
    )
    return entities_with_ids.union(streams).withColumn(
        "member", F.coalesce(F.col("member_id").cast("string"), "code")
    )


def _build_group_hierarchy(groups: DataFrame) -> DataFrame:
    """Return each group's parent of the same kind (``whole``), ``depth`` and cycle flag (``on_loop``)."""
    parents = groups.selectExpr("group_id AS parent_id", "kind", "group_id AS parent")
    groups_with_parent = join_skewed(
        groups, parents, ["parent_id", "kind"], "group_id", "left"
    )
    edges = materialize(groups_with_parent.selectExpr("group_id AS node", "parent"))
    return edges.join(compute_depths(edges), "node").withColumnsRenamed(
        {"node": "group_id", "parent": "whole"}
    )


def _evaluate_group_definitions(
    records: Catalog, objects: DataFrame, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the groups, with any definition error in ``problem``, and their direct members (not deduplicated)."""
    defined_by = F.col("defined_by")
    kind = F.col("kind")
    groups = records.academic_groups.withColumn(
        "query_key", F.when(defined_by == "query", query_key("definition"))
    )
    tables = {
        name: records[name]
        for name in ("subjects", "programs", "people", "program_enrolments")
    }
    tables["streams"] = materialize(records.streams.drop("enrolment_id").distinct())
    results = run_stored_queries(
        groups.where(defined_by == "query").select("definition"), tables, chunk_size
    )
    query_groups = groups.select("group_id", "kind", "query_key").dropna()
    query_results = results.select("query_key", "member")
    query_members = join_skewed(
        query_groups,
        query_results.dropna().distinct(),
        ["query_key"],
        "group_id",
        size=F.lit(1),
    )

    member = F.coalesce(
        *[
            F.when(kind == member_kind, F.col(name).cast("string"))
            for member_kind, name in MEMBER_COLUMNS.items()
        ]
    )
    enumerated = join_lookup(
        records.group_members, groups.where(defined_by == "enumerated"), "group_id"
    )
    member_dfs = [
        enumerated.withColumn("member", member),
        _match_pattern_members(groups.where(defined_by == "pattern"), objects),
        query_members,
    ]
    direct_members = union_all(
        df.select("group_id", "kind", "member") for df in member_dfs
    )

    invalid_query = F.concat_ws(": ", F.lit("invalid query"), "error")
    problem = (
        F.when(~kind.isin(*GROUP_KINDS), "unknown kind")
        .when(~defined_by.isin(*DEFINITION_TYPES), "unknown way of definition")
        .when((defined_by == "pattern") & F.col("definition").isNull(), "no pattern")
        .when(
            (defined_by == "query") & ~F.col("is_text").eqNullSafe(kind == "stream"),
            invalid_query,
        )
    )
    with_query_status = join_lookup(
        groups, results.where(F.col("member").isNull()), "query_key", "left"
    )
    definitions = with_query_status.select(
        "group_id", "kind", "logic", "negated", problem.alias("problem")
    )
    return definitions.fillna(False, "negated"), join_lookup(
        direct_members, objects, ["kind", "member"], "left_semi"
    ).drop("kind")


def _match_pattern_members(groups: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the members of pattern-defined groups.

    To avoid testing every code against every pattern, first equi-join on each pattern's first literal substring.
    LIKE is then evaluated only for codes that contain that substring at the same position.
    """
    items = groups.select(
        "group_id", "kind", F.explode(F.split("definition", ",")).alias("item")
    )
    group_patterns = items.select(
        "group_id", "kind", F.trim("item").alias("pattern")
    ).where("pattern <> ''")
    leading_wildcards, literal = (
        F.regexp_extract("pattern", "^(_*)([^_%]*)", idx) for idx in (1, 2)
    )
    anchors = {
        "start": F.length(leading_wildcards) + 1,
        "length": F.length(literal),
        "run": literal,
    }
    patterns = group_patterns.select("kind", "pattern").distinct().withColumns(anchors)
    with_offsets = join_lookup(
        objects, patterns.select("kind", "start", "length").distinct(), "kind"
    )
    candidates = join_lookup(
        with_offsets.withColumn("run", F.substr("code", "start", "length")),
        patterns,
        ["kind", *anchors],
    )
    matches = candidates.where(
        F.like("code", F.replace("pattern", F.lit("\\"), F.lit("\\\\")))
    )
    return join_lookup(matches, group_patterns, ["kind", "pattern"])


def _resolve_nested_groups(groups: DataFrame, direct_members: DataFrame) -> DataFrame:
    """Resolve all member sets bottom-up. Each level reads only its own rows and the level below.

    Complements are never expanded here. Each set is encoded as a header row (null ``member``) with the ``inverted``
    flag, plus exception rows: the excluded members if the set is inverted, otherwise the included members.
    """
    direct_members = materialize(
        join_lookup(direct_members, groups.select("group_id", "depth"), "group_id"),
        by="depth",
    )
    levels = [create_literal_df(groups.sparkSession, [], _MEMBER_SET_SCHEMA)]
    for depth in range(groups.agg(F.max("depth")).first()[0] or 0, -1, -1):
        at_depth = F.col("depth") == depth
        levels.append(
            materialize(
                _combine_member_sets(
                    groups.where(at_depth), direct_members.where(at_depth), levels[-1]
                )
            )
        )
    return union_all(levels)


def _combine_member_sets(
    groups: DataFrame, direct_members: DataFrame, child_sets: DataFrame
) -> DataFrame:
    """Combine direct members and child sets into the member sets of ``groups``.

    Unions and intersections are computed by counting the child sets that contain each member. An inverted child adds
    1 for all members. An exception row adds 1 for its member, or subtracts 1 if the child is inverted.
    """
    is_header = F.col("member").isNull()
    parent_id = F.col("whole").alias("group_id")
    agg_exprs = (
        F.count("*").alias("n"),
        F.count_if("inverted").alias("base"),
        F.count("problem").alias("n_broken"),
    )
    groups_with_counts = groups.join(
        child_sets.where(is_header).groupBy(parent_id).agg(*agg_exprs),
        "group_id",
        "left",
    )
    threshold = F.when(F.col("logic") == "and", F.greatest("n", F.lit(1))).otherwise(1)
    problem = F.coalesce(
        "problem", F.when(F.col("n_broken") > 0, "broken subgroup")
    ).alias("problem")
    headers = groups_with_counts.select(
        "group_id",
        "whole",
        "negated",
        problem,
        (threshold - F.zeroifnull("base")).alias("lack"),
    )
    headers = headers.withColumn(
        "inverted", F.expr("problem IS NULL AND (lack <= 0) <> negated")
    )

    deltas = child_sets.where(~is_header).selectExpr(
        "whole", "member", "if(inverted, -1, 1)", "false"
    )
    deltas = direct_members.selectExpr(
        "group_id", "member", "0 AS vote", "true AS is_own"
    ).union(deltas)
    net_deltas = deltas.groupBy("group_id", "member").agg(
        F.sum("vote").alias("votes"), F.bool_or("is_own").alias("is_own")
    )
    candidates = join_lookup(
        net_deltas, headers.where(F.col("problem").isNull()), "group_id"
    )
    exceptions = candidates.where("(is_own OR votes >= lack) <> (lack <= 0)")
    return exceptions.unionByName(headers, allowMissingColumns=True).select(
        child_sets.columns
    )
