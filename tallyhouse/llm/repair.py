"""Repair the structure of conversations stored as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

Spark numbers the rows with a single range sort, detects faults, and splits the rows into parts of bounded size. Only
each row's role initial and status mark are sent to the parser (see ``role_parser``); texts stay in the JVM. The rows of
a multi-part conversation are never collected in one place. Instead, each part is parsed from every possible entry
stack, only the transition costs are aggregated to find the cheapest path, and each part is then repaired independently
between its entry and exit stacks on that path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.expressions import sanitize_utf8, text_or_empty
from tallyhouse.llm.role_parser import (
    ACCEPTED,
    DIALOGUE_GRAMMAR,
    FLAWED,
    SOUND,
    START,
    VOID,
    EditCosts,
    RoleGrammar,
    RoleParser,
    cheapest_route,
)
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize, eager_shuffle_cleanup

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_PART_KEYS = ["conv", "part"]
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, rank: int>>"
_PLAN_SCHEMA = "struct<cost: bigint, steps: array<struct<action: string, source: int, role: string>>>"


class RepairResult(NamedTuple):
    """The faults found in each conversation and the edits that repair it.

    ``report`` has one row per ``conv_id``, with ``gaps`` (the count of turn numbers missing between the minimum and
    maximum), a row count for each of the ``FAULTS``, the count of ``illegal`` adjacent role pairs, and the repair ``cost``.

    ``parts`` has the ``conv_id``, a ``part`` number that increases within the conversation, ``is_whole`` (true if it is
    the only part), and the part's ``edits``. Each edit has an ``action`` (K, R, D or I for keep, rerole, delete or
    insert), the ``turn``, the resulting ``role``, the ``text`` and the row's ``fault``.
    """

    report: DataFrame
    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations as rows of ``conv_id``, ``turn`` (renumbered from 0), ``role`` and ``text``."""
        parts_df = self.parts.select(
            F.struct("conv_id").alias("conv"),
            "part",
            exclude_deletions("edits").alias("edits"),
        )
        offset = F.sum("n").over(Window.partitionBy("conv").orderBy("part")) - F.col(
            "n"
        )
        offsets_df = parts_df.select(*_PART_KEYS, F.size("edits").alias("n")).select(
            *_PART_KEYS, offset.alias("earlier")
        )
        exploded_df = parts_df.join(offsets_df, _PART_KEYS).select(
            "conv.*", "earlier", F.posexplode("edits")
        )
        return exploded_df.selectExpr(
            "conv_id", "earlier + pos AS turn", "col.role", "col.text"
        )


def repair_conversations(
    turns: DataFrame,
    grammar: RoleGrammar = DIALOGUE_GRAMMAR,
    costs: EditCosts = EditCosts(),
    part_rows: int = 2048,
) -> RepairResult:
    """Detect each conversation's faults and find the minimum-cost edits that make its role initials match ``grammar``.

    A row's fault is the first that applies of ``blank`` (only whitespace), ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (doesn't end in . ! or ?). Blank and duplicate rows are always deleted, and inserted
    rows have empty text. Cost ties are broken by the lexicographic order of the actions. ``part_rows`` limits the
    number of rows per part and does not affect the repair.

    Rows are ordered by ``turn`` (nulls first), then by role and text. Null text is treated as empty, and a null or
    empty role never matches the grammar. Repeated rows are duplicates, and rows with a null ``conv_id`` form one
    conversation. Texts are used in full, other columns are ignored, and empty input gives empty output.
    """
    parser = RoleParser(grammar, costs)
    if not parser.parse("", ""):
        raise ValueError(
            "The grammar must allow a conversation that consists of written roles alone, or an empty one"
        )
    input_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    with eager_shuffle_cleanup(turns.sparkSession):
        numbered_df = with_row_number(input_df, input_df.columns, "place", after=-1)
    # Wrap conv_id in a struct to make the join key null-safe.
    rows_df = numbered_df.withColumns(
        {"conv": F.struct("conv_id"), "part": F.expr(f"place DIV {part_rows}")}
    )

    summary_df = _summarize_parts(rows_df, parser.neighbours())
    routed_df = summary_df.join(
        _resolve_boundary_stacks(
            summary_df.where("NOT (is_first AND is_last)"), parser
        ),
        _PART_KEYS,
        "left",
    )
    udf_args = (
        "initials",
        "marks",
        F.nvl("entry", F.lit(START)),
        F.nvl("exit", F.lit(ACCEPTED)),
        "is_last",
    )
    role_names = {role[0]: role for role in grammar.written}
    plans_df = materialize(
        routed_df.withColumn(
            "plan",
            _apply_cached_udf(
                partial(_plan_edits, parser, role_names), _PLAN_SCHEMA, *udf_args
            ),
        )
    )

    fault_counts = [
        F.sum(F.size(F.filter("faults", _equals(fault)))).alias(fault)
        for fault in FAULTS
    ]
    turn_span = F.max("last_turn").cast("decimal(20,0)") - F.min("first_turn") + 1
    gaps = (
        F.when(F.sum("n_turns") > 0, turn_span - F.sum("n_turns"))
        .otherwise(0)
        .try_cast("bigint")
        .alias("gaps")
    )
    totals = F.sum("illegal").alias("illegal"), F.sum("plan.cost").alias("cost")
    report_df = plans_df.groupBy(F.col("conv.conv_id").alias("conv_id")).agg(
        gaps, *fault_counts, *totals
    )

    texts_df = rows_df.groupBy(_PART_KEYS).agg(_collect_sorted("turn", "role", "text"))
    edits = F.transform("plan.steps", _build_edit).alias("edits")
    is_whole = (F.col("is_first") & F.col("is_last")).alias("is_whole")
    return RepairResult(
        report_df,
        texts_df.join(plans_df.hint("shuffle_hash"), _PART_KEYS).select(
            "conv.*", "part", is_whole, edits
        ),
    )


def exclude_deletions(edits: Column | str) -> Column:
    """Filter deletions out of an array of edits."""
    return F.filter(edits, lambda edit: edit["action"] != "D")


def _with_faults(rows_df: DataFrame) -> DataFrame:
    """Replace each row's role and text with ``initial`` and ``fault`` columns. Texts are compared by SHA-256 hash."""
    dedup_key = F.struct(
        "conv_id", "role", F.unhex(F.sha2("text", 256)).alias("digest")
    ).alias("content")
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias("last")
    initial = F.rpad(sanitize_utf8("role"), 1, " ").alias("initial")
    hashed_df = materialize(
        rows_df.select(*_PART_KEYS, "place", "turn", dedup_key, last_char, initial)
    )
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    conditions = (
        F.col("last") == "",
        F.col("first") < F.col("place"),
        ~F.col("last").isin(*_SENTENCE_TERMINATORS),
    )
    fault = F.coalesce(
        *[F.when(condition, name) for condition, name in zip(conditions, FAULTS)]
    )
    return join_skewed(
        hashed_df, duplicates_df, ["content"], "place", "left"
    ).withColumn("fault", fault)


def _summarize_parts(rows_df: DataFrame, allowed_pairs: list[str]) -> DataFrame:
    """Aggregate each part into its parser input and partial counts for the report, dropping the texts."""
    turn_bounds = F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")
    grouped_df = (
        _with_faults(rows_df)
        .groupBy(_PART_KEYS)
        .agg(_collect_sorted("turn", "initial", "fault"), *turn_bounds)
    )

    def fault_to_mark(fault: Column) -> Column:
        return (
            F.when(fault.isNull(), SOUND)
            .when(fault == "truncated", FLAWED)
            .otherwise(VOID)
        )

    def is_illegal(row: Column, i: Column) -> Column:
        return ~F.concat(F.get("rows", i - 1)["initial"], row["initial"]).isin(
            allowed_pairs
        )

    summary_cols = {
        "faults": F.col("rows.fault"),
        "initials": F.array_join("rows.initial", ""),
        "marks": F.array_join(F.transform("rows.fault", fault_to_mark), ""),
        "n_turns": F.size(F.array_compact(F.array_distinct("rows.turn"))),
        "illegal": F.size(F.filter("rows", is_illegal)),
    }
    parts_df = materialize(grouped_df.withColumns(summary_cols).drop("rows"))

    conv_window = Window.partitionBy("conv").orderBy("part")
    endpoints_df = parts_df.withColumns(
        {"head": F.left("initials", F.lit(1)), "tail": F.right("initials", F.lit(1))}
    )
    boundaries_df = endpoints_df.select(
        *_PART_KEYS,
        F.lag("part").over(conv_window).isNull().alias("is_first"),
        F.lead("part").over(conv_window).isNull().alias("is_last"),
        (F.lag("last_turn").over(conv_window) == F.col("first_turn"))
        .cast("int")
        .alias("same_turn"),
        (~F.concat(F.lag("tail").over(conv_window), "head").isin(allowed_pairs))
        .cast("int")
        .alias("bad_seam"),
    )
    adjusted_counts = {
        "n_turns": F.expr("n_turns - nvl(same_turn, 0)"),
        "illegal": F.expr("illegal + nvl(bad_seam, 0)"),
    }
    return (
        parts_df.join(boundaries_df, _PART_KEYS)
        .withColumns(adjusted_counts)
        .drop("same_turn", "bad_seam")
    )


def _resolve_boundary_stacks(parts_df: DataFrame, parser: RoleParser) -> DataFrame:
    """Find the ``entry`` and ``exit`` stack of each part on the cheapest path through its multi-part conversation."""
    transitions = _apply_cached_udf(
        partial(_compute_transitions, parser),
        _TRANSITIONS_SCHEMA,
        "initials",
        "marks",
        "is_first",
        "is_last",
    )
    transitions_df = parts_df.select(*_PART_KEYS, transitions.alias("ways"))
    grouped_df = transitions_df.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts")
    )

    def find_routes(conversations: pa.Array) -> pa.Array:
        candidates = (
            [
                [tuple(transition.values()) for transition in part]
                for part in conv.as_py()
            ]
            for conv in conversations
        )
        return pa.array(map(cheapest_route, candidates), pa.list_(pa.int32()))

    def get_boundary_stacks(part: Column, i: Column) -> Column:
        return F.struct(
            part.alias("part"),
            F.col("route")[i].alias("entry"),
            F.col("route")[i + 1].alias("exit"),
        )

    routes_df = grouped_df.withColumn(
        "route", F.arrow_udf(find_routes, "array<int>")("parts.ways")
    )
    return routes_df.select(
        "conv", F.inline(F.transform("parts.part", get_boundary_stacks))
    )


def _compute_transitions(
    parser: RoleParser, initials: str, marks: str, is_first: bool, is_last: bool
) -> list[tuple]:
    entries = [START] if is_first else range(len(parser.stacks))
    transitions = [
        (entry, *result)
        for entry in entries
        for result in parser.parse(initials, marks, entry, is_last).items()
    ]
    audits = sorted({edits.audit for _, _, edits in transitions})
    return [
        (entry, end, edits.cost, audits.index(edits.audit))
        for entry, end, edits in transitions
    ]


def _plan_edits(
    parser: RoleParser,
    names: dict[str, str],
    initials: str,
    marks: str,
    entry: int,
    end: int,
    is_last: bool,
) -> tuple:
    edits = parser.parse(initials, marks, entry, is_last)[end]
    row_indices = iter(range(len(initials)))
    return edits.cost, [
        (
            action,
            None if action == "I" else next(row_indices),
            names[role] if action in "IR" else None,
        )
        for action, role in zip(edits.audit, edits.roles)
    ]


def _build_edit(step: Column) -> Column:
    row = F.get("rows", step["source"])
    return F.struct(
        step["action"].alias("action"),
        row["turn"].alias("turn"),
        F.coalesce(step["role"], row["role"]).alias("role"),
        F.coalesce(row["text"], F.lit("")).alias("text"),
        F.get("faults", step["source"]).alias("fault"),
    )


def _apply_cached_udf(func: Callable, result_type: str, *cols: Column | str) -> Column:
    """Apply ``func`` row by row as an Arrow UDF.

    Most conversations follow one of a few patterns, so each task memoizes results in an LRU cache.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_func = lru_cache(4096)(func)
        for batch in batches:
            yield pa.array(
                map(cached_func, *(values.to_pylist() for values in batch)), arrow_type
            )

    return F.arrow_udf(process_batches, result_type)(*cols)


def _collect_sorted(*names: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", *names))).alias("rows")


def _equals(expected: str) -> Callable[[Column], Column]:
    return lambda value: value == expected
