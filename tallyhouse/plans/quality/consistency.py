"""Validate the university's extracts and publish them as a set of tables that satisfies all constraints.

Every row gets the first of these outcomes that applies:

* ``invalid``: it violates a row-level constraint.
* ``duplicate``: another valid row is kept for one of its keys: the latest in the enrolment feed, the first elsewhere.
* ``orphan``: it references a key that is missing from the extracts.
* ``dependent``: its parent, or every row that one of its foreign keys references, is rejected directly or transitively.
* ``loaded``.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import exactly_one_non_null, within_max_length
from tallyhouse.operators.audit import ForeignKey, Key
from tallyhouse.operators.bloom import may_match
from tallyhouse.operators.graphs import sum_path_weights
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.plans.university import constraints
from tallyhouse.plans.university.records import HELPER_VIEWS, VERSION_ORDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.schemas import CHILD_TABLES, flat_schema
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore

# A table references only itself and tables in earlier groups.
LOAD_ORDER = (
    ("orgunits", "semesters", "people"),
    ("programs", "subjects", "owners", "affiliations"),
    ("courses", "program_enrolments"),
    ("classes", "course_staff", "course_enrolments", "streams", "variations"),
)

# Self-referencing foreign keys. Each references the first column of its own table.
_SELF_REFERENCE_COLUMNS = {"people": "supervisor_id", "subjects": "replaces_id"}

# If two foreign keys cover the same column, the later, stricter one takes precedence.
_FOREIGN_KEYS = {
    (fk.table, fk.column): fk
    for fk in (*constraints.FOREIGN_KEYS, *constraints.FURTHER_FOREIGN_KEYS)
}


@scratch_scope()
def publish_consistent(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish the loaded rows of the nine tables and five child tables, and rejected rows as ``<table>_quarantine``.

    All tables from an earlier run are overwritten in one commit. Returns row counts by table, outcome and ``row_id``,
    which is a row's first column cast to a string, or its parent's for a child row.
    """
    sources, validated, tables = Catalog.from_parquet(spark, data_dir), {}, {}
    for names in LOAD_ORDER:
        validated |= zip(
            names,
            run_concurrently(
                spark,
                [
                    partial(_validate_table, sources, dict(validated), name)
                    for name in names
                ],
            ),
        )
    for name, rows in validated.items():
        tables[name] = rows.where(_is_loaded()).drop("outcome")
        tables[f"{name}_quarantine"] = rows.where(~_is_loaded())
    snapshot = TableStore(spark, output).publish(tables)

    def count_outcomes(name: str) -> DataFrame:
        rows = (
            snapshot.read(name)
            .withColumn("outcome", F.lit("loaded"))
            .union(snapshot.read(f"{name}_quarantine"))
        )
        counts = rows.groupBy(rows[0].alias("row_id"), "outcome").agg(
            F.count("*").alias("n_rows")
        )
        return counts.select(
            F.lit(name).alias("table_name"),
            F.col("row_id").cast("string"),
            "outcome",
            "n_rows",
        )

    return union_all(map(count_outcomes, validated))


def _validate_table(
    sources: Catalog, judged: dict[str, DataFrame], name: str
) -> DataFrame:
    """Return a table's rows with their ``outcome``. ``judged`` holds the validated tables that it references."""
    source = _flatten_table(sources, name)
    columns = flat_schema(name).names
    keys = [
        key for key in (*constraints.KEYS, *constraints.LIST_KEYS) if key.table == name
    ]
    foreign_keys = [fk for fk in _FOREIGN_KEYS.values() if fk.table == name]
    if name in CHILD_TABLES:
        foreign_keys.append(
            ForeignKey(name, columns[0], CHILD_TABLES[name], columns[0])
        )

    # Treat the table's own rows as loaded for now. Rejections cascade through self-references afterwards.
    targets = Catalog(HELPER_VIEWS).extended(
        judged | {name: source.withColumn("outcome", F.lit("loaded"))}
    )
    fk_violations = [
        _find_foreign_key_violations(fk, source, targets[fk.target_table])
        for fk in foreign_keys
    ]
    rows = source.withColumn("invalid", _violates_constraints(name, keys))
    with_outcome = (
        _with_outcome if fits_broadcast(source) else _with_outcome_prefiltered
    )
    rows = materialize(
        with_outcome(rows, keys, fk_violations, name == "course_enrolments").select(
            *columns, "outcome"
        )
    )
    return (
        materialize(_cascade_rejections(rows, _SELF_REFERENCE_COLUMNS[name]))
        if name in _SELF_REFERENCE_COLUMNS
        else rows
    )


def _flatten_table(sources: Catalog, name: str) -> DataFrame:
    """Return a table without its arrays, or explode a child table with its array index (``place``) and parent IDs."""
    key, *fields = flat_schema(name).names
    if name not in CHILD_TABLES:
        return sources[name].select(key, *fields, F.lit(0).alias("place"))
    parent_ids = [
        column
        for column in flat_schema(CHILD_TABLES[name]).names
        if column == key or column.endswith("_id")
    ]
    exploded = sources[CHILD_TABLES[name]].select(
        *parent_ids, F.posexplode(name).alias("place", "element")
    )
    return exploded.select(
        *parent_ids,
        "element.*" if fields[1:] else F.col("element").alias(*fields),
        "place",
    )


def _violates_constraints(name: str, keys: list[Key]) -> Column:
    primary_key_columns = [
        column for key in keys if key.primary for column in key.columns
    ]
    required = [*constraints.REQUIRED_COLUMNS.get(name, ()), *primary_key_columns]
    table_rules = {
        "semesters": F.col("term").isin(constraints.TERM_NAMES),
        "variations": exactly_one_non_null("int_equiv", "ext_equiv"),
    }
    rules = [
        table_rules.get(name, F.lit(True)),
        *(F.col(column).isNotNull() for column in required),
        *constraints.value_rules().get(name, {}).values(),
        *(
            within_max_length(*limit)
            for limit in constraints.MAX_LENGTHS.get(name, {}).items()
        ),
    ]
    return ~F.coalesce(F.array_min(F.array(*rules)), F.lit(True))


def _with_outcome(
    rows: DataFrame, keys: list[Key], faults: list[DataFrame], latest_wins: bool
) -> DataFrame:
    """Add the ``outcome`` column, using one join per key and one per set of foreign key violations in ``faults``."""
    rows = _flag_duplicates(rows, keys, latest_wins).withColumn(
        "fault", F.lit(None).cast("string")
    )
    worst_violation = F.when(F.col("new_fault") == "orphan", "orphan").otherwise(
        F.coalesce("fault", "new_fault")
    )
    for violations in faults:
        rows = (
            join_lookup(rows, violations, violations.columns[0], "left")
            .withColumn("fault", worst_violation)
            .drop("new_fault")
        )
    outcome = F.when(F.col("invalid"), "invalid").when(F.col("duplicate"), "duplicate")
    return rows.withColumn("outcome", F.coalesce(outcome, "fault", F.lit("loaded")))


def _with_outcome_prefiltered(
    rows: DataFrame, keys: list[Key], faults: list[DataFrame], latest_wins: bool
) -> DataFrame:
    """Apply ``_with_outcome`` to a large table. Rows with no duplicate key or foreign key violation skip its shuffles."""
    is_valid, faults = ~F.col("invalid"), list(map(materialize, faults))
    prefilters = [
        may_match(rows, violations, violations.columns[:1])
        for violations in faults
        if not violations.isEmpty()
    ]
    violated_keys = []
    for key in keys:
        duplicates = materialize(
            rows.where(is_valid)
            .groupBy(*key.columns)
            .count()
            .where("count > 1")
            .dropna()
        )
        if not duplicates.isEmpty():
            violated_keys.append(key)
            prefilters.append(may_match(rows, duplicates, key.columns))
    needs_check = is_valid & reduce(or_, prefilters, F.lit(False))
    resolved = rows.where(~needs_check).withColumn(
        "outcome", F.when(is_valid, "loaded").otherwise("invalid")
    )
    return resolved.union(
        _with_outcome(
            rows.where(needs_check), violated_keys, faults, latest_wins
        ).select(resolved.columns)
    )


def _flag_duplicates(rows: DataFrame, keys: list[Key], latest_wins: bool) -> DataFrame:
    """Flag duplicates by key. Materialized row numbers distinguish identical rows; only duplicate keys are joined."""
    if not keys:
        return rows.withColumn("duplicate", F.lit(False))
    sort_key = F.struct(
        *VERSION_ORDER if latest_wins else (rows.columns[0], "place"), "row_number"
    )
    numbered = materialize(
        rows.withColumn("row_number", F.monotonically_increasing_id())
    )
    rows = numbered.withColumn("duplicate", F.lit(False))
    for key in keys:
        row_to_keep = (F.max_by if latest_wins else F.min_by)(
            "row_number", sort_key
        ).alias("winner")
        key_counts = (
            numbered.where(~F.col("invalid"))
            .groupBy(*key.columns)
            .agg(row_to_keep, F.count("*").alias("n"))
        )
        rows = join_lookup(
            rows, key_counts.where("n > 1").drop("n"), key.columns, "left"
        )
        rows = rows.withColumn(
            "duplicate", F.expr("duplicate OR winner <> row_number")
        ).drop("winner")
    return rows


def _find_foreign_key_violations(
    fk: ForeignKey, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the values that violate a foreign key, labelled ``orphan`` or ``dependent`` in ``new_fault``."""
    target_keys = target.groupBy(F.col(fk.target_column).alias(fk.column)).agg(
        F.bool_or(_is_loaded()).alias("loaded")
    )
    fk_values = (
        source.select(fk.column)
        .dropna()
        .distinct()
        .join(target_keys, fk.column, "left")
    )
    violation = (
        F.when(F.col("loaded").isNull(), "orphan")
        .when(~F.col("loaded"), "dependent")
        .alias("new_fault")
    )
    return fk_values.select(fk.column, violation).dropna()


def _cascade_rejections(rows: DataFrame, parent_column: str) -> DataFrame:
    """Mark a loaded row as ``dependent`` if any ancestor reached through ``parent_column`` was rejected."""
    key = rows.columns[0]
    parent = F.max(F.when(_is_loaded(), F.col(parent_column))).alias("parent")
    rejected = (~F.bool_or(_is_loaded())).cast("int").alias("weight")
    path_totals = sum_path_weights(
        rows.groupBy(F.col(key).alias("node")).agg(parent, rejected)
    )
    rejected_keys = path_totals.where("total > 0").select(
        F.col("node").alias(key), "total"
    )
    outcome = F.when(_is_loaded() & F.col("total").isNotNull(), "dependent").otherwise(
        F.col("outcome")
    )
    return (
        rows.join(rejected_keys, key, "left")
        .withColumn("outcome", outcome)
        .drop("total")
    )


def _is_loaded() -> Column:
    return F.col("outcome") == "loaded"
