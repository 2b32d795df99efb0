"""Validate the call log and parse the responses of its import calls.

Rows with the same ``call_id`` are duplicates. Calls are applied in ``CALL_ORDER``, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.specs import is_valid_sort_spec, parse_top_spec_column
from tallyhouse.operators.merge import assign_ids, earliest_rows
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.plans.indicators.responses import (
    YEARS,
    extract_entries,
    with_parsed_records,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, TableStore

CALL_ORDER = ("called_at", "call_id")

# Allowed sort keys for a collection listing.
SORT_KEYS = ("id", "creation_time", "indicator")


def is_valid_code(code: Column) -> Column:
    """Check that an indicator code is not blank and doesn't end in a question mark. Never returns null."""
    return (
        code.isNotNull()
        & code.rlike(r"[^\p{IsWhite_Space}\x1c-\x1f]")
        & ~code.endswith("?")
    )


def filter_calls_by_verb(calls: DataFrame, verb: str, *columns: str) -> DataFrame:
    """Return the distinct calls with ``verb``, selecting ``call_id`` and the given columns."""
    return calls.where(F.col("verb") == verb).select("call_id", *columns).distinct()


def with_validation_error(calls: DataFrame) -> DataFrame:
    """Add the name (``argument``) and value (``given``) of a call's invalid argument. Both are null for valid calls."""
    checks = {
        "import": ("indicator_code", is_valid_code(F.col("indicator_code"))),
        "rank": ("top_spec", parse_top_spec_column("top_spec").isNotNull()),
        "list": ("sort_spec", is_valid_sort_spec("sort_spec", SORT_KEYS)),
    }
    failures = {
        argument: (F.col("verb") == verb) & ~is_valid
        for verb, (argument, is_valid) in checks.items()
    }
    return calls.withColumns(
        {
            "argument": F.coalesce(
                *[
                    F.when(is_invalid, argument)
                    for argument, is_invalid in failures.items()
                ]
            ),
            "given": F.coalesce(
                *[
                    F.when(is_invalid, F.col(argument))
                    for argument, is_invalid in failures.items()
                ]
            ),
        }
    )


def validate_calls(calls: DataFrame, output_dir: str) -> Snapshot:
    """Publish deduplicated calls to ``accepted``, or to ``refused`` with the invalid argument's name and value."""
    validated = with_validation_error(calls)
    is_invalid = F.col("argument").isNotNull()
    tables = {
        "accepted": validated.where(~is_invalid).select(*calls.columns),
        "refused": validated.where(is_invalid),
    }
    deduplicated = {name: df.distinct() for name, df in tables.items()}
    return TableStore(calls.sparkSession, output_dir).publish(deduplicated)


def with_import_content(
    calls: DataFrame, years: tuple[int, int] = YEARS, keep_zero: bool = False
) -> DataFrame:
    """Replace ``response`` with its parsed ``indicator_value`` (the label of its first record) and ``entries``.

    ``importable`` flags import calls that have a valid code and a response with at least one record.
    """
    should_parse = (F.col("verb") == "import") & is_valid_code(F.col("indicator_code"))
    content_columns = {
        "importable": F.get("records", 0).isNotNull(),
        "indicator_value": F.get("records", 0)["indicator"]["value"],
        "entries": extract_entries(F.col("records"), years, keep_zero),
    }
    parsed = with_parsed_records(
        ensure_min_parallelism(calls), F.when(should_parse, F.col("response"))
    )
    return parsed.withColumns(content_columns).drop("response", "records")


def get_import_attempts(
    calls: DataFrame, years: tuple[int, int] = YEARS, keep_zero: bool = False
) -> DataFrame:
    """Return all import calls, including duplicates, with their parsed content."""
    imports = calls.where(F.col("verb") == "import").select(
        "verb", "indicator_code", *CALL_ORDER, "response"
    )
    return with_import_content(imports, years, keep_zero).drop("verb")


def filter_successful_imports(attempts: DataFrame) -> DataFrame:
    """Return the attempts that would create a collection if none existed for their code."""
    return attempts.where("importable").drop("importable")


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Return distinct attempts without entries, plus each code's earliest success (``is_first``) with its entries.

    A single aggregation computes both, so each task drops the entries of duplicate and later calls before the shuffle.
    """
    flags = F.when(F.col("importable"), F.lit([False, True])).otherwise(F.lit([False]))
    is_first = F.col("is_first")
    df = attempts.withColumn("is_first", F.explode(flags))
    df = df.withColumns(
        {
            "entries": F.when(is_first, F.col("entries")),
            "own": F.when(~is_first, F.col("call_id")),
        }
    )
    return earliest_rows(df, ["indicator_code", "own"], CALL_ORDER).drop("own")


def explode_collection_entries(headers: DataFrame, imports: DataFrame) -> DataFrame:
    """Return one row per entry of the calls that created ``headers``, with the collection's ``id``."""
    matched_imports = imports.select("call_id", "entries").join(
        headers.select("call_id", "id"), "call_id"
    )
    return matched_imports.dropDuplicates(["call_id"]).select("id", F.inline("entries"))


def get_first_imports(calls: DataFrame, with_entries: bool = True) -> DataFrame:
    """Return the earliest successful import per code: the collections that exist if deletes are ignored."""
    imports = filter_successful_imports(get_import_attempts(calls))
    return earliest_rows(
        imports if with_entries else imports.drop("entries"),
        ["indicator_code"],
        CALL_ORDER,
    )


def build_headers_with_ids(calls: DataFrame) -> DataFrame:
    """Return the headers from ``get_first_imports``, with the ``id`` each would be assigned in an empty store."""
    return assign_ids(get_first_imports(calls, with_entries=False), CALL_ORDER)


def get_requested_collections(calls: DataFrame, verb: str) -> DataFrame:
    """Return the collections from ``get_first_imports`` requested by a call with ``verb``, with their ``id``.

    Ids are assigned over all collections, but entries are left out of the sort and only materialized if requested.
    """
    requested = calls.where(F.col("verb") == verb).select("indicator_code").distinct()
    flagged = get_first_imports(calls).join(
        requested.withColumn("is_named", F.lit(True)), "indicator_code", "left"
    )
    collections = materialize(
        flagged.withColumn("entries", F.when(F.col("is_named"), F.col("entries")))
    )
    ids = assign_ids(collections.select(*CALL_ORDER), CALL_ORDER).select(
        "call_id", "id"
    )
    return collections.where("is_named").drop("is_named").join(ids, "call_id")


def observations(collections: DataFrame) -> DataFrame:
    """Explode collections to long format: one row per entry, with the collection's other columns repeated."""
    return collections.select(
        *[name for name in collections.columns if name != "entries"],
        F.inline("entries"),
    )
