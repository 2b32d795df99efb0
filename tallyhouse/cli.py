"""Run the film, indicator and university jobs. Paths may be on any file system that Spark can access."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.changes import diff_values
from tallyhouse.operators.reconcile import differing_rows
from tallyhouse.plans.films import explore as film_examples
from tallyhouse.plans.films import queries as film_queries
from tallyhouse.plans.films.batch import run_film_job, store_exports
from tallyhouse.plans.indicators import explore as indicator_examples
from tallyhouse.plans.indicators import queries as indicator_queries
from tallyhouse.plans.indicators.reads import as_documents, explode_documents
from tallyhouse.plans.indicators.requests import answer_requests
from tallyhouse.plans.indicators.store import CollectionStore
from tallyhouse.plans.learning import queries as learning_queries
from tallyhouse.plans.quality import queries as quality_queries
from tallyhouse.plans.quality.audits import run_audits
from tallyhouse.plans.quality.consistency import publish_consistent
from tallyhouse.plans.quality.sql_checks import install_checks
from tallyhouse.plans.university import explore as university_examples
from tallyhouse.plans.university import loads
from tallyhouse.plans.university import queries as university_queries
from tallyhouse.plans.university.publishing import check_restored_reports, run_reports
from tallyhouse.plans.university.records import open_records
from tallyhouse.plans.university.sql_views import install_reports
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import create_literal_df, read_table
from tallyhouse.sources.csv_files import read_csv_with_rejects
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import calls, enrolments
from tallyhouse.streaming.runner import read_feed, start_stream

_QUERY_MODULES = {
    "films": (film_queries, film_examples),
    "indicators": (indicator_queries, indicator_examples),
    "university": (university_queries, university_examples),
    "quality": (quality_queries,),
    "learning": (learning_queries,),
}

_ARGUMENT_HELP = {
    "name": "a name that the queries command lists",
    "data": "the folder that holds the input tables as <table>.parquet",
    "output": "the folder to write to",
    "store": "the folder of a table store",
    "table": "the name of a table in the store",
    "movies": "the movies export: a CSV file or a folder of them",
    "credits": "the credits export: a CSV file or a folder of them",
    "export": "a CSV file with a header, or a folder of them",
    "columns": "the export's columns and their types, such as 'id bigint, title string'",
    "dumps": "the folder that holds one dump per table, named after the table",
    "expected": "the folder that holds one dump of expected rows per report, named q1 to q12",
    "requests": "a Parquet table of call_id, verb, id, obs_year, country, top_spec and sort_spec",
    "collection": "the id of a collection",
    "year": "a year, such as 2015",
    "country": "a country's name",
    "order": "signed keys out of id, creation_time and indicator, such as --order=-creation_time,+indicator",
    "top": "N for the largest N values or -N for the smallest",
    "width": "the number of consecutive ids in one partition",
    "max_share": "the share of a rule's values, from 0 to 1, that may break it before the load is refused",
    "actual": "a Parquet file or folder",
    "wanted": "a Parquet file or folder with the same number of columns",
    "keys": "comma-separated columns of the first table; with them, the values that changed are listed",
    "database": "the name of a database in Spark's catalog",
    "published": "a folder that the reports command wrote; the checks compare the views with it",
    "location": "the database's folder, if it is new and isn't to lie in Spark's warehouse",
    "job": "collections, collection-states, call-counts, enrolments, course-figures or screening",
    "landing": "the folder in which new Parquet files arrive",
    "every": "the time between batches, such as '1 minute'",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by qualified name such as ``university.pass_rates``."""
    return {
        f"{domain}.{name}": query_fn
        for domain, modules in _QUERY_MODULES.items()
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:44}{query_fn.__doc__.splitlines()[0]}")


def query(name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a folder of tables; write the result to a new folder, or show its first rows."""
    result = _resolve_choice(named_queries(), name)(build_session(), data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def show(store: str, table: str) -> None:
    """Show a published table's paths and first rows."""
    snapshot = TableStore(build_session(), store).snapshot()
    if table not in snapshot:
        raise SystemExit(f"{store} has no table named {table}")
    print("\n".join(snapshot.paths(table)))
    snapshot.read(table).show()


def stale(store: str) -> None:
    """List a store's old versions and incomplete writes, which are safe to delete while no job is using the store."""
    for path in TableStore(build_session(), store).snapshot().stale_paths():
        print(path)


def films(movies: str, credits: str, output: str) -> None:
    """Publish the film table, the largest casts and the chart data from two CSV exports."""
    run_film_job(build_session(), movies, credits, output).read("top_cast").orderBy(
        "position"
    ).show()


def store_films(movies: str, credits: str, store: str) -> None:
    """Write two CSV exports to a store, bucketed by id so that film queries avoid shuffling them."""
    store_exports(build_session(), movies, credits, store)


def load_csv(export: str, columns: str, output: str) -> None:
    """Publish a CSV export's valid records to the rows table and its malformed records to the rejects table."""
    spark = build_session()
    published = TableStore(spark, output).publish(
        read_csv_with_rejects(spark, export, columns)._asdict()
    )
    _show_counts(published.read("rejects"), "reason")


def import_calls(data: str, store: str) -> None:
    """Import the responses in a call log into a store of collections."""
    spark = build_session()
    _show_counts(
        CollectionStore.open(spark, store).import_calls(
            read_table(spark, data, "indicator_calls")
        ),
        "status",
    )


def import_pages(data: str, store: str) -> None:
    """Import the series that were fetched in several pages into a store of collections."""
    spark = build_session()
    collection_store = CollectionStore.open(spark, store)
    collection_store.import_pages(read_table(spark, data, "indicator_pages"))
    _show_counts(collection_store.tables.read("rejected_fetches"), "reason")


def list_collections(store: str, order: str | None = None) -> None:
    """Show the first collections in a store."""
    _load_collection_store(store).list(order).show(truncate=False)


def get(store: str, collection: str) -> None:
    """Show a collection's first entries."""
    ids_df = create_literal_df(build_session(), [(int(collection),)], "id bigint")
    explode_documents(as_documents(_load_collection_store(store).fetch(ids_df))).show()


def value(store: str, collection: str, year: str, country: str) -> None:
    """Show a collection's value for a year and country."""
    _load_collection_store(store).value(int(collection), int(year), country).show()


def rank(store: str, collection: str, year: str, top: str | None = None) -> None:
    """Show a collection's countries for a year, in source order or as the top or bottom N."""
    _load_collection_store(store).rank(int(collection), int(year), top).show(100)


def answer(store: str, requests: str, output: str) -> None:
    """Answer a whole table of requests from a store of collections, and write the answers to a new folder."""
    answer_requests(store, build_session().read.parquet(requests)).write.parquet(output)


def delete_calls(data: str, store: str) -> None:
    """Apply the deletes in a call log to a store of collections."""
    spark = build_session()
    _show_counts(
        CollectionStore.open(spark, store).delete_calls(
            read_table(spark, data, "indicator_calls")
        ),
        "status",
    )


def delete(store: str, collection: str) -> None:
    """Delete one collection, rewriting only its id-range partition."""
    _load_collection_store(store).delete(
        create_literal_df(build_session(), [(int(collection),)], "id bigint")
    ).show()


def repartition(store: str, width: str) -> None:
    """Write a store of collections anew with another number of ids to a range."""
    _load_collection_store(store).repartition(int(width))


def restore(dumps: str, output: str) -> None:
    """Load the university's tab-separated dumps into typed tables."""
    loads.restore_dumps(build_session(), dumps, output)


def check_restore(dumps: str, expected: str, output: str) -> None:
    """Restore all dumps, including child tables, and validate the twelve resulting reports against expected dumps."""
    spark = build_session()
    check_restored_reports(spark, dumps, expected, output)
    TableStore(spark, output).read("report_verdicts").show(truncate=False)


def load_extracts(data: str, output: str, max_share: str | None = None) -> None:
    """Publish flattened university tables, counting missing values and rule violations in the same pass."""
    loaded = loads.load_extracts(
        open_records(build_session(), data), output, float(max_share or 1)
    )
    loaded.read("load_audit").show(100, truncate=False)


def load_all(data: str, output: str) -> None:
    """Load all university tables, enforcing all constraints and quarantining invalid rows and their dependents."""
    publish_consistent(build_session(), data, output).groupBy("table_name").pivot(
        "outcome"
    ).sum("n_rows").show()


def load_enrolments(data: str, output: str) -> None:
    """Load the enrolment feed, quarantining rows that violate constraints."""
    records = open_records(build_session(), data)
    _show_counts(
        loads.load_enrolments(records.course_enrolments, records, output), "outcome"
    )


def reports(data: str, output: str) -> None:
    """Publish the twelve standard university reports."""
    run_reports(build_session(), data, output).show()


def install(
    data: str, database: str, published: str | None = None, location: str | None = None
) -> None:
    """Register the university's tables, report views and check functions in the catalog, and print their SQL."""
    spark = build_session()
    target_db = Database(spark, database, location)
    install_reports(target_db, data)
    install_checks(
        target_db, TableStore(spark, published).snapshot() if published else None
    )
    print(target_db.script())


def audit(data: str, output: str) -> None:
    """Audit the university's constraints and publish the findings."""
    run_audits(open_records(build_session(), data), output).read("rule_breaches").show(
        truncate=False
    )


def compare(actual: str, wanted: str, output: str, keys: str | None = None) -> None:
    """Compare two tables as sets of rows, and publish the extra and missing rows to the differences table."""
    spark = build_session()
    tables = spark.read.parquet(actual), spark.read.parquet(wanted)
    differences = (
        diff_values(*tables, keys.split(",")) if keys else differing_rows(*tables)
    )
    _show_counts(
        TableStore(spark, output)
        .publish({"differences": differences})
        .read("differences"),
        "difference",
    )


def stream(
    job: str,
    landing: str,
    store: str,
    data: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on a landing folder until all available data is processed or, with --every, until stopped."""
    spark = build_session()
    records = open_records(spark, data)
    jobs = {
        "collections": ("indicator_calls", calls.import_collections),
        "collection-states": ("indicator_calls", calls.track_collections()),
        "call-counts": ("indicator_calls", calls.count_calls),
        "enrolments": ("course_enrolments", enrolments.upsert_enrolments),
    }
    stream_static_jobs = {
        "course-figures": (
            "course_enrolments",
            enrolments.update_course_figures(records),
        ),
        "screening": ("course_enrolments", partial(enrolments.screen_entries, records)),
    }
    if job in stream_static_jobs and not data:
        raise SystemExit(
            f"The {job} job needs --data, the folder with the static tables"
        )
    table, step = _resolve_choice(jobs | stream_static_jobs, job)
    start_stream(
        read_feed(spark, landing, table), TableStore(spark, store), step, every
    ).awaitTermination()


_COMMANDS = (
    queries,
    query,
    show,
    stale,
    films,
    store_films,
    load_csv,
    import_calls,
    import_pages,
    list_collections,
    get,
    value,
    rank,
    answer,
    delete_calls,
    delete,
    repartition,
    restore,
    check_restore,
    load_extracts,
    load_all,
    load_enrolments,
    reports,
    install,
    audit,
    compare,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Each command function's parameters become its arguments; those with defaults become options."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            flag = (
                name
                if parameter.default is parameter.empty
                else f"--{name.replace('_', '-')}"
            )
            subparser.add_argument(flag, help=_ARGUMENT_HELP[name])
    args = vars(parser.parse_args(argv))
    args.pop("command")(**args)


def _load_collection_store(store: str) -> CollectionStore:
    table_store = TableStore(build_session(), store)
    if "headers" not in table_store.snapshot():
        raise SystemExit(f"{store} holds no store of collections")
    return CollectionStore(table_store)


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"Unknown name {name!r}; choose from: {', '.join(choices)}")
    return choices[name]


def _show_counts(df: DataFrame, name: str) -> None:
    df.groupBy(name).count().orderBy(name).show()
