"""Build, update and query a warehouse of electric-vehicle registrations."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltmart.catalog import QUERIES
from voltmart.domain import Eras
from voltmart.incremental.backfill import backfill
from voltmart.incremental.make_summary import (
    MAKE_SUMMARY,
    initialize_summary,
    update_summary,
)
from voltmart.incremental.register import current_register, merge_changes
from voltmart.incremental.revised import FACTS, REGISTER
from voltmart.incremental.star_changes import update_star
from voltmart.incremental.star_load import append_facts
from voltmart.incremental.star_repair import repair_star
from voltmart.plans.ingest import collect_raw_files, load_staging, preprocess_extract
from voltmart.plans.publish import build_charts, export_analyses, result_path
from voltmart.plans.rebuild import previews, rebuild
from voltmart.plans.refresh import Refresh
from voltmart.plans.vet import check_extract_drift
from voltmart.quality.recovery import recover_rows
from voltmart.session import build_session
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    REGISTRATION_CHANGES,
    STAGED_REGISTRATIONS,
    stream_parquet,
)
from voltmart.streaming.changes import CURRENT_VEHICLES, daily_counter, vehicle_tracker
from voltmart.streaming.facts import build_fact_resolution_job, reprocess_parked_facts
from voltmart.streaming.files import build_file_load_job
from voltmart.streaming.ranking import county_ranker
from voltmart.warehouse.dimensions import KEYED_DIMENSIONS
from voltmart.warehouse.eras import parse_eras, get_warehouse_eras
from voltmart.warehouse.star import Star

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 50
_MULTILINE_OPTION = {
    "action": "store_true",
    "help": "allow line breaks inside quoted fields",
}
_REPLACE_OPTION = {
    "action": "store_true",
    "help": "supersede the output of an earlier run",
}
_ERAS_OPTION = {
    "nargs": "+",
    "metavar": "LABEL",
    "help": "adoption eras, each like 'Mass Market (2020-2024)'",
}
_SHORT_NAMES_OPTION = {"help": "Parquet table of utility_name and short_name"}
_DAYS_OPTION = {
    "type": float,
    "default": 1,
    "help": "publication time that one batch covers",
}
_OUTPUT_OPTION = {
    "help": "write the result to this new Parquet folder instead of showing it"
}
_ARGUMENT_CHOICES = {
    "job": ["files", "counties", "facts", "daily", "vehicles"],
    "name": list(QUERIES),
}
# Tables that may have uncompacted updates stored alongside their base files.
_UPDATED_TABLES = (REGISTER, FACTS, CURRENT_VEHICLES)

_PARSER = argparse.ArgumentParser(prog="voltmart", description=__doc__)
_PARSER.add_argument("--master", help="Spark master, if spark-submit doesn't give one")
_PARSER.add_argument(
    "--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command line by default) and run the selected subcommand."""
    args = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("voltmart").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.command(
        SparkSession.getActiveSession()
        or build_session(master=args.master, settings=settings),
        args,
    )


def _command(
    *positionals: str, **options: Mapping[str, object]
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, using its docstring as the help text."""

    def register(command: Command) -> Command:
        name = command.__name__.lstrip("_").replace("_", "-")
        parser = _COMMANDS.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        for positional in positionals:
            choices = _ARGUMENT_CHOICES.get(positional)
            parser.add_argument(
                positional,
                metavar=positional,
                choices=choices,
                help=", ".join(choices or []),
            )
        for option, definition in options.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **definition)
        return command

    return register


@_command("extract", "output", multiline=_MULTILINE_OPTION, replace=_REPLACE_OPTION)
def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Convert a raw CSV extract to 15-column CSV files in a new directory."""
    result = preprocess_extract(
        spark, args.extract, args.output, args.multiline, args.replace
    )
    _print_table({"written to": result.folder})
    _print_table(
        {
            "rows and columns before": result.shape_before,
            "rows and columns after": result.shape_after,
        }
    )


@_command("folder", "warehouse")
def _collect_raw(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of raw extracts with different schemas into one table."""
    _print_table(collect_raw_files(args.folder, TableStore(spark, args.warehouse)))


@_command("folder", "warehouse")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of 15-column CSV files, overwriting the staging and quarantine tables."""
    _print_table(load_staging(args.folder, TableStore(spark, args.warehouse)))


@_command(
    "warehouse",
    staging={"help": "Parquet to use as the staging table"},
    eras=_ERAS_OPTION,
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and validate the clean, dimension and fact tables."""
    report = rebuild(
        TableStore(spark, args.warehouse),
        _read_optional_table(spark, args.staging),
        _parse_eras_arg(args),
    )
    _print_previews(report.previews)
    _print_table(report.row_counts)


@_command("warehouse", "results")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the six standard analyses as CSV files."""
    results = export_analyses(
        Star.stored(TableStore(spark, args.warehouse).current()), args.results
    )
    _print_table(
        {analysis.name: result_path(args.results, analysis) for analysis in results}
    )


@_command("results", "output", short_names=_SHORT_NAMES_OPTION, eras=_ERAS_OPTION)
def _charts(spark: SparkSession, args: Namespace) -> None:
    """Write the seven chart tables from the six result files."""
    short_names_df = _read_optional_table(spark, args.short_names)
    _print_table(
        build_charts(
            args.results,
            TableStore(spark, args.output),
            short_names_df,
            _parse_eras_arg(args),
        )
    )


@_command(
    "extract",
    "output",
    short_names=_SHORT_NAMES_OPTION,
    multiline=_MULTILINE_OPTION,
    eras=_ERAS_OPTION,
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from raw extract to chart tables; rerun to resume after an interruption."""
    short_names_df = _read_optional_table(spark, args.short_names)
    _print_table(
        Refresh(
            spark,
            args.extract,
            args.output,
            short_names_df,
            args.multiline,
            _parse_eras_arg(args),
        ).run()
    )


@_command("feed", "warehouse", days=_DAYS_OPTION)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet change feed into the staging table."""
    store = TableStore(spark, args.warehouse)
    batch_count = merge_changes(
        store, spark.read.parquet(args.feed), timedelta(days=args.days)
    )
    _print_table({"new batches": batch_count})


@_command(
    "feed",
    "warehouse",
    days=_DAYS_OPTION,
    restart={"action": "store_true", "help": "start anew from staging"},
)
def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Update the by-make summary with a Parquet change feed."""
    store = TableStore(spark, args.warehouse)
    if args.restart or MAKE_SUMMARY not in store.current():
        initialize_summary(store, current_register(store.current()))
    update_summary(store, spark.read.parquet(args.feed), timedelta(days=args.days))
    _write_or_show(
        store.read(MAKE_SUMMARY).orderBy("registrations", ascending=False), None
    )


@_command("staging", "warehouse")
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append facts from a Parquet staging table for vehicles not yet in the warehouse."""
    appended_df = append_facts(
        TableStore(spark, args.warehouse), spark.read.parquet(args.staging)
    )
    _print_table({"appended facts": appended_df.count()})


@_command("feed", "warehouse", days=_DAYS_OPTION)
def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet change feed to the fact table, inserting any missing dimension members."""
    update_star(
        TableStore(spark, args.warehouse),
        spark.read.parquet(args.feed),
        timedelta(days=args.days),
    )


@_command("warehouse", eras=_ERAS_OPTION | {"required": True})
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Update an existing warehouse's eras and backfill the newly covered model years."""
    _write_or_show(
        backfill(TableStore(spark, args.warehouse), parse_eras(args.eras)).orderBy(
            "date_key"
        ),
        None,
    )


@_command("warehouse")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate dimension members and remap their facts to the surviving surrogate key."""
    facts_df = repair_star(TableStore(spark, args.warehouse))
    _print_table({"repointed facts": facts_df.where("repointed_keys > 0").count()})


@_command("warehouse")
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Impute missing values in dropped staging rows from rows with the same VIN prefix or postal code."""
    store = TableStore(spark, args.warehouse)
    _print_table(
        recover_rows(
            store,
            current_register(store.current()),
            get_warehouse_eras(store.current()),
        )
    )


@_command(
    "extract",
    "register",
    "output",
    multiline=_MULTILINE_OPTION,
    replace=_REPLACE_OPTION,
)
def _vet(spark: SparkSession, args: Namespace) -> None:
    """Check a raw extract for drift against the current register (a warehouse or Parquet staging table)."""
    tables = TableStore(spark, args.register).current()
    register_df = (
        current_register(tables)
        if tables.names()
        else spark.read.parquet(args.register)
    )
    options = {
        "multiline": args.multiline,
        "replace": args.replace,
        "eras": get_warehouse_eras(tables),
    }
    _write_or_show(
        check_extract_drift(args.extract, register_df, args.output, **options), None
    )


@_command("warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact pending updates into each table's base files, for tools that read the files directly."""
    with TableStore(spark, args.warehouse).update() as draft:
        for table in _UPDATED_TABLES:
            if table.name in draft:
                table.compact(draft)


@_command(
    "job",
    "folder",
    "warehouse",
    every={"help": "keep running, with a batch every '1 minute' or so"},
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory: CSV for 'files', staged Parquet for 'counties', otherwise a change feed."""
    store = TableStore(spark, args.warehouse)
    eras = get_warehouse_eras(store.current())
    read_change_stream = partial(
        stream_parquet, spark, args.folder, REGISTRATION_CHANGES
    )
    job = {
        "files": lambda: build_file_load_job(spark, args.folder),
        "counties": lambda: county_ranker(
            stream_parquet(spark, args.folder, STAGED_REGISTRATIONS), eras=eras
        ),
        "facts": lambda: build_fact_resolution_job(
            read_change_stream(), _read_keyed_dimensions(store), eras
        ),
        "daily": lambda: daily_counter(read_change_stream()),
        "vehicles": lambda: vehicle_tracker(read_change_stream()),
    }[args.job]()
    if args.every:
        job.follow(store, args.every).awaitTermination()
    else:
        job.catch_up(store)


@_command("warehouse")
def _release(spark: SparkSession, args: Namespace) -> None:
    """Reprocess parked streaming registrations whose dimension members are now available."""
    store = TableStore(spark, args.warehouse)
    _print_table(
        {"released facts": reprocess_parked_facts(store, _read_keyed_dimensions(store))}
    )


@_command(
    "warehouse", stale={"action": "store_true", "help": "list the unused folders"}
)
def _tables(spark: SparkSession, args: Namespace) -> None:
    """List a warehouse's tables with their row counts, or its stale directories."""
    store = TableStore(spark, args.warehouse)
    if args.stale:
        print("\n".join(store.stale_folders()))
    else:
        tables = store.current()
        _print_table({name: tables.row_count(name) for name in tables.names()})


@_command("warehouse")
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a few rows of every warehouse table and of the star join."""
    _print_previews(previews(TableStore(spark, args.warehouse).current()))


@_command("warehouse", "statement", output=_OUTPUT_OPTION)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on a warehouse's tables."""
    tables = TableStore(spark, args.warehouse).current()
    tables.register_views()
    for table in _UPDATED_TABLES:
        if table.name in tables:
            table.read(tables).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(args.statement), args.output)


@_command("name", "data", output=_OUTPUT_OPTION)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _read_keyed_dimensions(store: TableStore) -> dict[str, DataFrame]:
    return {table: store.read(table) for table in KEYED_DIMENSIONS}


def _parse_eras_arg(args: Namespace) -> Eras | None:
    return parse_eras(args.eras) if args.eras else None


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _print_table(entries: Mapping[str, object]) -> None:
    for name, value in entries.items():
        print(f"{name:28}{value}")


def _print_previews(rows_by_table: Mapping[str, Sequence]) -> None:
    for name, rows in rows_by_table.items():
        print(name, *rows, sep="\n  ")
