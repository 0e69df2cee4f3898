"""Command-line interface with one subcommand per job, intended for use by a scheduler.

A source is either a file URI or ``jdbc:<table>``. The JDBC connection is configured through the
environment variables JDBC_URL, JDBC_DRIVER, JDBC_USER and JDBC_PASSWORD.
"""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from smeltery import customers, plans
from smeltery.functions.time import utc_now
from smeltery.jobs import (
    bronze,
    gold,
    history,
    loading,
    maintenance,
    quality,
    refresh,
    silver,
)
from smeltery.jobs.migration import migrate
from smeltery.jobs.retention import purge_usage
from smeltery.operators.quality import Rule
from smeltery.refinement import Refinement
from smeltery.session import build_session
from smeltery.sources.files import read_text
from smeltery.sources.jdbc import configured_database
from smeltery.sources.lake import BRONZE, Lake
from smeltery.sources.landing import LINE_PARSERS
from smeltery.sources.operational import SourceTable
from smeltery.sources.table import RunTable
from smeltery.streaming import layers, usage
from smeltery.streaming.inbox import Inbox

STREAMS = {
    "ingest": layers.ingest_files,
    "silver": layers.keep_silver_current,
    "history": layers.keep_history_current,
    "layers": layers.keep_layers_current,
    "feed-quality": layers.monitor_feed_quality,
    "events": usage.store_distinct_events,
    "rolling-usage": usage.keep_rolling_usage,
    "daily-usage": usage.keep_daily_usage,
    "sessions": usage.keep_sessions,
    "usage": usage.keep_all_usage,
}
_COMMANDS: dict[Callable, list[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then print its report, or show or write the resulting DataFrame."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"smeltery-{args.command}")
    if "lake" in args:
        lake = Lake(spark, args.lake, args.lake_format, dict(args.lake_option))
        result = args.handler(lake, args)
    else:
        result = args.handler(spark, args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=100)
    elif result is not None:
        print(result)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``smeltery.plans``, keyed by name."""
    names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    modules = [
        import_module(f"{plans.__name__}.{name}") for name in names if name != "inputs"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _register_command(arg_names: str) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand named after it, with the listed ``_ARGUMENTS``."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler] = arg_names.split()
        return handler

    return register


@_register_command("lake source --refinement --incremental --format --initial-mark")
def _refresh(lake: Lake, args: Namespace):
    """Refresh bronze, silver and gold with new source rows."""
    job = refresh.refresh_incrementally if args.incremental else refresh.refresh
    spec = _build_table_config(lake, args)
    source = _build_source_table(lake, args, args.source, spec.keys[0], spec.name)
    return job(lake, source, spec if args.refinement else None)


@_register_command("lake --run --refinement")
def _withdraw(lake: Lake, args: Namespace):
    """Roll back an ingest run in every layer and rewind the high-water mark."""
    spec = _build_table_config(lake, args)
    run_number = lake[spec.bronze].last_run() if args.run is None else args.run
    refresh.rollback_run(lake, run_number, spec)


@_register_command(
    "lake source --key --name --until --changed-by --new-columns --format --initial-mark"
)
def _ingest(lake: Lake, args: Namespace):
    """Append a source's new rows to bronze."""
    source = _build_source_table(lake, args, args.source, args.key, args.name)
    if args.changed_by and args.until is not None:
        raise SystemExit("--until cannot be combined with --changed-by")
    if args.changed_by:
        job = partial(bronze.ingest_changes, time=args.changed_by)
    else:
        job = partial(bronze.ingest, until=args.until)
    return f"{job(lake, source, allow_new_columns=args.new_columns).rows} rows ingested"


@_register_command("lake --table --format --initial-mark")
def _ingest_all(lake: Lake, args: Namespace):
    """Ingest multiple sources concurrently."""
    sources = [
        _build_source_table(lake, args, uri, key, name) for name, uri, key in args.table
    ]
    return {
        report.source_name: report.rows for report in bronze.ingest_all(lake, sources)
    }


@_register_command("lake source --key --name --format --initial-mark")
def _backfill(lake: Lake, args: Namespace):
    """Backfill source rows at or below the high-water mark that are missing from bronze."""
    source = _build_source_table(lake, args, args.source, args.key, args.name)
    return f"{bronze.backfill(lake, source).rows} rows backfilled"


@_register_command("lake table files --format")
def _import(lake: Lake, args: Namespace):
    """Append files of any format that Spark can read to a lake table."""
    if not isinstance(table := lake[args.table], RunTable):
        raise SystemExit(f"{args.table} is derived by a job, and cannot be appended to")
    return f"{table.append(_read_source(lake, args, args.files)).rows} rows imported"


@_register_command("lake files line_format --delivery")
def _load_exports(lake: Lake, args: Namespace):
    """Load CSV or JSON Lines exports and quarantine invalid records."""
    return loading.load_exports(lake, args.files, args.line_format, args.delivery)


@_register_command("lake --cleansed --rule --refinement")
def _silver(lake: Lake, args: Namespace):
    """Run data quality checks on bronze and rebuild silver."""
    overrides = {"rules": [Rule(*rule) for rule in args.rule]} if args.rule else {}
    if args.cleansed and not args.refinement:
        return silver.rebuild_cleansed_silver(lake, **overrides)
    spec = _build_table_config(lake, args)
    spec = replace(spec, cleansed=spec.cleansed or args.cleansed, **overrides)
    return silver.rebuild_silver(lake, table=spec)


@_register_command("lake --rule")
def _check(lake: Lake, args: Namespace):
    """Log bronze violation counts per rule, using the source constraints by default."""
    rules = (
        [Rule(*rule) for rule in args.rule]
        if args.rule
        else customers.SOURCE_CONSTRAINTS
    )
    return quality.log_violations(lake, lake[BRONZE].read(), rules)


@_register_command("lake source --format --initial-mark")
def _repair(lake: Lake, args: Namespace):
    """Recover missing emails for quarantined rows."""
    source_df = _build_source_table(lake, args, args.source).read()
    return f"{quality.repair_missing_emails(lake, source_df)} rows repaired"


@_register_command("lake feed --format --refinement")
def _apply_changes(lake: Lake, args: Namespace):
    """Merge a change feed into silver and update gold."""
    refresh.merge_feed(
        lake, _read_source(lake, args, args.feed), _build_table_config(lake, args)
    )


@_register_command("lake feed --format --output")
def _publish_loads(lake: Lake, args: Namespace):
    """Publish each daily load of a change feed only if it passes the quality gate."""
    return quality.publish_with_quality_gate(lake, _read_source(lake, args, args.feed))


@_register_command("lake --feed --format")
def _history(lake: Lake, args: Namespace):
    """Rebuild the customer history, or merge a change feed into it."""
    if args.feed:
        return f"{history.merge_feed_into_history(lake, _read_source(lake, args, args.feed))} customers"
    return f"{history.rebuild_history(lake)} intervals"


@_register_command("lake --marts --refinement")
def _gold(lake: Lake, args: Namespace):
    """Rebuild the gold summary or the specified data marts."""
    if args.marts:
        return gold.publish_marts(lake, args.marts)
    return gold.rebuild_gold(lake, _build_table_config(lake, args))


@_register_command("lake --name --key")
def _compact(lake: Lake, args: Namespace):
    """Compact a bronze table and remove exact duplicates."""
    return maintenance.compact_bronze(lake, args.name, args.key)


@_register_command("lake table")
def _compact_files(lake: Lake, args: Namespace):
    """Compact the files of any table, preserving all rows."""
    return maintenance.compact_files(lake, args.table)


@_register_command("lake feed --format")
def _erase(lake: Lake, args: Namespace):
    """Purge customers from the lake based on the deletes in a change feed."""
    return maintenance.erase_deleted_customers(
        lake, _read_source(lake, args, args.feed)
    )


@_register_command("lake --days --date")
def _purge_usage(lake: Lake, args: Namespace):
    """Purge usage events past the retention period, keeping their daily totals."""
    purged_count = purge_usage(
        lake, timedelta(days=args.days), args.date or utc_now().date()
    )
    return f"{purged_count} events purged"


@_register_command("lake destination --format --option")
def _migrate(lake: Lake, args: Namespace):
    """Copy the entire lake to another location and format, then verify the copy."""
    return migrate(
        lake, Lake(lake.spark, args.destination, args.format, dict(args.option))
    )


@_register_command("lake job inbox --format --files-per-batch --interval")
def _stream(lake: Lake, args: Namespace):
    """Run a streaming job on a directory of incoming files."""
    source = Inbox(args.inbox, args.format, args.files_per_batch, args.interval)
    STREAMS[args.job](lake, source).awaitTermination()


@_register_command("lake statement --output")
def _sql(lake: Lake, args: Namespace):
    """Run a SQL statement against the lake's tables."""
    return lake.sql(args.statement)


@_register_command("table --rows --seed")
def _seed(spark: SparkSession, args: Namespace):
    """Seed a database table with synthetic customers."""
    database = configured_database(spark)
    return loading.seed_database(database, args.table, args.rows, args.seed, utc_now())


@_register_command("name data_dir --output")
def _query(spark: SparkSession, args: Namespace):
    """Run a named query against a directory of exported tables."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _build_source_table(
    lake: Lake, args: Namespace, uri: str, key: str = "id", name: str = "customers"
) -> SourceTable:
    if uri.startswith("jdbc:"):
        database = configured_database(lake.spark)
        return database.source(uri.removeprefix("jdbc:"), key, name, args.initial_mark)
    return SourceTable(
        lambda _: _read_source(lake, args, uri), key, name, args.initial_mark
    )


def _build_table_config(lake: Lake, args: Namespace) -> Refinement:
    if not args.refinement:
        return customers.CUSTOMERS
    config = json.loads(read_text(lake.spark, args.refinement))
    rules = [Rule(*rule) for rule in config.pop("rules", {}).items()]
    return Refinement(**config, rules=rules)


def _read_source(lake: Lake, args: Namespace, uri: str) -> DataFrame:
    return lake.spark.read.format(args.format).load(uri)


_ARGUMENTS = {
    "lake": {"help": "root of the lake"},
    "destination": {"help": "root of the new lake"},
    "source": {"help": "address of files, or jdbc:<table>"},
    "files": {"help": "address of the files"},
    "feed": {"help": "address of the change feed's files"},
    "inbox": {"help": "folder in which files arrive"},
    "table": {"help": "name of the table"},
    "statement": {"help": "SQL over views such as silver_customers"},
    "data_dir": {"help": "folder that holds <table>.parquet"},
    "job": {"choices": STREAMS},
    "line_format": {"choices": LINE_PARSERS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--format": {"default": "parquet", "help": "format of the files"},
    "--key": {"default": "id", "help": "integer column that grows with new rows"},
    "--name": {"default": "customers", "help": "name of the bronze table"},
    "--initial-mark": {
        "type": int,
        "default": 0,
        "help": "a first ingest starts above it",
    },
    "--until": {
        "type": int,
        "metavar": "KEY",
        "help": "leave greater keys to a later run",
    },
    "--changed-by": {
        "metavar": "COLUMN",
        "help": "also fetch rows updated by this time",
    },
    "--table": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "SOURCE", "KEY"),
    },
    "--rule": {"nargs": 2, "action": "append", "metavar": ("NAME", "VIOLATION")},
    "--refinement": {
        "help": "JSON file with the name, keys, order and rules of another table"
    },
    "--new-columns": {
        "action": "store_true",
        "help": "let bronze gain the source's new columns",
    },
    "--run": {"type": int, "help": "number of the bronze run; by default the latest"},
    "--days": {"type": int, "default": 90, "help": "how long events are kept"},
    "--date": {
        "type": date.fromisoformat,
        "help": "day of the purge; by default today",
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option of the format",
    },
    "--incremental": {
        "action": "store_true",
        "help": "process only the new bronze rows",
    },
    "--cleansed": {
        "action": "store_true",
        "help": "normalize text and drop failing rows",
    },
    "--delivery": {"help": "name under which these files are loaded only once"},
    "--feed": {"help": "address of a change feed to merge"},
    "--marts": {"nargs": "+", "choices": gold.MARTS},
    "--files-per-batch": {"type": int},
    "--interval": {"help": "keep running, with a micro-batch this often"},
    "--rows": {"type": int, "default": 1000},
    "--seed": {"type": int, "default": 42},
    "--output": {"help": "new folder for the result, which is otherwise shown"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        if "lake" in arg_names:
            subparser.add_argument(
                "--lake-format", default="parquet", help="format of the tables"
            )
            subparser.add_argument("--lake-option", **_ARGUMENTS["--option"])
    return parser
