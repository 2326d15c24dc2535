"""Command-line interface for the daily pipeline, its individual steps, the streaming jobs and the reports."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.time import utc_now
from forecourt.operators.run_log import build_run_log
from forecourt.plans import daily, marts, runs, staging, warehouse
from forecourt.plans.backfill import backfill
from forecourt.plans.extract import extract_to_raw_store
from forecourt.plans.raw_layer import get_raw_store_path
from forecourt.queries.catalog import discover_queries
from forecourt.queries.common import read_input
from forecourt.schemas import (
    BROKEN_FILES,
    CRAWL_PAGES,
    FILE_ORDER,
    MARTS,
    PAGE_ORDER,
    RAW_LISTINGS,
    REJECTS,
    RUN_EVENTS,
    STAGING,
    WAREHOUSE_TABLES,
)
from forecourt.session import build_session
from forecourt.sources.control_log import ControlLog
from forecourt.sources.database import Database
from forecourt.sources.markup import SiteLayout
from forecourt.sources.raw_csv import stream_feed_files
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import TableStore
from forecourt.streaming import loading, market, monitor

_FEED_JOBS = {
    "price-bands": market.track_price_bands,
    "price-changes": market.track_price_changes,
    "weekly-activity": market.track_weekly_activity,
}
_LIVE_TABLES = (
    loading.EXTRACTED_LISTINGS,
    market.LIVE_PRICE_BANDS,
    market.PRICE_STEPS,
    market.WEEKLY_ACTIVITY,
    monitor.OVERDUE_STEPS,
)
_OPTIONS = {
    "--store": {"required": True, "help": "the folder that holds the warehouse"},
    "--pages": {"help": "a Parquet table of stored pages"},
    "--files": {
        "help": "a folder of CSV files, each with its day (yyyy-mm-dd) in its path"
    },
    "--base-url": {
        "default": SiteLayout().base_url,
        "help": "the site that relative links belong to",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "a day that was extracted into the store",
    },
    "--run-id": {"type": int, "help": "the number of the run; by default the next one"},
    "--rebuild": {
        "action": "store_true",
        "help": "read the whole fact table, not just the runs that the marts lack",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp rows with; by default now, in UTC",
    },
    "--tables": {"help": "a folder of <table>.parquet inputs, or a store"},
    "--url": {"help": "the JDBC URL of a database"},
    "--connection": {
        "type": Path,
        "help": "a JSON file of JDBC properties, such as user and password",
    },
    "--inbox": {"help": "the folder in which input files arrive"},
    "--every": {
        "help": "keep polling at this interval, such as '5 minutes', instead of stopping when done"
    },
    "--output": {
        "help": "write the whole result here as Parquet, instead of showing its first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Counts are printed as JSON, and errors exit the process with a traceback."""
    options = _build_parser().parse_args(argv)
    if "run_time" in options and options.command is not _stream:
        options.run_time = options.run_time or utc_now()
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
        filename=options.log_file,
    )
    logging.getLogger("forecourt").setLevel(logging.INFO)

    spark = build_session(options.master)
    with scratch_scope(spark):
        result = options.command(spark, options)
        if not isinstance(result, DataFrame):
            print(json.dumps(result, default=str))
        elif options.output:
            result.write.parquet(options.output)
        else:
            result.show(50, truncate=60)


def _run(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run the pipeline from pages or CSV files through to the marts. Pass an interrupted run's ID to resume it."""
    store = TableStore(spark, options.store)
    run_id = (
        daily.get_unused_run_id(store) if options.run_id is None else options.run_id
    )
    run = daily.DailyRun(store, run_id, options.run_time, options.log_file or "")
    if options.files:
        return {"run_id": run_id, **run.from_files(options.files)}
    return {
        "run_id": run_id,
        **run.from_pages(_read_pages(spark, options), SiteLayout(options.base_url)),
    }


def _extract(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Extract ads from stored pages and append them to the store's daily CSV folders."""
    layout = SiteLayout(options.base_url)
    return extract_to_raw_store(
        _read_pages(spark, options), get_raw_store_path(options.store), layout
    )._asdict()


def _load_staging(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge CSV files, or one extracted day, into staging."""
    store = TableStore(spark, options.store)
    if options.files:
        result = staging.load_sightings(
            store,
            staging.archive_files(store, options.files),
            options.run_time,
            FILE_ORDER,
        )
    else:
        result = staging.load_day(
            store,
            get_raw_store_path(store.root),
            options.day,
            options.run_time,
            PAGE_ORDER,
        )
    return {"read": result.read, "loaded": result.loaded}


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge the dimensions and take a snapshot of staging."""
    store = TableStore(spark, options.store)
    run_id = runs.get_next_run_id(store) if options.run_id is None else options.run_id
    return {
        "run_id": run_id,
        **warehouse.load_warehouse(store, run_id, options.run_time),
    }


def _refresh_marts(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Refresh the five data marts."""
    refresh_fn = marts.refresh_marts if options.rebuild else marts.update_marts
    return refresh_fn(TableStore(spark, options.store), options.run_time)


def _publish(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Replace the marts in a reporting database."""
    return marts.publish_to_database(
        TableStore(spark, options.store), _create_database_client(spark, options)
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Initialise a store from an existing warehouse, in Parquet or in a database."""
    store = TableStore(spark, options.store)
    if options.url:
        return warehouse.import_from_database(
            store, _create_database_client(spark, options)
        )
    return {"adopted": store.adopt(options.tables)}


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild staging and the star schema from the raw history, one run per day."""
    raw_listings = read_input(spark, options.tables, RAW_LISTINGS)
    return backfill(TableStore(spark, options.store), raw_listings, options.run_time)


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Process the files that have arrived since the job last ran."""
    store = TableStore(spark, options.store)
    input_dir = options.inbox
    interval = options.every
    if options.job == "extract":
        pages = spark.readStream.schema(CRAWL_PAGES.ddl).parquet(input_dir)
        query = loading.extract_listings(
            store, pages, SiteLayout(options.base_url), interval=interval
        )
    elif options.job == "staging":
        query = loading.ingest_staging(
            store, stream_feed_files(spark, input_dir), options.run_time, interval
        )
    elif options.job == "warehouse":
        if options.run_id is None:
            raise SystemExit(
                "the warehouse job needs --run-id, so that a restart continues the same run"
            )
        staging_stream = spark.readStream.schema(STAGING.ddl).parquet(input_dir)
        query = loading.load_warehouse(
            store, staging_stream, options.run_id, options.run_time, interval
        )
    elif options.job == "overdue-steps":
        query = monitor.watch_overdue_steps(
            store,
            spark.readStream.schema(RUN_EVENTS.ddl).json(input_dir),
            interval=interval,
        )
    else:
        query = _FEED_JOBS[options.job](
            store, stream_feed_files(spark, input_dir), interval
        )
    query.awaitTermination()
    return {"rows": sum(progress.numInputRows for progress in query.recentProgress)}


def _status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the control table, newest execution first."""
    return build_run_log(ControlLog(spark, options.store).events()).orderBy(
        "log_id", ascending=False
    )


def _outdated(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    """List the folders that no table uses any more, for your retention job to expire."""
    return TableStore(spark, options.store).outdated_folders()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined report or job."""
    return discover_queries()[options.name](spark, options.tables)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the tables of a store."""
    store = TableStore(spark, options.store)
    for table in (*WAREHOUSE_TABLES, *MARTS, REJECTS, BROKEN_FILES, *_LIVE_TABLES):
        store.read(table).createOrReplaceTempView(table.name)
    return spark.sql(options.statement)


def _read_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return CRAWL_PAGES.conform(spark.read.parquet(options.pages))


def _create_database_client(
    spark: SparkSession, options: argparse.Namespace
) -> Database:
    return Database(
        spark,
        options.url,
        json.loads(options.connection.read_text()) if options.connection else None,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="A warehouse for car classified ads."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--log-file", help="write the log here instead of to standard error"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *flags: str, one_of: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        if one_of:
            input_group = subparser.add_mutually_exclusive_group(required=True)
            for flag in one_of:
                input_group.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add_command(
        "run",
        _run,
        "--store",
        "--run-id",
        "--run-time",
        "--base-url",
        one_of=["--pages", "--files"],
    )
    add_command("extract", _extract, "--store", "--base-url", one_of=["--pages"])
    add_command(
        "load-staging",
        _load_staging,
        "--store",
        "--run-time",
        one_of=["--files", "--day"],
    )
    add_command("load-warehouse", _load_warehouse, "--store", "--run-id", "--run-time")
    add_command("refresh-marts", _refresh_marts, "--store", "--rebuild", "--run-time")
    add_command("publish", _publish, "--store", "--connection", one_of=["--url"])
    add_command(
        "adopt", _adopt, "--store", "--connection", one_of=["--tables", "--url"]
    )
    add_command(
        "backfill", _backfill, "--store", "--run-time", "--output", one_of=["--tables"]
    )
    add_command("status", _status, "--store", "--output")
    add_command("outdated", _outdated, "--store")
    stream_parser = add_command(
        "stream",
        _stream,
        "--store",
        "--every",
        "--run-id",
        "--run-time",
        "--base-url",
        one_of=["--inbox"],
    )
    stream_parser.add_argument(
        "job", choices=["extract", "staging", "warehouse", *_FEED_JOBS, "overdue-steps"]
    )
    query_parser = add_command("query", _query, "--output", one_of=["--tables"])
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    add_command("sql", _sql, "--store", "--output").add_argument("statement")
    return parser
