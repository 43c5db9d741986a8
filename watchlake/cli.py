"""Command-line interface with a subcommand for each lake job and one to run any named query."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from watchlake.catalogue import discover_queries
from watchlake.plans.bronze import ingest_bronze, ingest_export, ingest_new_files
from watchlake.plans.compaction import MAX_FILE_ROWS, MIN_FILE_ROWS, compact
from watchlake.plans.erasure import find_dormant_accounts, erase_accounts
from watchlake.plans.incremental import load_increment
from watchlake.plans.intake import check_headers, ingest_by_header
from watchlake.plans.refresh import LAYERS, layers_from, refresh, resume
from watchlake.plans.repair import replay_quarantine
from watchlake.plans.rollback import roll_back_batch
from watchlake.plans.run_log import SUCCESS, LayerRun
from watchlake.quality.batches import check_batch_quality
from watchlake.quality.layers import check_constraints, reconcile
from watchlake.quality.records import find_rejected_rows
from watchlake.schemas import CSV_HEADER
from watchlake.session import build_session
from watchlake.sources.csv_files import stream_landing_files
from watchlake.sources.lake import Lake
from watchlake.sources.synthetic import SyntheticFeed
from watchlake.streaming.layers import FileRefresh
from watchlake.warehouse.connect import get_configured_warehouse
from watchlake.warehouse.definitions import RUNS_TABLE
from watchlake.warehouse.load import publish_run_log

Command = Callable[[Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand, exiting with a non-zero status on error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("watchlake").setLevel(logging.INFO)
    args.command(args)


def _generate(args: Namespace) -> None:
    """Write synthetic CSV files with deliberate data quality issues to the landing directory."""
    lake = _lake(args)
    SyntheticFeed(rows=args.rows, seed=args.seed, last_day=args.last_day).write(
        lake.spark, lake.landing
    )


def _headers(args: Namespace) -> None:
    """Show landing files with unexpected headers, and fail if any columns are missing."""
    headers = check_headers(build_session(), _lake(args).landing)
    mismatched_headers = headers.filter(
        array_join("columns", ",") != CSV_HEADER
    ).cache()
    mismatched_headers.show(truncate=False)
    if not mismatched_headers.filter("size(missing) > 0").isEmpty():
        raise SystemExit("some files lack columns")


def _refresh(args: Namespace) -> None:
    """Rebuild all or selected layers, and load the warehouse if one is configured."""
    lake = _lake(args)
    warehouse = get_configured_warehouse(lake.spark)
    if args.only == "warehouse" and warehouse is None:
        raise SystemExit("no warehouse is configured")
    start_time = time.monotonic()
    ingest = _ingest_by_header if args.by_header else ingest_bronze
    if args.resume:
        runs = resume(lake, warehouse, ingest)
    else:
        layers = [args.only] if args.only else layers_from(args.start)
        runs = refresh(lake, warehouse, layers, ingest=ingest)
    _print_runs(runs)
    print(f"{'total':<19} {time.monotonic() - start_time:7.1f} s")
    if any(run.layer == "warehouse" and run.status == SUCCESS for run in runs):
        publish_run_log(lake, warehouse)
    elif [run.layer for run in runs] == ["warehouse"]:
        raise SystemExit(
            "the warehouse, which was all there was to do, could not be loaded"
        )


def _increment(args: Namespace) -> None:
    """Incrementally load batches above the high-water mark into Silver and Gold."""
    lake = _lake(args)
    if args.ingest:
        ingest_new_files(lake)
    if args.export:
        ingest_export(lake, args.export)
    _print_runs([load_increment(lake)])


def _follow(args: Namespace) -> None:
    """Stream new files from the landing directory through all layers."""
    lake = _lake(args)
    FileRefresh(lake).start(
        stream_landing_files(lake.spark, lake.landing), args.every
    ).awaitTermination()


def _rollback(args: Namespace) -> None:
    """Roll back one ingestion batch from Silver and Gold."""
    print(f"{len(roll_back_batch(_lake(args), args.ingestion_ts))} dates rewritten")


def _compact(args: Namespace) -> None:
    """Compact small files in Silver's date partitions."""
    compacted_dates = compact(_lake(args).silver, args.min_rows, args.max_rows)
    print(f"{len(compacted_dates)} dates compacted")


def _quarantine(args: Namespace) -> None:
    """Quarantine the Bronze rows rejected during cleaning, with their rejection reasons."""
    lake = _lake(args)
    print(
        f"{lake.quarantine.overwrite(find_rejected_rows(lake.records()))} rows in quarantine"
    )
    if args.replay:
        print(f"{replay_quarantine(lake)} events recovered")


def _erase(args: Namespace) -> None:
    """Erase dormant accounts from every layer."""
    lake = _lake(args)
    lake.bronze.recover()
    print(
        erase_accounts(
            lake, find_dormant_accounts(lake.bronze.read(), args.dormant_since)
        )
    )


def _gate(args: Namespace) -> None:
    """Show the Bronze batches whose error rates exceed the data quality thresholds."""
    _write_or_show(
        check_batch_quality(_lake(args).records_in_small_tasks()).filter("NOT passed"),
        args,
    )


def _check(args: Namespace) -> None:
    """Show warehouse constraint violations, and fail if the layers do not reconcile."""
    lake = _lake(args)
    check_constraints(lake).show()
    unreconciled = reconcile(lake).filter("NOT balanced").cache()
    if not unreconciled.isEmpty():
        unreconciled.orderBy("activity_date").show()
        raise SystemExit("the layers do not add up")


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the gold_* views, pipeline_runs and silver_events."""
    lake = _lake(args)
    lake.register_views()
    lake.run_log.read().createOrReplaceTempView(RUNS_TABLE.name)
    lake.events().createOrReplaceTempView("silver_events")
    _write_or_show(lake.spark.sql(args.statement), args)


def _query(args: Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data_dir), args)


def _describe(args: Namespace) -> None:
    """Print a query's description, or list all queries."""
    docstrings = {
        name: inspect.getdoc(query) for name, query in discover_queries().items()
    }
    listing = "\n".join(
        f"{name}: {doc.splitlines()[0]}" for name, doc in docstrings.items()
    )
    print(docstrings[args.name] if args.name else listing)


def _ingest_by_header(lake: Lake, ingestion_ts: str) -> int:
    return ingest_by_header(lake, ingestion_ts).rows


def _lake(args: Namespace) -> Lake:
    path_overrides = {
        name: getattr(args, name) for name in ("landing", "bronze", "silver", "gold")
    }
    return Lake.at(build_session(), args.lake, **path_overrides)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _print_runs(runs: Sequence[LayerRun]) -> None:
    for run in runs:
        detail = run.notes or f"{run.rows_processed:,} rows"
        print(
            f"{run.layer:<10} {run.status:<8} {run.duration_sec or 0:7.1f} s  {detail}"
        )


def _build_parser() -> ArgumentParser:
    lake_options = ArgumentParser(add_help=False)
    lake_options.add_argument("lake", help="the lake's root folder")
    for name in ("landing", "bronze", "silver", "gold"):
        lake_options.add_argument(
            f"--{name}", metavar="PATH", help=f"instead of LAKE/{name}"
        )
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--show", type=int, default=24, metavar="ROWS", help="rows to print"
    )
    output_options.add_argument(
        "--output", metavar="PATH", help="write all rows to a new folder"
    )

    parser = ArgumentParser(prog="watchlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    generate_parser = add_command("generate", _generate, lake_options)
    generate_parser.add_argument("--rows", type=int, default=SyntheticFeed.rows)
    generate_parser.add_argument("--seed", type=int, default=SyntheticFeed.seed)
    generate_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="by default yesterday"
    )

    add_command("headers", _headers, lake_options)
    refresh_parser = add_command("refresh", _refresh, lake_options)
    refresh_parser.add_argument(
        "--by-header", action="store_true", help="match CSV columns by name"
    )
    layer_group = refresh_parser.add_mutually_exclusive_group()
    layer_group.add_argument("--only", choices=LAYERS, help="run this layer alone")
    layer_group.add_argument(
        "--start", choices=LAYERS, default=LAYERS[0], help="begin at this layer"
    )
    layer_group.add_argument(
        "--resume", action="store_true", help="begin at the layer that failed"
    )

    increment_parser = add_command("increment", _increment, lake_options)
    increment_parser.add_argument(
        "--ingest", action="store_true", help="archive new CSV files first"
    )
    increment_parser.add_argument(
        "--export", metavar="PATH", help="archive exported CSV files first"
    )

    add_command("follow", _follow, lake_options).add_argument(
        "--every", help="keep running, as in '5 minutes'"
    )
    add_command("rollback", _rollback, lake_options).add_argument(
        "ingestion_ts", help="the batch's time"
    )

    compact_parser = add_command("compact", _compact, lake_options)
    compact_parser.add_argument("--min-rows", type=int, default=MIN_FILE_ROWS)
    compact_parser.add_argument("--max-rows", type=int, default=MAX_FILE_ROWS)

    quarantine_parser = add_command("quarantine", _quarantine, lake_options)
    quarantine_parser.add_argument(
        "--replay", action="store_true", help="then repair the timestamps"
    )
    add_command("erase", _erase, lake_options).add_argument(
        "dormant_since", help="an ingestion date or time"
    )
    add_command("gate", _gate, lake_options, output_options)
    add_command("check", _check, lake_options)
    add_command("sql", _sql, lake_options, output_options).add_argument("statement")

    query_names = sorted(discover_queries())
    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument("name", choices=query_names, metavar="NAME")
    query_parser.add_argument("data_dir", help="a folder of <table>.parquet")
    add_command("describe", _describe).add_argument(
        "name", nargs="?", choices=query_names, metavar="NAME"
    )
    return parser
