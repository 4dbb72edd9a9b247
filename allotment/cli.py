"""Command-line interface. Every command prints its totals as a single line of JSON."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from allotment.operators.audit import InvalidAllocation
from allotment.operators.maximum import UnprovenMaximum
from allotment.plans import files
from allotment.plans.inspection import audit_request_files, audit_result_folder
from allotment.queries import discover_queries
from allotment.rules import ANCHORED, CAP, POLICIES, validate_cap
from allotment.session import build_session
from allotment.sources.load_ledger import ChangedInput
from allotment.sources.scratch import scratch_path, write_with_metrics
from allotment.sources.staged_lines import UnreadableInput
from allotment.sources.store import StoredTable
from allotment.sources.tables import TRACED_REQUESTS_SCHEMA
from allotment.sources.text_files import read_requests, stream_file_paths
from allotment.streaming.sales import LiveResult

Totals = dict[str, int]

# Errors that are reported with a message rather than a stack trace.
_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    UnreadableInput,
    ChangedInput,
    InvalidAllocation,
    UnprovenMaximum,
)


def _allocate(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Allocate request files by the quick rule and write the result."""
    tables_dir = args.tables or scratch_path(spark, "tables")
    return files.allocate_files(
        spark,
        args.input,
        args.output,
        tables_dir,
        cap=args.cap,
        policy=args.policy,
        single_file=args.single_file,
    )


def _maximize(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Sell as many of the requested items as possible and write the result."""
    tables_dir = args.tables or scratch_path(spark, "tables")
    return files.maximize_files(
        spark,
        args.input,
        args.output,
        tables_dir,
        cap=args.cap,
        single_file=args.single_file,
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Report what each request file would add to a lasting store, without loading it."""
    findings = audit_request_files(
        args.input, _open_request_store(spark, args.store).read()
    )
    return write_with_metrics(findings, args.report, fresh=zeroifnull(F.sum("fresh")))


def _load(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Append to a lasting store the lines of request files and zip archives that it lacks."""
    store_path = _open_request_store(spark, args.store).path
    return files.load_request_archives(
        spark, args.input, store_path, reload_changed=args.reload_changed
    )._asdict()


def _reallocate(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Add request files to a lasting store, allocate all of it again and write the result."""
    store = _open_request_store(spark, args.store)
    demand_path = f"{args.store}/demand"
    options = {
        name: getattr(args, name)
        for name in ("cap", "policy", "single_file", "reload_changed")
    }
    sales = files.reallocate_with_files(
        args.input, args.output, store, demand_path, **options
    )
    return (
        sales.agg(
            count("*").alias("items_sold"), count_if("held_before").alias("held_before")
        )
        .first()
        .asDict()
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Keep the result current while request files arrive in a folder."""
    job = LiveResult(spark, args.store, args.output, args.cap, args.policy)
    job.start(
        stream_file_paths(spark, args.input), interval=args.interval
    ).awaitTermination()
    return {"items_sold": job.result().count()}


def _audit(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Check a folder of results against request files; exit with 1 if any is invalid."""
    findings = audit_result_folder(
        args.results, read_requests(spark, args.input).requests, args.cap
    )
    return write_with_metrics(findings, args.report, invalid=count_if(~col("is_valid")))


def _query(spark: SparkSession, args: argparse.Namespace) -> Totals:
    """Run a ready-made query over a folder of input tables."""
    return write_with_metrics(
        discover_queries()[args.name](spark, args.folder), args.report
    )


def _open_request_store(spark: SparkSession, store_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{store_dir}/requests", TRACED_REQUESTS_SCHEMA, key=["seq"]
    )


def _cap(text: str) -> int:
    try:
        validate_cap(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    query_names = sorted(discover_queries())
    argument_specs = {
        "input": {
            "help": "request file, zip archive, folder or pattern: lines of person, tab, item"
        },
        "output": {"help": "where the result goes; an earlier result is replaced"},
        "store": {"help": "folder of the lasting store"},
        "results": {"help": "folder of result files"},
        "report": {"help": "new Parquet folder for the output"},
        "folder": {
            "help": "folder that holds requests.parquet and the other input tables"
        },
        "name": {
            "choices": query_names,
            "metavar": "name",
            "help": ", ".join(query_names),
        },
        "--tables": {
            "help": "folder that keeps the run's tables (default: scratch space)"
        },
        "--interval": {
            "help": "time between batches, such as '5 minutes' (default: catch up once and end)"
        },
        "--cap": {
            "type": _cap,
            "default": CAP,
            "help": "most items per person (default: %(default)s)",
        },
        "--policy": {
            "choices": POLICIES,
            "default": ANCHORED,
            "help": "how winners are chosen",
        },
        "--single-file": {
            "action": "store_true",
            "help": "write one file instead of a folder of parts",
        },
        "--reload-changed": {
            "action": "store_true",
            "help": "load a file in full if its loaded lines have changed",
        },
    }
    commands: dict[
        str, tuple[Callable[[SparkSession, argparse.Namespace], Totals], str]
    ] = {
        "allocate": (_allocate, "input output --tables --cap --policy --single-file"),
        "maximize": (_maximize, "input output --tables --cap --single-file"),
        "preview": (_preview, "input store report"),
        "load": (_load, "input store --reload-changed"),
        "reallocate": (
            _reallocate,
            "input store output --cap --policy --single-file --reload-changed",
        ),
        "watch": (_watch, "input store output --interval --cap --policy"),
        "audit": (_audit, "input results report --cap"),
        "query": (_query, "name folder report"),
    }
    parser = argparse.ArgumentParser(
        "allotment", description="Allocate scarce items to those who ask for them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("allotment").setLevel(logging.INFO)
    try:
        totals = args.run(build_session(), args)
    except _USER_ERRORS as error:
        print(f"allotment: {error}", file=sys.stderr)
        return 1
    print(json.dumps(totals))
    return 1 if totals.get("invalid") else 0
