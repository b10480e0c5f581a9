"""Command-line interface. See ``python -m tillhouse --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.plans import analysis, audits, backlog, cleaning, publishing
from tillhouse.plans.archive_audit import audit_archive
from tillhouse.plans.file_load import LoadOptions
from tillhouse.plans.ingestion import InboxLoader, run_inbox
from tillhouse.plans.summaries import DAILY_SALES, TOP_STORES, ensure_summaries
from tillhouse.plans.workspace import open_warehouse
from tillhouse.session import start_session
from tillhouse.sources.folders import Folder
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inbox import InboxWatcher
from tillhouse.tables import STORED_TABLES

# Register each public function in these modules whose signature starts with (spark, tables).
JOBS = {
    name: function
    for module in (publishing, cleaning, backlog, analysis, audits)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Returns 1 if a file or a report failed and 0 otherwise."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    failures = options.command(spark or start_session(options.master), options)
    for name, reason in failures.items():
        print(f"failed: {name}: {reason.splitlines()[0]}", file=sys.stderr)
    return 1 if failures else 0


def _build_load_options(options: argparse.Namespace) -> LoadOptions:
    return LoadOptions(multiline_sales=options.multiline_sales, strict=options.strict)


def _start(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """start a warehouse from exported Parquet tables, without copying them"""
    open_warehouse(spark, options.tables, options.warehouse, *STORED_TABLES)
    return {}


def _run(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """load and archive the pending files in order of name, then write the reports"""
    folders = options.inbox, options.warehouse, options.history, options.output
    result = run_inbox(spark, *folders, options.now, _build_load_options(options))
    print(f"archived {result.archived} files")
    return result.failed_files | result.failed_reports


def _watch(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """load and archive files in the order in which they land"""
    inbox = Inbox(spark, options.inbox, options.history)
    loader = InboxLoader(
        inbox, Warehouse(spark, options.warehouse), _build_load_options(options)
    )
    watcher = InboxWatcher(loader, clock=lambda: options.now or datetime.now())
    if not options.every:
        return watcher.drain()
    watcher.start(options.every).awaitTermination()
    return watcher.failed_files


def _report(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """write the reports from the warehouse as it stands"""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    if snapshot.version == 0:
        return {
            options.warehouse: "holds no warehouse; the previous reports are left as they are"
        }
    output = Folder(spark, options.output)
    return publishing.publish_reports(
        snapshot, output, options.now or datetime.now()
    ).failures


def _audit(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """name the archived files whose sales or stores the warehouse lacks"""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    missing_df = audit_archive(Folder(spark, options.history), snapshot).filter(
        "missing_keys > 0"
    )
    return {
        row.file_name: f"{row.missing_keys} of its {row.content} are not in the warehouse"
        for row in missing_df.toLocalIterator()
    }


def _summarize(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """store the report figures, so that loads keep them current and reports need no full scan"""
    ensure_summaries(Warehouse(spark, options.warehouse), DAILY_SALES, TOP_STORES)
    return {}


def _job(spark: SparkSession, options: argparse.Namespace) -> Mapping[str, str]:
    """run one of the table jobs, and show or save its result"""
    job = JOBS[options.name]
    settings = vars(options) | {"now": getattr(options, "now", None) or datetime.now()}
    job_kwargs = {
        name: settings[name]
        for name in list(inspect.signature(job).parameters)[2:]
        if settings[name] is not None
    }
    result_df = job(spark, options.tables, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)
    return {}


_DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "DAY"}
_OPTIONS = {
    "inbox": {"help": "folder of pending CSV files"},
    "history": {"help": "folder for consumed files"},
    "warehouse": {"help": "folder of the warehouse"},
    "output": {"help": "folder for the reports"},
    "tables": {"help": "a folder of <table>.parquet exports, or a warehouse"},
    "save": {"help": "new folder for the result as Parquet"},
    "now": {"help": "the run clock, such as 2025-11-29T00:00", **_DATETIME_ARG},
    "every": {"help": "keep watching at an interval such as '5 minutes'"},
    "multiline_sales": {
        "help": "allow quoted line breaks in sales files",
        "action": "store_true",
    },
    "strict": {
        "help": "hold back whole files that look damaged",
        "action": "store_true",
    },
    "first_day": {"help": "first day of the deliveries to withdraw", **_DATE_ARG},
    "last_day": {"help": "last day of the deliveries to withdraw", **_DATE_ARG},
    "start": {"help": "first day to forecast", **_DATE_ARG},
    "cut_off": {"help": "last batch date to learn from", **_DATE_ARG},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True)

    def add_command(
        subparsers,
        name: str,
        description: str,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for option in (*required, *optional):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option in required, **_OPTIONS[option]
            )
        return subparser

    load_args = ("inbox", "history", "warehouse")
    for name, command, required, optional in (
        ("start", _start, ("tables", "warehouse"), ()),
        ("run", _run, (*load_args, "output"), ("now", "multiline_sales", "strict")),
        ("watch", _watch, load_args, ("every", "now", "multiline_sales", "strict")),
        ("report", _report, ("warehouse", "output"), ("now",)),
        ("audit", _audit, ("history", "warehouse"), ()),
        ("summarize", _summarize, ("warehouse",), ()),
    ):
        add_command(commands, name, command.__doc__, required, optional).set_defaults(
            command=command
        )

    jobs = add_command(commands, "job", _job.__doc__, ()).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in JOBS.items():
        optional = [*list(inspect.signature(job).parameters)[2:], "save"]
        add_command(jobs, name, job.__doc__, ("tables",), optional).set_defaults(
            command=_job, name=name
        )
    return parser
