"""The command line: rebuild, restore or audit the warehouse, or run any one job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from depotlens import learning, plans, streaming
from depotlens.operators.staging import CLOSED_STATUSES
from depotlens.plans.warehouse.build import DEFAULT_PUBLICATION, log_report, rebuild
from depotlens.plans.warehouse.restoring import restore_snapshot
from depotlens.plans.warehouse.storage import audit_storage
from depotlens.runtime.session import build_session
from depotlens.sinks.snapshot import write_table
from depotlens.sources.catalog import Sources


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs, keyed by name: functions that take ``data: Data`` and return a DataFrame."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if {"data": "Data", "return": "DataFrame"}.items()
        <= function.__annotations__.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("depotlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    run = subparsers.add_parser(
        "run", help="run one job and store its result in OUTPUT/result"
    )
    run.add_argument("job", choices=available_jobs(), metavar="job")
    build = subparsers.add_parser(
        "rebuild", help="rebuild, validate and publish the warehouse"
    )
    for add_arg in (run.add_argument, build.add_argument):
        add_arg(
            "sources", help="folder that holds <source name>.<format> for each source"
        )
        add_arg("output", help="folder for whatever is stored")
        add_arg("--format", default="parquet", help="file format of the sources")
    restore = subparsers.add_parser(
        "restore", help="restore the warehouse from a published copy"
    )
    restore.add_argument(
        "copy", help="folder with the files that were published for one codec"
    )
    restore.add_argument("output", help="folder whose snapshot is to be replaced")
    audit = subparsers.add_parser(
        "audit", help="list in OUTPUT/freeable what no reader needs"
    )
    audit.add_argument("output", help="folder that rebuilds have written to")
    for subparser in (run, build, restore, audit):
        subparser.add_argument("--quiet", action="store_true", help="log only warnings")
    for subparser in (build, restore, audit):
        subparser.add_argument(
            "--keep", type=int, default=1, help="older builds count as obsolete"
        )

    add_arg = build.add_argument
    add_arg(
        "--publish",
        default=DEFAULT_PUBLICATION,
        metavar="NAME",
        help="name of the copies",
    )
    add_arg(
        "--no-publish",
        dest="publish",
        action="store_const",
        const=None,
        help="make no copies",
    )
    add_arg(
        "--verify-copies",
        action="store_true",
        help="read the copies back before release",
    )
    add_arg(
        "--check-first", action="store_true", help="validate before measuring the graph"
    )
    add_arg(
        "--no-ratings",
        dest="ratings",
        action="store_false",
        help="leave out user ratings",
    )
    add_arg(
        "--ratings-file",
        metavar="CSV",
        help="merge this download instead of src_ratings",
    )
    add_arg(
        "--own-index",
        action="store_true",
        help="build the index from the mirror's listings",
    )
    add_arg(
        "--own-metadata",
        action="store_true",
        help="read the mirror's metadata documents",
    )
    add_arg(
        "--closed-statuses",
        nargs="*",
        default=CLOSED_STATUSES,
        help="tickets to leave out",
    )
    return parser


def _run_job(job: Callable[..., DataFrame], sources: Sources, output: str) -> None:
    job_kwargs = (
        {"output": output} if "output" in inspect.signature(job).parameters else {}
    )
    write_table(job(sources.spark, sources, **job_kwargs), "result", output)


def _run_command(command: str, spark: SparkSession, options: dict) -> bool:
    """Run a subcommand and return whether its result was written."""
    if command == "restore":
        return restore_snapshot(
            spark, options["copy"], options["output"], options["keep"]
        ).accepted
    if command == "audit":
        report = audit_storage(spark, options["output"], options["keep"]).report
        if not options["quiet"]:
            log_report("storage", report.orderBy("build", "copy"))
        return True
    sources = Sources.in_folder(spark, options.pop("sources"), options.pop("format"))
    if command == "rebuild":
        return rebuild(spark, sources, **options).written
    _run_job(available_jobs()[options["job"]], sources, options["output"])
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a rebuild or restore was rejected, else 0."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "jobs":
        for name, job in sorted(available_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotlens").setLevel(
        logging.WARNING if options["quiet"] else logging.INFO
    )
    start_time = time.monotonic()
    spark = build_session(f"depotlens {options.get('job', command)}")
    succeeded = _run_command(command, spark, options)
    print(
        f"{'Stored' if succeeded else 'Refused'} after {time.monotonic() - start_time:.0f} seconds"
    )
    return 0 if succeeded else 1
