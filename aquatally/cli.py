"""Roll water-use estimates up to annual state and county reports, and audit and analyse them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aquatally.plans import analysis, audits, ingest, models, reports, stages
from aquatally.plans.reports.batch import (
    COUNTY_DATASETS,
    run_county_batch,
    run_state_batch,
    list_state_datasets,
)
from aquatally.plans.reports.restart import RunLedger, resume_batch
from aquatally.plans.reports.rules import Rules
from aquatally.session import build_session
from aquatally.sinks.files import write_table
from aquatally.sources.tables import TableCatalog
from aquatally.streaming.jobs import STREAMS, open_stream

JOB_PACKAGES = (reports, ingest, audits, analysis, models, stages)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in JOB_PACKAGES for name in package.__all__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if needed when ``spark`` is not provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        _list_jobs()
    else:
        arguments.action(
            spark or build_session(f"aquatally {arguments.command}"), arguments
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aquatally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder with the input tables")
    io_parser.add_argument("--output", required=True, help="folder to write to")

    for level in ("state", "county"):
        batch_parser = subparsers.add_parser(
            level, help=f"publish the {level} reports and maps"
        )
        batch_parser.add_argument(
            "--data", help="folder with the input tables that have no path of their own"
        )
        batch_parser.add_argument("--output", required=True, help="folder to write to")
        path_options = {
            "type": _parse_named_path,
            "nargs": "+",
            "action": "extend",
            "default": [],
        }
        batch_parser.add_argument(
            "--table",
            **path_options,
            metavar="TABLE=PATH",
            help="a CSV, Parquet or .shp file of any name",
        )
        batch_parser.add_argument(
            "--matrix",
            **path_options,
            metavar="DATASET=PATH",
            help="a CSV matrix, or a folder of them",
        )
        batch_parser.add_argument(
            "--deliveries",
            **path_options,
            metavar="TABLE=PATH",
            help="a folder or glob pattern of plant CSV files or crosswalk shapefiles; faulty ones are set aside",
        )
        batch_parser.add_argument(
            "--rules", required=True, type=Rules, choices=list(Rules)
        )
        batch_parser.add_argument("--datasets", nargs="+", help="default: all")
        batch_parser.add_argument(
            "--years",
            type=_parse_year_range,
            metavar="FIRST-LAST",
            help="default: 2000-2020, te from 2008",
        )
        batch_parser.add_argument(
            "--resume",
            action="store_true",
            help="keep a ledger and skip finished datasets",
        )
        batch_parser.set_defaults(action=_publish_batch)

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run one job and store its result"
    )
    run_parser.add_argument(
        "job",
        choices=JOBS,
        metavar="JOB",
        help="one of those that `aquatally jobs` lists",
    )
    run_parser.set_defaults(action=_run_job)

    watch_parser = subparsers.add_parser(
        "watch", parents=[io_parser], help="keep a table current from arriving files"
    )
    watch_parser.add_argument("stream", choices=STREAMS)
    watch_parser.add_argument(
        "--feed", required=True, help="folder in which files arrive"
    )
    watch_parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"; default: once'
    )
    watch_parser.set_defaults(action=_watch)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=PATH")
    return name, path


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    if not (years := range(int(first), int(last or first) + 1)):
        raise argparse.ArgumentTypeError(f"{text} holds no year")
    return years


def _publish_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    named_paths = (arguments.table, arguments.matrix, arguments.deliveries)
    if any(
        len(dict(paths)) < len(paths)
        for paths in (arguments.table + arguments.deliveries, arguments.matrix)
    ):
        raise SystemExit(
            "A table or dataset can have only one path; give a folder for several files"
        )
    catalog = TableCatalog(spark, arguments.data, *map(dict, named_paths))
    by_state = arguments.command == "state"
    run_batch = run_state_batch if by_state else run_county_batch
    output_dir = f"{arguments.output}/{arguments.command}"
    publish = partial(
        run_batch, catalog, output_dir, rules=arguments.rules, years=arguments.years
    )
    requested = arguments.datasets or (
        list_state_datasets(catalog) if by_state else COUNTY_DATASETS
    )
    if arguments.resume:
        ledger = RunLedger(spark, output_dir)
        published = resume_batch(
            ledger,
            requested,
            publish,
            f"rules {arguments.rules}, years {arguments.years}",
        )
        available = list(ledger.published())
    else:
        available = published = sorted(publish(requested))
    print(f"Published: {', '.join(published) or 'nothing'}")
    if missing := sorted(set(requested) - set(available)):
        raise SystemExit(
            f"Not published, for absent or rejected input: {', '.join(missing)}"
        )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    output_dir = f"{arguments.output}/{arguments.job}"
    if "output_dir" in inspect.signature(job).parameters:
        job = partial(job, output_dir=output_dir)
    write_table(job(spark, arguments.data), f"{output_dir}/result")
    print(f"Result: {output_dir}/result")


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stream = open_stream(
        spark, arguments.stream, arguments.feed, arguments.data, arguments.output
    )
    if arguments.every:
        stream.start(arguments.every).awaitTermination()
    else:
        stream.catch_up()


def _list_jobs() -> None:
    for package in JOB_PACKAGES:
        print(package.__doc__)
        for name in package.__all__:
            print(f"  {name:<38}{inspect.getdoc(JOBS[name]).splitlines()[0]}")
        print()
