"""Command-line interface: ``python -m termwise JOB --source FOLDER``."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import QualityGateError, TermwiseError
from termwise.jobs import JOBS
from termwise.models.tuning import BUDGETS
from termwise.plans.refresh.full import STAGES
from termwise.session import build_session
from termwise.sources.warehouse import Warehouse
from termwise.streaming.runner import TriggerConfig

# Each option is exposed only for jobs that have a parameter of the same name.
_JOB_CLI_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder that keeps the job's tables and reports",
    },
    "csv_folder": {"help": "read the corrections from this folder's CSV files"},
    "url": {"help": "JDBC URL of the database"},
    "connections": {"type": int, "help": "connections to the database at a time"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "ISO date or time, in UTC unless it says otherwise",
    },
    "caseload": {"type": int, "help": "students per program"},
    "params": {"type": json.loads, "help": "model parameters as a JSON object"},
    "budget": {"choices": list(BUDGETS), "help": "extent of the parameter search"},
    "stages": {"nargs": "+", "choices": STAGES, "help": "run only these stages"},
    "version": {"help": "saved model version to use"},
    "recent": {"type": int, "help": "number of newest log rows to look at"},
    "min_samples": {"type": int, "help": "fewest rows for which drift is measured"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="termwise", description="Student persistence analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            nargs="+",
            required=True,
            help="folders or JDBC URLs, searched in order",
        )
        for parameter in filter(parameters.__contains__, _JOB_CLI_OPTIONS):
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **_JOB_CLI_OPTIONS[parameter]
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="most files to read in one micro-batch",
            )
            subparser.add_argument(
                "--every",
                help='keep running and look for new files this often, e.g. "1 minute"',
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="number of result rows to show"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _print_validation(warehouse: Warehouse) -> None:
    checks = warehouse.document("reports/validation").read()["checks"]
    for check in checks:
        print(
            f"{'passed' if check['passed'] else 'FAILED'}  {check['check_name']}: {check['description']}"
        )
        for example in check["examples"]:
            print(f"        {json.dumps(example)}")
    if failed := [check["check_name"] for check in checks if not check["passed"]]:
        raise QualityGateError(f"{len(failed)} of {len(checks)} checks failed.")


def _print_feature_counts(warehouse: Warehouse) -> None:
    counts = warehouse.document("reports/features").read()
    print(
        f"{counts['n_rows']:,} feature rows, {counts['n_labelled']:,} of them labelled."
    )


_REPORTS = {
    "validate_tables": _print_validation,
    "feature_table": _print_feature_counts,
}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in _JOB_CLI_OPTIONS and value is not None
    }
    if "every" in arguments:
        options["pace"] = TriggerConfig(arguments.files_per_batch, arguments.every)
    result: DataFrame = JOBS[arguments.job](spark, arguments.source, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=60)
    if arguments.job in _REPORTS:
        _REPORTS[arguments.job](Warehouse(spark, options["warehouse"]))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if an input is missing or a quality gate fails."""
    arguments = build_parser().parse_args(argv)
    try:
        _run_job(build_session(arguments.master), arguments)
    except TermwiseError as error:
        print(f"termwise: {error}", file=sys.stderr)
        return 1
    return 0
