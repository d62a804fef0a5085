"""Run any job from the command line: ``python -m crewledger <job> <input_dir> [options]``."""

import argparse
import inspect
from datetime import date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from crewledger.operators import (
    analytics,
    corrections,
    costing,
    edits,
    intake,
    loading,
    models,
    network,
    payroll,
    quality,
    reports,
)
from crewledger.plans import (
    books,
    changes,
    deliveries,
    followups,
    replay,
    serving,
    upkeep,
)
from crewledger.streaming import booking, following, monitoring

MODULES = [
    books,
    changes,
    deliveries,
    followups,
    replay,
    serving,
    upkeep,
    costing,
    intake,
    payroll,
    corrections,
    loading,
    edits,
    quality,
    reports,
    analytics,
    network,
    models,
    booking,
    following,
    monitoring,
]

# A job is any function whose first two parameters are ``spark`` and ``input_dir``.
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    """Parse CLI arguments, exposing each job as a subcommand and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Job costing and payroll."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    converters = {date: date.fromisoformat, datetime: datetime.fromisoformat}
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "input_dir", help="folder with the tables, each as <table>.parquet"
        )
        command.add_argument(
            "--result", help="new folder for the result; without it, it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            # Parse a parameter annotated ``T | None`` as ``T``.
            type_ = (get_args(parameter.annotation) or [parameter.annotation])[0]
            default = (
                datetime.now() if parameter.name == "run_time" else parameter.default
            )
            option = "--" + parameter.name.replace("_", "-")
            if type_ is bool:
                command.add_argument(option, action="store_true")
            else:
                command.add_argument(
                    option, type=converters.get(type_, type_), default=default
                )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    options = vars(parse_arguments(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    spark = (
        SparkSession.builder.appName(f"crewledger {name}")
        # A straggler on a hot key costs more than the extra shuffle skew join optimization may add.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true").getOrCreate()
    )
    result = JOBS[name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)
