"""Command-line interface: ``python -m maitre <job> <source_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import ModuleType

from maitre import jobs as restaurant_jobs
from maitre.runtime.session import build_session

# Option parsers, keyed by the type of the parameter's default. Other job parameters are Python-only.
_OPTION_PARSERS = {
    type(None): str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: ModuleType = restaurant_jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog=jobs.__package__, description="Run a data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source_dir", help="the folder to read")
        for param in inspect.signature(job).parameters.values():
            if parse_option := _OPTION_PARSERS.get(type(param.default)):
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(flag, type=parse_option, default=param.default)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: ModuleType = restaurant_jobs) -> None:
    """Run a job exported by the ``jobs`` module and save or print its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, save_dir, num_rows, settings = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("maitre").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in settings))
    result_df = getattr(jobs, job_name)(spark, options.pop("source_dir"), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(num_rows, truncate=False)
