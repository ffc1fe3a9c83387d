"""Command-line interface: ``python -m forecourt <job> <data_dir> [options]``.

Each job is a subcommand. Its help text and options are generated from the job function's docstring
and signature, so the CLI stays in sync with the code.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from forecourt.plans import (
    cycles,
    dashboard,
    history,
    loading,
    market,
    merging,
    modelling,
    naming,
    pages,
    quality,
    recovery,
    transfer,
)
from forecourt.session import build_session
from forecourt.streaming import listings as listing_streams
from forecourt.streaming import pages as page_streams
from forecourt.streaming import runs as run_streams

_JOB_MODULES = (
    *(
        cycles,
        loading,
        pages,
        merging,
        quality,
        transfer,
        dashboard,
        history,
        market,
        modelling,
    ),
    *(naming, recovery, run_streams, page_streams, listing_streams),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.name == "as_of":
        # Required, since a scheduled job using a fixed default would give every sale that date.
        subparser.add_argument(option, type=date.fromisoformat, required=True)
    elif param_type == list[int]:
        subparser.add_argument(option, type=int, nargs="+")
    elif param_type is bool:
        subparser.add_argument(option, action="store_true")
    else:
        converter = date.fromisoformat if param_type is date else param_type
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )


def _parser(jobs: Mapping[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, *custom_jobs: Callable[..., DataFrame]
) -> None:
    """Run the job named in ``argv``, then save its result or print the first rows.

    If ``custom_jobs`` are provided, they replace the default jobs.
    """
    jobs = {job.__name__: job for job in custom_jobs} or discover_jobs()
    arguments = vars(_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
