"""Command-line interface: ``python -m matrixframe <job> <paths>``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from matrixframe.jobs import (
    indexed_files,
    line_endings,
    matrix_files,
    packed_files,
    random_files,
    rate_files,
    result_checks,
    vector_files,
)
from matrixframe.jobs.named_query import get_available_queries, run_query
from matrixframe.jobs.outputs import JobResult
from matrixframe.plans.workspace import scratch_scope
from matrixframe.session import get_session

JOBS: dict[str, Callable[..., JobResult]] = {
    "dot": vector_files.dot_product,
    "expected-dot": vector_files.expected_dot,
    "dense-product": matrix_files.dense_product,
    "dense-solve": matrix_files.dense_solve,
    "indexed-product": indexed_files.indexed_product,
    "pack": matrix_files.pack_operands,
    "unpack": packed_files.unpack_operands,
    "packed-product": packed_files.packed_product,
    "packed-cells": packed_files.packed_cells,
    "cross-check": matrix_files.cross_check_product,
    "compare": result_checks.compare_matrix_files,
    "check-keyed": result_checks.check_keyed_output,
    "repair-lines": line_endings.repair_line_endings,
    "click-rates": rate_files.click_through_rates,
    "flag-rates": rate_files.flag_rates,
    "random-vectors": random_files.random_vectors,
    "random-matrices": random_files.random_matrices,
    "load-vectors": vector_files.load_vector_files,
    "load-packed": packed_files.load_packed_files,
    "load-matrices": matrix_files.load_matrix_files,
    "load-indexed": indexed_files.tag_operands,
}

_DEFAULT_HELP = "default: %(default)s"
_MAX_FAILURES_SHOWN = 10


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Paths are positional arguments and other parameters are options."""
    parser = argparse.ArgumentParser(
        prog="matrixframe", description="Vector, matrix and click-rate jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job))
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", action="store_true"
                )
            else:
                option = f"--{parameter.name}"
                subparser.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help=_DEFAULT_HELP,
                )

    query_parser = subparsers.add_parser("query", **_get_help_kwargs(run_query))
    query_parser.set_defaults(job=run_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_func in get_available_queries().items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(query_func))
        subparser.add_argument("data_dir")
        subparser.add_argument("output_path")
        subparser.add_argument(
            "--details-path",
            help="a folder for what else the query writes or keeps between runs",
        )
    return parser


def _get_help_kwargs(func: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(func).replace("``", "")
    return {
        "help": docstring.partition("\n")[0].replace("%", "%%"),
        "description": docstring,
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. The exit code is 0 if every input succeeded, 1 on failure, and 2 for invalid arguments."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    spark = get_session(f"matrixframe {command}")
    with scratch_scope(spark):
        try:
            result = job(spark, **arguments)
        except (
            FileExistsError,
            FileNotFoundError,
            ValueError,
            matrix_files.ProductMismatchError,
        ) as error:
            print(f"{command}: {error}", file=sys.stderr)
            return 1
        if result.succeeded:
            return 0
        print(
            f"{command}: {result.failures.count()} input(s) failed, among them:",
            file=sys.stderr,
        )
        for failure in result.failures.take(_MAX_FAILURES_SHOWN):
            print(f"  {failure.asDict()}", file=sys.stderr)
        return 1
