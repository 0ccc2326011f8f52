"""Run a job from the command line. Its options are the keyword arguments of the job's function."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from kinfold.jobs import JOBS
from kinfold.session import build_session
from kinfold.sources.inputs import TABLE_NAMES


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds the input tables as <name>.parquet or <name>.csv",
    )
    common_parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_parse_named_path,
        action="append",
        default=[],
        help=f"an input that lies elsewhere; one of {', '.join(TABLE_NAMES)}",
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="where the job writes its tables"
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="result rows to print (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="kinfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.partition("\n")[0], description=doc
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, data_dir, tables, output_dir, show_rows = (
        options.pop(key) for key in ("job", "data", "table", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinfold").setLevel(logging.INFO)

    input_paths = dict(tables) | ({"folder": data_dir} if data_dir else {})
    try:
        result_df = JOBS[job_name](
            build_session(f"kinfold {job_name}"), input_paths, output_dir, **options
        )
    except FileNotFoundError as exc:
        parser.exit(
            1,
            f"kinfold: {exc}{'' if input_paths else '; name the inputs with --data or --table'}\n",
        )
    if show_rows:
        result_df.show(show_rows, truncate=40)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            type_hint = parameter.annotation
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=next(iter(typing.get_args(type_hint)), type_hint),
                nargs="+" if typing.get_origin(type_hint) is Sequence else None,
                default=parameter.default,
                help="(default: %(default)s)",
            )


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_NAMES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with the name of an input table, not {text!r}"
        )
    return name, path
