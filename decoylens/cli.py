"""Command-line interface. Arguments and help are generated from the functions in ``commands``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens import commands
from decoylens.errors import DecoylensError
from decoylens.queries.catalog import get_all_queries, get_public_functions
from decoylens.session import build_session

_MAX_COLUMN_WIDTH = 90


def main(argv: Sequence[str] | None = None, jobs: ModuleType = commands) -> int:
    """Run a command from the ``jobs`` module, print its result and return the exit code."""
    options = vars(_build_parser(jobs).parse_args(argv))
    command = options.pop("run")
    master = options.pop("master")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("decoylens").setLevel(logging.INFO)
    try:
        _show_result(command(build_session(master), **options), max_rows)
    except (DecoylensError, AnalysisException) as error:
        print(f"decoylens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        jobs.__package__, description=_get_doc_summary(jobs)
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_public_functions(jobs).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_doc_summary(function),
            description=inspect.getdoc(function),
            epilog=_format_query_list() if function is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if get_origin(parameter.annotation) is Literal:
        parser.add_argument(parameter.name, choices=get_args(parameter.annotation))
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = str if parameter.default is None else type(parameter.default)
        parser.add_argument(flag, type=arg_type, default=parameter.default)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _format_query_list() -> str:
    lines = (
        f"  {name:26} {_get_doc_summary(query)}"
        for name, query in get_all_queries().items()
    )
    return "\n".join(["queries:", *lines])


def _show_result(
    result: DataFrame | Mapping[str, DataFrame] | None, max_rows: int
) -> None:
    for title, df in (
        {"": result} if isinstance(result, DataFrame) else result or {}
    ).items():
        if title:
            print(title)
        _sanitize_for_display(df).show(max_rows, truncate=_MAX_COLUMN_WIDTH)


def _sanitize_for_display(df: DataFrame) -> DataFrame:
    """Replace control characters with spaces to prevent terminal escape injection from logs."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_cols = (renamed_df[name].cast("string") for name in renamed_df.columns)
    sanitized_cols = (
        F.regexp_replace(column, r"\p{Cc}", " ") for column in string_cols
    )
    return renamed_df.select(*sanitized_cols).toDF(*df.columns)
