"""Command-line interface. Each job is a subcommand, with options generated from its keyword arguments and rules."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timezone
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from kumopost.catalog import JOB_MODULES, discover_jobs
from kumopost.session import build_session

# Scheduled runs must explicitly identify the run and its output location.
_REQUIRED_OPTIONS = ("as_of", "run_ts", "run_id", "out_dir")


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_int_pair(text: str) -> tuple[int, int]:
    """Parse two comma-separated integers, such as `5,20`."""
    first, second = map(int, text.split(","))
    return first, second


_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    tuple[int, int]: _parse_int_pair,
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type = (
        get_args(option_type)[0] if isinstance(option_type, UnionType) else option_type
    )
    required = name in _REQUIRED_OPTIONS or (name == "run_date" and default is not None)
    kwargs = (
        {"required": True}
        if required
        else {"default": default, "help": "default: %(default)s"}
    )
    if option_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif get_origin(option_type):
        parser.add_argument(
            flag, type=_PARSERS[get_args(option_type)[0]], nargs="+", **kwargs
        )
    elif option_type is not DataFrame:
        parser.add_argument(flag, type=_PARSERS[option_type], **kwargs)


def _get_keyword_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kumopost", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        for param in _get_keyword_params(job):
            if is_dataclass(param.default):
                for field in fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _build_job_options(args: argparse.Namespace) -> dict[str, Any]:
    arg_values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    return {
        param.name: (
            replace(
                param.default,
                **{
                    field.name: arg_values[field.name]
                    for field in fields(param.default)
                }
            )
            if is_dataclass(param.default)
            else arg_values.get(param.name, param.default)
        )
        for param in _get_keyword_params(args.job)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from `modules`."""
    args = _build_parser(modules).parse_args(argv)
    options = _build_job_options(args)
    result_df = args.job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
