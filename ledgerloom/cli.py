"""Command-line interface: ``python -m ledgerloom <command> --input DIR [--output DIR] [options]``.

Every public function taking ``(spark, input_dir)`` in ``plans``, ``jobs`` and ``streaming`` is exposed as a command.
Its docstring becomes the help text and its keyword-only arguments become the options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerloom import jobs, plans, streaming
from ledgerloom.session import build_session
from ledgerloom.sources.sinks import Output

Command = Callable[..., DataFrame]


def commands() -> Iterator[Command]:
    """Discover all batch job, streaming and report commands."""
    for package in (jobs, streaming, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield from get_module_commands(importlib.import_module(module_info.name))


def get_module_commands(module: ModuleType) -> Iterator[Command]:
    """Yield the public functions defined in ``module`` whose first parameters are ``(spark, input_dir)``."""
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and inspect.getfullargspec(function).args[:2] == [
            "spark",
            "input_dir",
        ]:
            yield function


def build_parser(functions: Iterable[Command] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. ``functions`` defaults to :func:`commands`."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Run a report, job or stream on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for function in functions or commands():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__), help=summary, description=docstring
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=_accepts_output_dir(function),
            help="folder for the results",
        )
        for name, default in (function.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                default=default,
                help="default: %(default)s",
                **_infer_argument_options(default),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Iterable[Command] | None = None
) -> None:
    """Run a command. Reports are written as Parquet under their name, or previewed if ``--output`` is omitted."""
    options = vars(build_parser(functions).parse_args(argv))
    function, input_dir, output_dir = (
        options.pop(name) for name in ("function", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = build_session(f"ledgerloom {_to_kebab_case(function.__name__)}")
    if _accepts_output_dir(function):
        function(spark, input_dir, output_dir, **options)
    elif output_dir:
        Output(spark, output_dir).parquet(
            function.__name__, function(spark, input_dir, **options)
        )
    else:
        function(spark, input_dir, **options).show()


def _accepts_output_dir(function: Callable) -> bool:
    return "output_dir" in inspect.signature(function).parameters


def _infer_argument_options(default: object) -> dict:
    """Infer the ``add_argument`` keyword arguments from an option's default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    return {"type": str if default is None else type(default)}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
