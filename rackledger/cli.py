"""Command-line interface: ``rackledger <job> --landing DIR [--warehouse DIR] [options]``."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from rackledger.folders import list_children
from rackledger.jobs import Example, Job, get_all_jobs, writes_to_warehouse
from rackledger.plans.virtualization.latest_views import PublishedViews
from rackledger.plans.virtualization.serving import PANELS, query_panel
from rackledger.session import build_session
from rackledger.sinks.compaction import compact
from rackledger.sinks.formats import CSV_OPTIONS, JSON_OPTIONS
from rackledger.sinks.retention import DEFAULT_KEEP, expire
from rackledger.sinks.tables import disposable_folders, find_series_table
from rackledger.sinks.warehouse import Warehouse
from rackledger.views import query

_FOLDER_HELP = {
    "landing": "folder of the raw inputs",
    "warehouse": "folder of the tables and exports",
    "output": "new folder for the result",
}
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_OUTPUT_OPTIONS = {"parquet": {}, "json": JSON_OPTIONS, "csv": CSV_OPTIONS}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp or ``now``. Timestamps without an offset are treated as UTC."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def span(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``24h`` or ``90d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def pairs(text: str) -> dict[str, str]:
    """Parse comma-separated key-value pairs such as ``a=series,b=inventory``."""
    return dict(pair.split("=") for pair in text.split(","))


def _argparse_type_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` kwargs that parse an option with the given type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in typing.get_args(annotation) if member is not NoneType
        )
    if annotation == Sequence[datetime]:
        return {"nargs": "*", **_argparse_type_kwargs(datetime)}
    return {
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": instant, "metavar": "TIME"},
        timedelta: {"type": span, "metavar": "SPAN"},
        Sequence: {"nargs": "*", "metavar": "NAME"},
        Mapping: {"type": pairs, "metavar": "KEY=VALUE,..."},
    }.get(typing.get_origin(annotation) or annotation, {"type": annotation})


def _argparse_default_kwargs(default: object) -> dict:
    """Return the ``add_argument`` kwargs for an option's default.

    An option that defaults to a datetime becomes required, because a hard-coded timestamp would go stale.
    """
    if isinstance(default, datetime):
        return {"required": True, "help": "an ISO-8601 time, or now"}
    if isinstance(default, Example):
        default = ()
    return {
        "default": dict(default) if isinstance(default, Mapping) else default,
        "help": "default: %(default)s",
    }


def _options(function: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_folder_arguments(
    subparser: argparse.ArgumentParser, *names: str, required: bool = True
) -> None:
    for name in names:
        subparser.add_argument(
            f"--{name}", required=required, metavar="DIR", help=_FOLDER_HELP[name]
        )


def _add_output_arguments(subparser: argparse.ArgumentParser) -> None:
    _add_folder_arguments(subparser, "output", required=False)
    subparser.add_argument(
        "--format",
        choices=list(_OUTPUT_OPTIONS),
        default="parquet",
        help="format of --output",
    )
    subparser.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows of the result"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: a subcommand per job with a flag per job option, plus query and maintenance subcommands."""
    parser = argparse.ArgumentParser(
        prog="rackledger", description="Run one job of the infrastructure warehouse."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    subparser = subparsers.add_parser(
        "sql", help="Run Spark SQL over warehouse tables and reports, by their names."
    )
    subparser.set_defaults(run=_run_sql)
    subparser.add_argument("text", help="the query")
    _add_folder_arguments(subparser, "landing", "warehouse", required=False)
    _add_output_arguments(subparser)

    subparser = subparsers.add_parser(
        "disposable_folders", help="Print the warehouse folders that may be deleted."
    )
    subparser.set_defaults(run=_print_obsolete_folders)
    _add_folder_arguments(subparser, "warehouse")

    subparser = subparsers.add_parser(
        "panel", help="Answer a dashboard panel from the published views."
    )
    subparser.set_defaults(run=_run_panel)
    subparser.add_argument(
        "panel", choices=list(PANELS), metavar="PANEL", help="one of %(choices)s"
    )
    subparser.add_argument(
        "--names",
        nargs="*",
        default=(),
        metavar="NAME",
        help="the selected objects; default: all",
    )
    _add_folder_arguments(subparser, "warehouse")
    _add_output_arguments(subparser)

    subparser = subparsers.add_parser(
        "compact", help="Rewrite the closed days of series tables in few files."
    )
    subparser.set_defaults(run=_run_compaction)
    subparser.add_argument(
        "tables", nargs="*", metavar="TABLE", help="default: all series tables"
    )
    subparser.add_argument(
        "--as-of",
        type=instant,
        required=True,
        metavar="TIME",
        help="earlier UTC days are closed",
    )
    _add_folder_arguments(subparser, "warehouse")

    subparser = subparsers.add_parser(
        "expire", help="Move the old rows of series tables into JSON archives."
    )
    subparser.set_defaults(run=_run_retention)
    subparser.add_argument("tables", nargs="+", metavar="TABLE")
    subparser.add_argument(
        "--as-of",
        type=instant,
        required=True,
        metavar="TIME",
        help="an ISO-8601 time, or now",
    )
    subparser.add_argument(
        "--keep",
        type=span,
        default=DEFAULT_KEEP,
        metavar="SPAN",
        help="default: %(default)s",
    )
    _add_folder_arguments(subparser, "warehouse")

    for name, function in get_all_jobs().items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=partial(_run_job, function))
        _add_folder_arguments(subparser, *_get_folder_arg_names(function))
        _add_output_arguments(subparser)
        for option in _options(function):
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                **_argparse_type_kwargs(option.annotation),
                **_argparse_default_kwargs(option.default),
            )
    return parser


def _get_folder_arg_names(function: Job) -> list[str]:
    return ["landing", "warehouse"] if writes_to_warehouse(function) else ["landing"]


def _run_job(function: Job, spark: SparkSession, arguments: argparse.Namespace) -> None:
    folders = [getattr(arguments, name) for name in _get_folder_arg_names(function)]
    options = {
        option.name: getattr(arguments, option.name) for option in _options(function)
    }
    _output_result(
        function(spark, *folders, **options),
        arguments,
        is_stored=writes_to_warehouse(function),
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(
        query(spark, arguments.text, arguments.landing, arguments.warehouse),
        arguments,
        is_stored=False,
    )


def _run_panel(spark: SparkSession, arguments: argparse.Namespace) -> None:
    views = PublishedViews(Warehouse(spark, arguments.warehouse))
    _output_result(
        query_panel(views, arguments.panel, arguments.names), arguments, is_stored=False
    )


def _run_compaction(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    for name in arguments.tables or list_children(spark, warehouse.root):
        if table := find_series_table(warehouse, name):
            compact(
                warehouse, table, table.keys, arguments.as_of.astimezone(UTC).date()
            )
        elif arguments.tables:
            raise SystemExit(f"{name} is no series table of this warehouse")


def _run_retention(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    tables = {name: find_series_table(warehouse, name) for name in arguments.tables}
    if unknown_tables := [name for name, table in tables.items() if not table]:
        raise SystemExit(f"{unknown_tables[0]} is no series table of this warehouse")
    for table in tables.values():
        expire(warehouse, table, arguments.as_of - arguments.keep)


def _print_obsolete_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in disposable_folders(Warehouse(spark, arguments.warehouse)):
        print(folder)


def _output_result(
    result: DataFrame, arguments: argparse.Namespace, is_stored: bool
) -> None:
    """Write or print the result as requested, printing by default if it is not persisted anywhere."""
    if arguments.output:
        result.write.options(**_OUTPUT_OPTIONS[arguments.format]).save(
            arguments.output, arguments.format
        )
    if arguments.show or not (arguments.output or is_stored):
        result.show(arguments.show or 20, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rackledger").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)
