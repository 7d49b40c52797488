"""The command line: `callmeter job NAME`, `callmeter answer NAME` and `callmeter query NAME`.

Each name is a function, and its options are that function's parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from callmeter import commands
from callmeter.operators import analytics, dashboard
from callmeter.plans import catalog
from callmeter.session import build_session
from callmeter.sources.rollup_table import RollupTable
from callmeter.sources.serving import export_json

ANALYTICS_QUERIES = (
    analytics.traffic_per_minute,
    analytics.errors_by_status,
    analytics.errors_by_status_all_time,
    analytics.latency_by_model,
    analytics.latency_by_model_all_time,
    analytics.model_breakdown,
    analytics.all_model_breakdowns,
    analytics.model_tool_usage,
    analytics.agent_breakdown,
    analytics.agent_usage,
    analytics.all_agent_breakdowns,
    dashboard.kpis,
    dashboard.recent_traffic,
    dashboard.error_distribution,
    dashboard.model_latency_table,
)

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    kind = next(iter(get_args(parameter.annotation)), parameter.annotation)
    add_value = partial(parser.add_argument, flag, type=_PARSERS.get(kind, kind))
    if kind is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is not parameter.empty:
        add_value(default=parameter.default, help="default: %(default)s")
    elif parameter.name == "as_of":
        add_value(default=datetime.now(UTC), help="default: now")
    else:
        add_value(required=True)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """A command with an option for each of the function's parameters but the first."""
    text = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=text.splitlines()[0].replace("%", "%%"), description=text
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        _add_option(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--json", metavar="PATH", help="export all rows instead of showing 50"
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="callmeter", description="Times without a zone are UTC."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    groups = parser.add_subparsers(dest="group", required=True)

    def group(name: str, purpose: str):
        return groups.add_parser(name, help=purpose).add_subparsers(
            required=True, metavar="NAME"
        )

    jobs = group("job", "publish, ingest, monitor or maintain tables")
    for name, function in catalog.get_public_functions(commands).items():
        _add_command(jobs, name, function)
    answers = group(
        "answer", "answer a service or dashboard request from a stored rollup"
    )
    for function in ANALYTICS_QUERIES:
        _add_command(answers, function.__name__, function).add_argument(
            "--rollup", required=True
        )
    queries = group("query", "run a ready-made query over a folder of input tables")
    for name, function in catalog.get_queries().items():
        _add_command(queries, name, function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    options = vars(build_parser().parse_args(argv))
    master, group, function = (
        options.pop(name) for name in ("master", "group", "function")
    )
    export_path = options.pop("json", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callmeter").setLevel(logging.INFO)
    spark = spark or build_session(master)

    if group == "answer":
        since = (
            options["as_of"] - analytics.REPORT_LOOKBACK if "as_of" in options else None
        )
        result = function(
            RollupTable(spark, options.pop("rollup")).cells(since), **options
        )
    else:
        result = function(spark, **options)

    if export_path:
        print(export_json(result, export_path).path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=40)
    elif result is not None:
        print(result)
