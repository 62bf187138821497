"""Stage housing downloads, build and check the affordability panel, export its views, or run any query."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from hearthline.catalog import NATIONAL_SERIES, SOURCES, START_DATE
from hearthline.jobs import panel_build, staging, view_export
from hearthline.plans.ingestion import acquire_all_sources
from hearthline.plans.registry import get_all_queries
from hearthline.session import build_session
from hearthline.sources.stored import YearlyTable
from hearthline.sources.tables import read_postal_codes

_MAX_REPORT_ROWS = 200


class UsageError(ValueError):
    """Raised when the command line specifies an unknown query, an unknown setting or an invalid value."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a source could not be staged or the panel failed a check."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (UsageError, panel_build.UnusablePanelError) as error:
        parser.error(str(error))


def _acquire(options: argparse.Namespace) -> int:
    """Stage the raw downloads as CSV tables."""
    filters = (
        options.source or SOURCES,
        options.since,
        options.series,
        options.survey_years,
    )
    report = acquire_all_sources(
        build_session(), options.data_dir, options.output_dir, *filters
    )
    report.show(truncate=False)
    return _get_exit_code(report.filter(report.status != "ok"))


def _stage_wide(options: argparse.Namespace) -> int:
    """Stage the index from large wide-format CSV files, using the first readable one."""
    staging.stage_wide_index(
        build_session(), options.paths, options.output_dir, options.since
    )
    return 0


def _build(options: argparse.Namespace) -> int:
    """Clean and merge the staged CSV tables into the stored panel."""
    directories = options.staged_dir, options.output_dir
    panel = panel_build.build_from_csv(
        build_session(), *directories, options.splittable, options.date_format
    )
    print(f"stored {panel.count()} panel rows in {options.output_dir}")
    return 0


def _check(options: argparse.Namespace) -> int:
    """Run data quality checks on the stored panel and write the report alongside it."""
    report = panel_build.check_stored_panel(build_session(), options.output_dir)
    report.show(_MAX_REPORT_ROWS, truncate=False)
    return _get_exit_code(report.filter(~report.passed))


def _export(options: argparse.Namespace) -> int:
    """Export the data for all dashboard views from the stored panel."""
    spark = build_session()
    data_dir = options.codes_dir or options.output_dir
    panel = panel_build.load_panel(spark, data_dir, options.output_dir)
    manifest = view_export.export_views(
        panel, read_postal_codes(spark, data_dir), options.output_dir
    )
    manifest.orderBy("view_name", "setting").show(_MAX_REPORT_ROWS, truncate=False)
    return 0


def _compact(options: argparse.Namespace) -> int:
    """Compact a stored table's updates into its Parquet files so that they are visible to other tools."""
    YearlyTable.open(build_session(), options.table.rstrip("/")).compact()
    return 0


def _list(_options: argparse.Namespace) -> int:
    """List the available queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a query, and show its first rows or save the full result."""
    query = get_all_queries().get(options.query)
    if query is None:
        raise UsageError(
            f"unknown query {options.query!r}; the command 'list' shows all"
        )
    query_kwargs = dict(
        _parse_query_argument(query, setting) for setting in options.set
    )
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)
    return 0


def _get_exit_code(failures: DataFrame) -> int:
    return 0 if failures.isEmpty() else 1


def _parse_query_argument(query: Callable, setting: str) -> tuple[str, object]:
    """Parse a `name=value` setting into a keyword argument, converted to the query parameter's annotated type."""
    name, _, raw_value = setting.partition("=")
    _, _, *parameters = inspect.signature(query).parameters.values()
    param_types = {parameter.name: parameter.annotation for parameter in parameters}
    if name not in param_types:
        raise UsageError(
            f"{query.__name__} has no setting {name!r}; its settings are: {', '.join(param_types) or 'none'}"
        )
    try:
        return name, _convert_value(raw_value, param_types[name])
    except ValueError as error:
        raise UsageError(f"{raw_value!r} is no value for {name}") from error


def _convert_value(raw_value: str, target_type: type) -> object:
    if get_origin(target_type) is UnionType:
        return _convert_value(raw_value, get_args(target_type)[0])
    if get_origin(target_type) is Sequence:
        return [
            _convert_value(item, get_args(target_type)[0])
            for item in raw_value.split(";")
        ]
    if target_type in (date, datetime):
        return target_type.fromisoformat(raw_value)
    return json.loads(raw_value) if target_type is bool else target_type(raw_value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int], *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    acquire = add_command("acquire", _acquire, "data_dir", "output_dir")
    acquire.add_argument(
        "--source",
        action="append",
        choices=SOURCES,
        help="stage only this source; may be repeated",
    )
    acquire.add_argument(
        "--series",
        nargs="+",
        default=NATIONAL_SERIES,
        metavar="ID",
        help="the series to stage",
    )
    acquire.add_argument(
        "--survey-years",
        nargs="+",
        type=int,
        metavar="YEAR",
        help="stage only these survey years",
    )
    stage_wide = add_command("stage-wide", _stage_wide, "output_dir")
    stage_wide.add_argument(
        "paths", nargs="+", help="CSV files, in order of preference"
    )
    for command in (acquire, stage_wide):
        command.add_argument(
            "--since",
            type=date.fromisoformat,
            default=START_DATE,
            help="the first day to stage",
        )
    build = add_command("build", _build, "staged_dir", "output_dir")
    build.add_argument(
        "--splittable",
        action="store_true",
        help="no cell has a line break, so split large files",
    )
    build.add_argument(
        "--date-format",
        metavar="PATTERN",
        help="how dates are spelt, such as MM/dd/yyyy",
    )
    add_command("check", _check, "output_dir")
    add_command("compact", _compact, "table")
    export = add_command("export", _export, "output_dir")
    export.add_argument(
        "--codes-dir",
        help="folder with region_codes.parquet; by default, regions are U.S. states",
    )
    add_command("list", _list)
    run = add_command("run", _run, "query", "data_dir")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting; ';' separates items",
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    return parser
