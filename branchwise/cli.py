"""Command-line interface. See ``python -m branchwise --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from branchwise import catalog
from branchwise.jobs.pull import pull_extracts
from branchwise.jobs.weekly import JOBS, run_jobs
from branchwise.session import build_session
from branchwise.settings import Settings
from branchwise.sources.database import Database
from branchwise.sources.reports import Table, open_report, publish_report
from branchwise.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("branchwise").setLevel(logging.INFO)
    arguments.command(arguments)


def _handle_run(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    summary = run_jobs(
        build_session(), arguments.jobs, arguments.input, arguments.output, settings
    )
    summary.show(truncate=False)


def _handle_query(arguments: argparse.Namespace) -> None:
    query = catalog.discover_queries().get(arguments.name)
    if query is None:
        raise SystemExit(
            f"there is no query '{arguments.name}'; the list command shows them all"
        )
    kwargs = {
        "settings": _load_settings(arguments),
        "output_dir": arguments.output,
        "pace": TriggerConfig(poll_every=arguments.poll_every),
    }
    query_params = inspect.signature(query).parameters
    spark = build_session()
    result = query(
        spark, arguments.input, **{k: v for k, v in kwargs.items() if k in query_params}
    )
    if arguments.output and "output_dir" not in query_params:
        file_format = kwargs["settings"].file_format
        with publish_report(
            spark, arguments.output, arguments.name, file_format
        ) as report:
            report.write(Table(arguments.name, result))
        result = report.read(arguments.name)
    result.show(truncate=False)


def _handle_show(arguments: argparse.Namespace) -> None:
    report = open_report(build_session(), arguments.report)
    if arguments.table is None:
        for name in report.table_names:
            print(f"{name:24}{report.path(name)}")
    elif arguments.branch is None:
        report.read(arguments.table).show(truncate=False)
    else:
        report.read_branch(arguments.table, arguments.branch).show(truncate=False)


def _handle_pull(arguments: argparse.Namespace) -> None:
    source = _read_json(arguments.source)
    secrets = {
        option: os.environ[name] for option, name in source.get("from_env", {}).items()
    }
    database = Database(source["url"], {**source.get("options", {}), **secrets})
    pull_extracts(build_session(), database, source["extracts"], arguments.output)


def _handle_list(arguments: argparse.Namespace) -> None:
    lines = (
        f"{name:30}{catalog.describe_query(query)}"
        for name, query in catalog.discover_queries().items()
    )
    print("\n".join(lines))


def _load_settings(arguments: argparse.Namespace) -> Settings:
    overrides = _read_json(arguments.settings) if arguments.settings else {}
    return Settings.from_json(arguments.as_of, overrides)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--input", required=True, help="folder of extracts, or catalog:NAME"
    )
    inputs.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="such as '2025-06-25 12:00'",
    )
    inputs.add_argument("--settings", help="JSON file that overrides business settings")

    parser = argparse.ArgumentParser(prog="branchwise")
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", parents=[inputs], help="publish weekly reports")
    run.add_argument(
        "--jobs", required=True, help=f"jobs in order, such as '{', '.join(JOBS)}'"
    )
    run.add_argument(
        "--output", required=True, help="folder that gets one report per job"
    )
    run.set_defaults(command=_handle_run)

    query = commands.add_parser(
        "query", parents=[inputs], help="run one query, job or stream"
    )
    query.add_argument("name")
    query.add_argument(
        "--output", help="folder to publish in; otherwise nothing is kept"
    )
    query.add_argument(
        "--poll-every", help="keep a stream running, such as '5 minutes'"
    )
    query.set_defaults(command=_handle_query)

    show = commands.add_parser("show", help="look at a published report")
    show.add_argument("report", help="the report's folder")
    show.add_argument("table", nargs="?")
    show.add_argument("--branch", help="show only this branch")
    show.set_defaults(command=_handle_show)

    pull = commands.add_parser("pull", help="take extracts from a database")
    pull.add_argument(
        "--source", required=True, help="JSON file with connection and queries"
    )
    pull.add_argument("--output", required=True, help="new folder of extracts")
    pull.set_defaults(command=_handle_pull)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )
    return parser
