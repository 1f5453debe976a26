"""Tests for the CLI and settings parsing."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from branchwise import catalog
from branchwise.cli import main
from branchwise.settings import Settings
from branchwise.sources.reports import open_report
from tests.compare import collect_sorted_rows

AS_OF = ["--as-of", "2025-06-18 12:00"]


def test_run_publishes_and_show_reads_a_branch(spark, extracts, tmp_path, capsys):
    input_dir = extracts(open_order_lines=[{"job_name": "Boiler room"}])
    main(
        [
            "run",
            "--jobs",
            "sales_backlog",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            *AS_OF,
        ]
    )
    assert "orders_by_taker" in capsys.readouterr().out
    main(
        ["show", str(tmp_path / "sales_backlog"), "orders_by_taker", "--branch", "BRL"]
    )
    assert "Boiler room" in capsys.readouterr().out


def test_run_requires_jobs_argument(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--input", str(tmp_path), "--output", str(tmp_path), *AS_OF])
    assert "required: --jobs" in capsys.readouterr().err


def test_query_publishes_result_using_settings_file(spark, extracts, tmp_path):
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "aging"
    settings_path.write_text(json.dumps({"age_edges": [0, 2], "file_format": "csv"}))
    path_args = [
        "--input",
        extracts(open_order_lines=[{}]),
        "--output",
        str(output_dir),
    ]
    main(["query", "order_aging", *path_args, "--settings", str(settings_path), *AS_OF])
    assert collect_sorted_rows(
        open_report(spark, str(output_dir)).read("order_aging")
    ) == [("North", "2+", 1)]
    assert list(output_dir.rglob("*.csv"))


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_settings_are_read_from_json():
    as_of = datetime(2025, 1, 1)
    values = {"history_start": "2023-02-01", "excluded_items": ["X"]}
    expected = Settings(as_of, history_start=date(2023, 2, 1), excluded_items=("X",))
    assert Settings.from_json(as_of, values) == expected


def test_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="omit the zone"):
        Settings(datetime(2025, 1, 1, tzinfo=UTC))
