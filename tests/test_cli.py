import json
import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.sources import feeds
from tallyhouse.streaming.follow import Pace
from tests.support import rows


def parse(*args):
    return vars(cli.build_parser().parse_args([*args, "--landing", "in"]))


def test_job_names_are_unique_and_listed_in_help():
    names = [job.__name__ for job in cli.JOBS]
    assert len(set(names)) == len(names)
    assert set(names) <= set(cli.build_parser().format_help().split())


def test_job_parameters_become_typed_options():
    parsed_args = parse("poll_orders", "--end", "2025-03-19T22:00+07:00")
    assert parsed_args["end"] == datetime(2025, 3, 19, 15)
    assert "start" not in parse("poll_orders")
    assert parse("warehouse_refresh", "--jobs", "a,b")["jobs"] == ["a", "b"]
    assert parse("stream_orders", "--pace", "1 minute")["pace"] == Pace(
        every="1 minute"
    )
    with pytest.raises(SystemExit):
        parse("run_sql")


def test_cli_runs_load_and_worklist_jobs(spark, landing, warehouse, tmp_path, capsys):
    client = {"status": "ENABLED", "manager": False}
    accounts = [
        {"team": t, "customer_client": {"id": n, **client}} for n, t in enumerate("AB")
    ]
    landing.add(feeds.SEARCH_ACCOUNT_RECORDS, accounts)
    settings = tmp_path / "settings.json"
    output = str(tmp_path / "result")
    settings.write_text(json.dumps({"excluded_search_teams": ["A"]}))
    path_args = ["--landing", landing.path, "--warehouse", warehouse]
    for load in ("gg_accounts_load", "fb_accounts_load"):
        cli.main([load, *path_args, "--day", "2025-03-19", "--show", "0"])
    cli.main(
        [
            "worklist_accounts",
            *path_args,
            "--settings",
            str(settings),
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output), "account_id", "team") == [("1", "B")]
    assert "google" in capsys.readouterr().out


def test_accents_are_preserved_when_jvm_default_charset_is_ascii(
    spark, landing, tmp_path
):
    fields = {"Team": "Đội Một", "Nhân viên": [{"name": "Vrừng Ắng"}]}
    landing.add_sheet(feeds.WORK_SHEETS, "marketers", row=fields)
    output = str(tmp_path / "result")
    job_args = ["marketers_load", "--landing", landing.path, "--output", output]
    subprocess.run(
        [sys.executable, "-m", "tallyhouse", *job_args],
        cwd=Path(cli.__file__).parents[1],
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        check=True,
        timeout=300,
    )
    assert rows(spark.read.parquet(output), "team", "employee_name") == [
        ("Đội Một", "Vrừng Ắng")
    ]
