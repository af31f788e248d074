"""Tests for the command-line interface."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tillwatch import cli
from tillwatch.plans.catalog import discover_commands, discover_jobs
from tillwatch.sources.layers import Layers


def run(spark, *arguments):
    cli.run_job(
        spark, cli.build_parser().parse_args([str(argument) for argument in arguments])
    )


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert all(
        name in parser.format_help() for name in discover_jobs() | discover_commands()
    )
    for name in discover_jobs() | discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in discover_jobs() | discover_commands()
        if f"`{name}`" not in documentation
    ] == []


def test_passes_options_to_job_and_writes_output(spark, data_dirs, tmp_path):
    run_times = ["2024-01-10T23:00", "2024-01-11T23:00"]
    output_args = ["--output", tmp_path / "days", "--format", "csv"]
    run(
        spark,
        "gold_daily_merge",
        data_dirs["sample"],
        "--run-times",
        *run_times,
        *output_args,
    )
    daily_df = spark.read.csv(str(tmp_path / "days"), header=True)
    assert sorted(row.summary_date for row in daily_df.collect()) == [
        "2024-01-10",
        "2024-01-11",
    ]


def test_streaming_job_uses_folder_option_and_prints_no_pii(
    spark, data_dirs, tmp_path, capsys
):
    run(
        spark,
        "stream_bronze_ingest",
        data_dirs["awkward"],
        "--folder",
        tmp_path,
        "--batch-size",
        1,
    )
    assert (
        capsys.readouterr().out
        == f"stream_bronze_ingest: {Layers(spark, tmp_path).bronze.read().count()} rows\n"
    )


def test_report_time_defaults_to_now(spark, data_dirs, tmp_path):
    run(spark, "audit_report", data_dirs["empty"], "--folder", tmp_path)
    report = json.loads(next(tmp_path.rglob("*.json")).read_text(encoding="utf-8"))
    assert abs(
        datetime.fromisoformat(report["generated_at"]) - datetime.now()
    ) < timedelta(days=1)


@pytest.mark.parametrize(
    "arguments",
    [
        ["audit_report", "data", "--as-of", "2024-01-30T18:30+07:00"],
        ["audit_report", "data", "--conf", "no value"],
    ],
)
def test_rejects_incomplete_or_ambiguous_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(arguments)
