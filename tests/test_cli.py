"""Tests for the command-line interface."""

import pytest

from ledgerloom import cli
from ledgerloom.sources.sinks import Output
from tests.odd_rows import DAY
from tests.support import list_data_files

COMPANY = (1, "ABC", None, "HNX", None, None, DAY)


def test_command_names_are_unique_and_listed_in_help():
    names = [command.__name__.replace("_", "-") for command in cli.commands()]
    assert len(names) == len(set(names))
    assert {"leaderboard", "process-crawl", "track-articles"} <= set(names)
    assert set(names) <= set(cli.build_parser().format_help().split())


def test_job_requires_and_writes_to_output_dir(tables, output_dir):
    args = ["export-company-master", "--input", tables(companies=[COMPANY])]
    with pytest.raises(SystemExit):
        cli.main(args)
    cli.main([*args, "--output", output_dir])
    list_data_files(output_dir, "companies")


def test_report_is_previewed_or_written(spark, tables, output_dir, capsys):
    args = [
        "page-targets",
        "--input",
        tables(companies=[COMPANY]),
        "--base-url",
        "https://other.example/",
    ]
    cli.main(args)
    assert "ABC" in capsys.readouterr().out
    cli.main([*args, "--output", output_dir])
    output_row = Output(spark, output_dir).read("page_targets").first()
    assert output_row.overview_url == "https://other.example/du-lieu/hnx/abc.chn"
