"""End-to-end tests for the daily jobs, run through the CLI where available."""

import json

import pandas as pd
import pytest

from tallyhouse.cli import main
from tallyhouse.registry import QUERIES
from tallyhouse.retail import gold, sql
from tallyhouse.sources.tables import read_table


def test_any_csv_file_can_be_profiled(tmp_path, capsys):
    (tmp_path / "sizes.csv").write_text("copies,`Rim`.Width (cm)\nmug,8.5\ntray,\n")
    assert main(["profile", "--source", str(tmp_path / "sizes.csv")]) == 0
    output = capsys.readouterr().out
    assert "`Rim`.Width (cm)" in output and "87.5" in output


def test_queries_can_be_listed_and_run(odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(
        name in listing and function.__doc__ in listing
        for name, function in QUERIES.items()
    )
    command = [
        "query",
        "return_rate",
        "--data-dir",
        odd_dir,
        "--output",
        str(tmp_path / "rate"),
        "--format",
        "csv",
    ]
    assert [main(command), main(command)] == [0, 1]
    assert (
        next(tmp_path.glob("rate/*.csv"))
        .read_text()
        .startswith("gross_revenue,returned_value,return_rate_pct\n")
    )
