"""Tests for reading and writing CSV. All records, including the malformed ones, are synthetic."""

import csv
import io
from datetime import datetime
from random import Random

import pytest

from tallyhouse.errors import EmptyInputError, MissingInputError
from tallyhouse.retail import bronze
from tallyhouse.retail.sql import BRONZE_INGEST, CSV_REJECT_REPORT
from tallyhouse.sources.layers import read_layer
from tests import odd_data
from tests.support import assert_rows_equal, collect_rows, run_sql

RUN_AT = datetime(2024, 2, 15, 3)


def random_text(random: Random, alphabet: str) -> str:
    return "".join(random.choices(alphabet, k=random.randint(0, 4)))


def test_directory_ingestion_matches_sql_over_file_table(spark, odd_dir, tmp_path):
    source_dir = tmp_path / "source"
    bronze_path = str(tmp_path / "bronze")
    source_dir.mkdir()
    for _, name, _, content in odd_data.tables()["invoice_files"]:
        (source_dir / name).write_bytes(content)
    bronze_df = bronze.ingest_files(spark, str(source_dir), bronze_path, RUN_AT)
    assert_rows_equal(bronze_df.drop("ingested_at"), run_sql(BRONZE_INGEST, odd_dir)[1])
    assert set(collect_rows(bronze_df, "ingested_at")) == {(RUN_AT,)}
    rejected = collect_rows(
        bronze.filter_rejected_records(read_layer(spark, bronze_path)),
        "line_no",
        "reason",
        "raw_line",
    )
    assert_rows_equal(
        rejected, [row[1:] for row in run_sql(CSV_REJECT_REPORT, odd_dir)[1]]
    )


def test_missing_or_empty_source_leaves_bronze_unchanged(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    (tmp_path / "full.csv").write_text(
        f"{odd_data.INVOICE_HEADER}\n1,A,NA,2,bad date,0.5,17.0, Peru"
    )
    (tmp_path / "bare.csv").write_text(f"{odd_data.INVOICE_HEADER}\n\n")
    bronze.ingest_files(spark, str(tmp_path / "full.csv"), bronze_path, RUN_AT)
    with pytest.raises(MissingInputError):
        bronze.ingest_files(spark, str(tmp_path / "absent.csv"), bronze_path, RUN_AT)
    with pytest.raises(EmptyInputError):
        bronze.ingest_files(spark, str(tmp_path / "bare.csv"), bronze_path, RUN_AT)
    original_row = ("1", "A", "NA", 2, "bad date", 0.5, 17, " Peru", RUN_AT, "full.csv")
    assert_rows_equal(bronze.read_bronze(spark, bronze_path), [original_row])


def test_maps_columns_by_header_name(spark, tmp_path):
    fields = [
        "1",
        "A",
        '"mug, ""big"""',
        "2",
        "1/5/2023 9:00",
        "0.125",
        "17.0",
        " Peru",
    ]
    files = {
        "plain.csv": [bronze.HEADER, fields],
        "reversed.csv": [
            bronze.HEADER[::-1],
            fields[::-1],
            [*fields[::-1], "surplus"],
            [],
        ],
        "noted.csv": [
            ['"a, note"', *[f'"{name}"' for name in bronze.HEADER]],
            ['"x,y"', *fields],
        ],
        "lacking.csv": [[*bronze.HEADER[1:7], "country"], fields[1:]],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\r\n".join(map(",".join, lines)))
    report_df = bronze.ingest_files_by_header(
        spark, f"{tmp_path}/in", f"{tmp_path}/bronze", RUN_AT
    )
    statuses = {
        "plain.csv": "standard",
        "reversed.csv": "remapped",
        "noted.csv": "remapped",
    }
    loaded = [(name, status, None, 1, 1, 2, 0.25) for name, status in statuses.items()]
    assert_rows_equal(
        report_df.drop("file_id"),
        [*loaded, ("lacking.csv", "refused", "InvoiceNo,Country", 0, 0, 0, 0)],
    )
    values = ("1", "A", 'mug, "big"', 2, "1/5/2023 9:00", 0.125, 17, " Peru", RUN_AT)
    assert_rows_equal(
        bronze.read_bronze(spark, f"{tmp_path}/bronze"),
        [(*values, name) for name in statuses],
    )
    rejected_df = bronze.filter_rejected_records(
        read_layer(spark, f"{tmp_path}/bronze")
    )
    assert collect_rows(rejected_df, "reason", "raw_line") == [
        ("extra_fields", ",".join(files["reversed.csv"][2]))
    ]
