"""Small input tables covering edge cases. All names, records and corruptions are synthetic.

The data is skewed: one customer, one product and one country each account for at least a third of the
invoice lines, and one line is duplicated hundreds of times.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyhouse.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table

INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
PASSENGER_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)

# The last two sort differently by code point and by UTF-16 code unit.
_STOCK_CODES = [
    "A",
    "a",
    " A",
    "",
    "007",
    *"BCDEFGHIJKLM",
    "\N{FULLWIDTH TILDE}",
    "\N{WRAPPED PRESENT}",
]
_EDGE_CASE_NAMES = [
    "",
    " \t",
    "NA",
    "produto sem descricao",
    "\xa0shared name\xa0",
    'tray 9", "deluxe"',
    "s\\m\\",
    "crème " * 500,
    "two\nlines",
]
_EDGE_CASE_DATES = [
    "",
    "pending",
    "2/30/2023 9:00",
    "1/5/2023 24:00",
    "1/5/2023 9:00:00",
    " 1/5/2023 9:00",
    "2023-01-05 09:00",
    "3/12/2023 2:30",
    "11/5/2023 1:30",
]
_CUSTOMER_IDS = [None, 0, -5, 2**40, *range(1, 80)]
_COUNTRIES = ["Peru", "Peru", "Peru", "Chile", "Åland", " Peru\t", "peru", "", "ALL"]
_MALFORMED_RECORDS = [
    INVOICE_HEADER,
    "",
    " ",
    ",,,,,,,",
    "1,A,short record",
    '1,A,"",1,1/5/2023 9:00,"2.5",17.0,Peru',
    "1,A,empty ninth field,1,1/5/2023 9:00,1,17,Peru,",
    '1,A,"commas,,,,,,,,inside",+1,1/5/2023 9:00,-0.50000,017,Peru',
    "#1,A,no comment,1,1/5/2023 9:00,1,17,Peru",
    "1,A,fraction,1.5,1/5/2023 9:00,x,17,Peru",
    "1,A,too many units,2147483648,1/5/2023 9:00,1,17,Peru",
    "1,A,fourth decimal,1,1/5/2023 9:00,1.0001,17,Peru",
    "1,A,too dear,1,1/5/2023 9:00,1000000000000000,17,Peru",
    "1,A,padded id,1,1/5/2023 9:00,1, 17,Peru",
    "x," * 21_000,
]


def _inject_nulls(random: Random, row: tuple, null_rate: float = 0.03) -> tuple:
    return tuple(None if random.random() < null_rate else value for value in row)


def invoice_lines(
    random: Random, invoice_numbers: range, months: list[int]
) -> list[tuple]:
    """Generate invoice lines for 2023, including nulls, duplicates and malformed values."""
    lines = []
    for invoice_no in invoice_numbers:
        month = random.choice(months)
        day = random.randint(1, 28)
        hour = random.choice([0, 9, 23])
        customer = 7 if random.random() < 0.35 else random.choice(_CUSTOMER_IDS)
        country = random.choice(_COUNTRIES)
        for _ in range(random.choice([1, 2, 4, 12])):
            code = "A" if random.random() < 0.35 else random.choice(_STOCK_CODES)
            name = random.choice([f"item {code}", f" ITEM {code} "])
            if code in "BCDEF" and random.random() < 0.1:
                name = random.choice(_EDGE_CASE_NAMES)
            date = random.choice(
                [
                    f"{month}/{day}/2023 {hour}:05",
                    f"{month:02}/{day:02}/2023 {hour:02}:05",
                ]
            )
            if random.random() < 0.04:
                date = random.choice(_EDGE_CASE_DATES)
            quantity = random.choice([1, 1, 1, 2, 2, 6, 12, 0, -1, -7])
            price = random.choice(
                ["1", "1", "1", "1.005", "2.5", "0.2", "5", "5.001", "0.199", "0", "-3"]
            )
            lines.append(
                _inject_nulls(
                    random,
                    (
                        str(invoice_no),
                        code,
                        name,
                        quantity,
                        date,
                        price,
                        customer,
                        country,
                    ),
                )
            )
    return lines + random.choices(lines, k=len(lines) // 10)


def _generate_export_rows(random: Random) -> list[tuple]:
    edge_cases = [
        ("", "NAMELESS", None, 1, "6/1/2023 9:00", "0", 900, "Lone"),
        (None, "UNSOLD", "only returned", -2, "6/2/2023 9:00", "3", 901, None),
        ("X1", "A", "item A", None, "12/31/2022 23:59", "1", 902, "Void"),
        ("X2", "A", "item A", 1, None, "1", 903, "Chile"),
        ("X3", "DEAR", "dear", 2**31 - 1, "1/2/2023 9:00", "999999.999", 904, "Chile"),
        ("X4", "DEAR", "dear", -(2**31), "3/2/2023 9:00", "999999.999", 904, "Chile"),
    ]
    duplicates = [("X5", "B", "item B", 3, "1/3/2023 9:00", "1.5", 7, "Peru")] * 900
    return (
        invoice_lines(random, range(400), [1, 3, 4, 5, 7, 9, 10])
        + edge_cases
        + duplicates
    )


def _generate_deliveries(random: Random, export: list[tuple]) -> list[tuple]:
    lines = invoice_lines(random, range(380, 470), [4, 10, 11, 12]) + random.choices(
        export, k=60
    )
    lines += [
        ("Y1", "NEW", name, 1, "11/2/2023 9:00", price, 905, "Peru")
        for name, price in [(None, 4), ("new", 9)]
    ]
    random.shuffle(lines)
    rows = []
    for record_id, line in enumerate(lines):
        batch = random.randrange(8)
        rows.append(
            (
                record_id,
                *line,
                datetime(2023, 11, 6, 2) + timedelta(days=10 * batch),
                f"night{batch}.csv",
            )
        )
    return (
        rows
        + random.choices(rows, k=40)
        + [(9999, *export[0], datetime(2024, 3, 10, 2, 30), "again.csv")] * 200
    )


def _generate_passengers(random: Random, ids: range) -> list[tuple]:
    def generate_passenger() -> tuple:
        return (
            random.randint(0, 1),
            random.randint(1, 3),
            random.choice(['Łoe, Ms. "Jo"', "Roe, Mr. \N{WRAPPED PRESENT}", ""]),
            random.choice(["male", "female", "male", "female", "Male", " female"]),
            random.choice(
                [
                    -1.0,
                    0.0,
                    0.5,
                    18.0,
                    18.5,
                    35.0,
                    60.0,
                    100.0,
                    101.0,
                    float("nan"),
                    None,
                ]
            ),
            random.choice([0, 0, 1, 2**31 - 1]),
            random.choice([0, 0, 2]),
            str(random.randrange(50)),
            random.choice([0.0, 7.25, 10.0, 30.0, 100.0, 1000.0, 1000.5, float("nan")]),
            None,
            random.choice(["V", "V", "K", "", "v"]),
        )

    return [
        (passenger_id, *_inject_nulls(random, generate_passenger()))
        for passenger_id in ids
    ]


def _to_csv_lines(rows: list[tuple]) -> list[str]:
    def format_field(value: object) -> str:
        return "" if value is None or value != value else str(value).replace("\n", " ")

    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [map(format_field, row) for row in rows]
    )
    return buffer.getvalue().split("\n")[:-1]


def _generate_csv_files(header: str, records: list[str], encoding: str) -> list[tuple]:
    """Generate a large file, a small file delivered twice, a header-only file, an empty file and a CR-delimited file."""
    large = "\n".join([header, *records[20:]])
    small = "\r\n".join([header, *records[:20], ""])
    cr_delimited = "\r".join([header, *records[:20] * 150])
    contents = [
        text.encode(encoding, "replace")
        for text in (large, small, small, header, "", cr_delimited)
    ]
    return [
        (file_id, f"file {file_id}+.csv", datetime(2023, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all five input tables."""
    random = Random(7)
    export = _generate_export_rows(random)
    invoice_records = (
        _to_csv_lines(invoice_lines(random, range(60), [1, 2])) + _MALFORMED_RECORDS
    )
    passenger_records = [
        *_to_csv_lines(_generate_passengers(random, range(200))),
        "200,1,x",
        "201,1,1,n,male,2,0,0,t,5,,V,more",
    ]
    passenger_records += ["202,0,2,n,male,1e999,0,0,t,5,,V," + "x," * 21_000]
    return {
        "invoice_lines": export,
        "invoice_deliveries": _generate_deliveries(random, export),
        "invoice_files": _generate_csv_files(
            INVOICE_HEADER, invoice_records, "ISO-8859-1"
        ),
        "passenger_manifest": _generate_passengers(random, range(-5, 400)),
        "passenger_files": _generate_csv_files(
            PASSENGER_HEADER, passenger_records, "UTF-8"
        ),
    }


def write_tables(data_dir: Path) -> None:
    """Write each input table to a Parquet file in `data_dir`."""
    for name, rows in tables().items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
