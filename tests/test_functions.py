"""Tests for column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tallyhouse.functions import dates, labels, numbers, text
from tallyhouse.schemas import PRICE_TYPE
from tests.support import make_df


def assert_maps(spark, expression, cases: dict, data_type: str = "string") -> None:
    """Assert that an expression over column `x` maps each key in `cases` to its expected value."""
    input_df = make_df(spark, [(key,) for key in cases], f"x {data_type}")
    assert dict(input_df.select("x", expression).collect()) == cases


def test_lenient_timestamp_parsing_accepts_only_one_format(strained):
    malformed = [
        "",
        "2/30/2023 9:00",
        "1/5/2023 24:00",
        "1/5/2023 9:00:00",
        "1/5/23 9:00",
        "1/5/2023 9:00\n",
    ]
    cases = {
        "3/4/2020 8:26": datetime(2020, 3, 4, 8, 26),
        "03/04/2020 08:26": datetime(2020, 3, 4, 8, 26),
        "2/29/2024 0:00": datetime(2024, 2, 29),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        **dict.fromkeys(
            [
                *malformed,
                "13/1/2023 9:00",
                "1/5/2023",
                "1/5/2023 9:5",
                "1/5/0000 9:00",
                None,
            ]
        ),
    }
    assert_maps(strained, dates.parse_timestamp_lenient("x"), cases)


def test_calendar_arithmetic_ignores_daylight_saving(strained):
    intervals = [
        ("2023-03-11 12:00:00", "2023-03-12 12:00:00"),
        ("2022-12-31 23:00:00", "2023-01-01 01:00:00"),
    ]
    start = dates.parse_iso_timestamp("start")
    end = dates.parse_iso_timestamp("end")
    actual_df = make_df(strained, intervals, "start string, end string").select(
        dates.elapsed_days(start, end),
        dates.calendar_days(start, end),
        dates.calendar_months_between(start, end),
        dates.weekday_number(start),
        dates.weekday_number(end),
        dates.month_key(start),
        dates.month_start(start),
    )
    assert actual_df.collect() == [
        (1, 1, 0, 6, 0, "2023-03", date(2023, 3, 1)),
        (0, 1, 1, 6, 0, "2022-12", date(2022, 12, 1)),
    ]


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_is_exact(spark, mode):
    random = Random(1)
    near_ties = [
        ("10049999.999", 10**7),
        ("10050000.001", 10**7),
        ("-10149999.999", 10**7),
    ]
    small_pairs = [
        (
            Decimal(random.randint(-400, 400)) / 200,
            random.choice([-4, -1, 0, 1, 2, 3, "0.5"]),
        )
        for _ in range(300)
    ]
    pairs_df = make_df(
        spark, near_ties + small_pairs, "part decimal(38,3), whole decimal(38,3)"
    )
    quotient = numbers.rounded_ratio("part", "whole", half_even=mode == ROUND_HALF_EVEN)
    for numerator, denominator, actual in pairs_df.select("*", quotient).collect():
        assert actual == (
            (numerator / denominator).quantize(Decimal("0.01"), mode)
            if denominator
            else None
        )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            IntegerType(),
            {"7.0": 7, "+07": 7, "-2147483648": -(2**31)},
            ["7.5", " 7", "1e2", "7.", "2147483648"],
        ),
        (
            PRICE_TYPE,
            {"2.5": Decimal("2.5"), "0.12300": Decimal("0.123")},
            ["0.1234", "1" + "0" * 15, ".5", "NaN", "5."],
        ),
        (
            DoubleType(),
            {"29": 29.0, "-0.42": -0.42},
            ["NaN", "Infinity", "1f", "", "4 "],
        ),
    ],
)
def test_parse_number_accepts_only_lossless_conversions(
    spark, data_type, fitting, unfit
):
    assert_maps(
        spark, numbers.parse_number("x", data_type), {**fitting, **dict.fromkeys(unfit)}
    )


def test_normalize_text_trims_unicode_whitespace(spark):
    cases = {
        "\t café  mug\xa0\n": "CAFÉ  MUG",
        "straße": "STRASSE",
        "\N{IDEOGRAPHIC SPACE} ": None,
        None: None,
    }
    assert_maps(spark, text.normalize_text("x", upper=True), cases)


def test_malformed_bytes_do_not_fail_decoding(spark):
    # Deliberately malformed: the last byte is Latin-1 and not valid UTF-8.
    content = F.lit(b"caf\xe9")
    decoded_df = spark.range(1).select(
        text.decode_text(content, "UTF-8"), text.decode_text(content, "ISO-8859-1")
    )
    assert decoded_df.first() == ("caf\N{REPLACEMENT CHARACTER}", "caf\xe9")


def test_fixed_bands_include_only_upper_bound(spark):
    cases = {
        0.0: None,
        0.1: "low",
        18.0: "low",
        18.5: "high",
        35.0: "high",
        35.1: None,
        None: None,
    }
    assert_maps(
        spark, labels.fixed_bands("x", (0, 18, 35), ("low", "high")), cases, "double"
    )


def test_threshold_and_lookup_labels(spark):
    cases = {10: "top", 9: "fair", 5: "fair", 4: "poor", None: None}
    assert_maps(
        spark, labels.threshold_label("x", {"top": 10, "fair": 5}, "poor"), cases, "int"
    )
    assert_maps(
        spark,
        labels.map_labels("x", {1: "one"}),
        {1: "one", 2: None, None: None},
        "int",
    )
