"""Test column expressions against plain Python. The malformed input strings are synthetic."""

import math
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainlane.functions import calendar, numeric, text, timestamps
from rainlane.operators.cleaning import parse_time_column
from rainlane.runtime import session_settings, create_local_df
from tests.support import at, few_large_examples, collect_rows


def evaluate_expression(spark, data_type, values, expression):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(df.select(expression))]


def many(strategy):
    return st.lists(strategy, min_size=60, max_size=120)


@few_large_examples
@given(words=many(st.text("abZÉé -/'2\t\xa0", max_size=10)))
def test_trim_and_title_case_match_python(spark, words):
    assert evaluate_expression(spark, "string", words, text.trim_text("x")) == [
        w.strip() for w in words
    ]
    assert evaluate_expression(spark, "string", words, text.title_case("x")) == [
        w.title() for w in words
    ]


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_handles_unicode_special_casing_with_and_without_icu(spark, icu):
    words = [
        "İCY",
        "ﬁne",
        "ßnow-ßLEET",
        "ǆEM",
        "ΟΔΟΣ",
        "wet İİ",
        "I\N{COMBINING DOT ABOVE}CY",
    ]
    with session_settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        assert evaluate_expression(spark, "string", words, text.title_case("x")) == [
            w.title() for w in words
        ]


def test_parse_bigint_returns_exact_value_or_null(spark):
    valid_cases = {
        "7": 7,
        "7.00": 7,
        " +7. ": 7,
        "70e-1": 7,
        "-0.0": 0,
        "1e3": 1000,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid_inputs = [
        "7.5",
        "7.00000000000000000000001",
        "1e-999999999",
        "1e999",
        str(2**63),
        "0x7",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, "string", [*valid_cases, *invalid_inputs], numeric.parse_bigint("x")
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_map_values_trims_whitespace_and_is_case_sensitive(spark):
    mapped = text.map_values("x", {"hi": "High", "o'k": "Low"}, "Unknown")
    actual = evaluate_expression(
        spark, "string", ["\xa0hi\t", "HI", "o'k", " ", None], mapped
    )
    assert actual == ["High", "Unknown", "Low", "Unknown", "Unknown"]


@few_large_examples
@given(cells=many(st.text("0019.+-eEdx _\xa0", max_size=6)))
def test_coerce_numeric_matches_python_float_for_plain_decimals(spark, cells):
    def parse_float(cell):
        try:
            number = float(cell)
        except ValueError:
            return None
        return number if math.isfinite(number) and "_" not in cell else None

    assert evaluate_expression(
        spark, "string", cells, numeric.coerce_numeric("x")
    ) == list(map(parse_float, cells))


def test_coerce_numeric_does_not_truncate_long_strings(spark):
    cells = ["0" * 50_000 + "7", "1" * 50_000 + "x", "9" * 400]
    assert evaluate_expression(spark, "string", cells, numeric.coerce_numeric("x")) == [
        7,
        None,
        None,
    ]


def test_range_functions_preserve_nulls(spark):
    values = [-1.0, 0.0, 5.0, 11.0, None]
    assert evaluate_expression(
        spark, "double", values, numeric.clip_range("x", 0, 10)
    ) == [0, 0, 5, 10, None]
    assert (
        evaluate_expression(
            spark, "double", values, numeric.clip_range("x", F.lit(None))
        )
        == values
    )
    actual = evaluate_expression(
        spark, "double", values, numeric.null_out_of_range("x", 0, 10)
    )
    assert actual == [None, 0, 5, None, None]


def test_double_to_bigint_converts_only_exact_integers(spark):
    values = [10130.0, 0.5, 2.0**53, 2.0**53 - 1, -1e300]
    actual = evaluate_expression(spark, "double", values, numeric.double_to_bigint("x"))
    assert actual == [10130, None, None, 2**53 - 1, None]


@pytest.mark.parametrize(
    ("written", "day_first", "month_first"),
    [
        ("2024-01-15T08:00Z", "2024-01-15 08:00", "2024-01-15 08:00"),
        ("15/1/2024 2PM", "2024-01-15 14:00", "2024-01-15 14:00"),
        ("1/15/2024 12am", "2024-01-15 00:00", "2024-01-15 00:00"),
        ("03/04/2024 12PM", "2024-04-03 12:00", "2024-03-04 12:00"),
        ("10/03/2024 02:30", "2024-03-10 02:30", "2024-10-03 02:30"),
        ("2099-00-00 99:99", "2099-01-01 00:00", "2099-01-01 00:00"),
        (
            "2024-12-31 23:30:10-01:00 note",
            "2025-01-01 00:30:10",
            "2025-01-01 00:30:10",
        ),
        ("2024-02-31 12:00", None, None),
        ("TBD", None, None),
    ],
)
def test_parses_timestamps_day_first_and_month_first(
    frame, written, day_first, month_first
):
    for prefer_day_first, expected in [(True, day_first), (False, month_first)]:
        parsed_df = parse_time_column(
            frame("x string", [written]), "x", day_first=prefer_day_first
        )
        assert collect_rows(parsed_df) == [(expected and at(expected),)]


@few_large_examples
@given(
    written=many(
        st.from_regex(
            r"(2024-[01]?[0-9]-[0-3]?[0-9] [0-2]?[0-9]:[0-6][0-9](:[0-6]0)?(\+05:30)?"
            r"|[0-3]?[0-9]/[01]?[0-9]/202[34] ([0-2]?[0-9]:[0-6]5|[01]?[0-9](AM|pm)))",
            fullmatch=True,
        )
    )
)
def test_parse_timestamp_matches_strptime(spark, written):
    iso_formats = [
        f"%Y-%m-%d %H:%M{seconds}{zone}"
        for seconds in ("", ":%S")
        for zone in ("", "%z")
    ]
    slash_formats = [
        f"{date_format}/%Y {time_format}"
        for date_format in ("%d/%m", "%m/%d")
        for time_format in ("%H:%M", "%I%p")
    ]

    def parse_with_strptime(cell):
        for pattern in iso_formats + slash_formats:
            try:
                time = datetime.strptime(cell, pattern)
            except ValueError:
                continue
            return time.replace(tzinfo=None) - (time.utcoffset() or timedelta())
        return None

    parsed = evaluate_expression(
        spark, "string", written, timestamps.parse_timestamp("x")
    )
    assert parsed == list(map(parse_with_strptime, written))


def test_narrower_year_range_rejects_repaired_placeholders(frame):
    df = frame("x string", ["2099-00-00 99:99", "1/1/2024 1AM", "1/1/2099 1AM"])
    parsed_df = parse_time_column(df, "x", years=(2020, 2030))
    assert collect_rows(parsed_df) == [(None,), (at("2024-01-01 01:00"),), (None,)]


@few_large_examples
@given(drawn=many(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))))
def test_calendar_functions_match_pandas(spark, drawn):
    half_past = [time.replace(minute=30, second=0, microsecond=0) for time in drawn]
    times = [*drawn, *half_past, at("2024-03-10 02:30"), at("2024-12-31 23:30")]
    expected = pd.Series(times).dt

    def evaluate(expression):
        return evaluate_expression(spark, "timestamp_ntz", times, expression)

    assert evaluate(calendar.round_to_hour("x")) == list(expected.round("h"))
    assert evaluate(calendar.floor_to_hour("x")) == list(expected.floor("h"))
    assert evaluate(calendar.day_of_week("x")) == list(expected.day_name())
    assert evaluate(calendar.is_weekend("x")) == list(expected.weekday >= 5)
    assert evaluate(calendar.is_rush_hour("x")) == list(
        expected.hour.isin([7, 8, 9, 16, 17, 18, 19])
    )
    assert evaluate(calendar.year_month("x")) == list(expected.strftime("%Y-%m"))
    assert (
        evaluate(timestamps.from_epoch_seconds(timestamps.epoch_seconds("x"))) == times
    )
    formatted = evaluate(timestamps.format_timestamp("x", "dd/MM/yyyy", " hh:mma"))
    assert formatted == list(expected.strftime("%d/%m/%Y %I:%M%p"))


def test_seasons_start_in_december(spark):
    month_starts = [datetime(2024, month, 1) for month in range(1, 13)] + [None]
    seasons = evaluate_expression(
        spark, "timestamp_ntz", month_starts, calendar.season("x")
    )
    assert re.fullmatch(
        "(Winter){2}(Spring){3}(Summer){3}(Autumn){3}Winter", "".join(seasons[:12])
    )
    assert seasons[12] is None
