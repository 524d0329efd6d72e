"""Test column expressions against pure Python reference implementations."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcost.errors import RunDateError
from shiftcost.functions.dates import timestamp_at_second, hour_of, parse_date
from shiftcost.functions.punches import DAY, second_of_day
from shiftcost.functions.rounding import divide_half_up, hourly_rate, round_binary
from shiftcost.operators.facts import DAILY_ROUNDING, FULL_ROUNDING
from shiftcost.periods import DateRange, add_days, parse_run_date
from shiftcost.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from tests.support import create_dataframe

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, rows, **fields) -> list:
    return (
        create_dataframe(spark, columns(**fields), rows)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def parse_seconds_reference(text: str) -> int | None:
    fields = text.split(":")
    if len(fields) != 3 or not all(
        f.isascii() and f.isdigit() and len(f) <= 2 for f in fields
    ):
        return None
    hour, minute, second = map(int, fields)
    return (
        hour * 3600 + minute * 60 + second
        if hour < 24 and max(minute, second) < 60
        else None
    )


def test_punch_times_are_parsed_strictly(spark):
    # Synthetic time fields, most of them intentionally malformed.
    fields = ["", "0", "7", "07", "23", "24", "59", "60"]
    fields += ["007", "-1", "+1", " 1", "1\n", "１", "1.0"]
    time_strings = [f"{h}:{m}:{s}" for h in fields for m in fields for s in fields]
    time_strings += ["", "17:05", "1:2:3:4", "x" * 2000]
    parsed = evaluate_expression(
        spark, second_of_day("text"), zip(time_strings), text=STRING
    )
    assert parsed == [parse_seconds_reference(text) for text in time_strings]


def test_every_time_of_day_parses_with_and_without_zero_padding(spark):
    times = [(secs // 3600, secs // 60 % 60, secs % 60) for secs in range(DAY)]
    for time_format in ("{:02}:{:02}:{:02}", "{}:{}:{}"):
        time_strings = (time_format.format(*time) for time in times)
        parsed = evaluate_expression(
            spark, second_of_day("text"), zip(time_strings), text=STRING
        )
        assert parsed == list(range(DAY))


def test_dates_are_parsed_strictly(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2019-02-29",
        "0000-01-01",
        "2020-1-05",
        "2020-01-05\n",
        "2020-01-05T00",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_date(F.col("text")), zip(valid + invalid), text=STRING
    )
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_hours_use_job_specific_rounding_mode_for_every_duration(spark):
    seconds = F.col("id")
    hours = spark.range(DAY).select(
        FULL_ROUNDING.hours(seconds), DAILY_ROUNDING.hours(seconds)
    )
    full_hours, daily_hours = (column.to_pylist() for column in hours.toArrow())
    exact_hours = (Decimal(duration) / 3600 for duration in range(DAY))
    assert full_hours == [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in exact_hours
    ]
    assert daily_hours == [round(duration / 3600, 2) for duration in range(DAY)]


@few_examples
@given(st.lists(st.integers(-(10**9), 10**9), min_size=50))
def test_binary_rounding_matches_python_at_and_near_ties(spark, numbers):
    ties = (np.array(numbers) + 0.5) / 100
    values = np.hstack(
        [ties, np.nextafter(ties, np.inf), np.nextafter(ties, -np.inf)]
    ).tolist()
    rounded = evaluate_expression(
        spark, round_binary(F.col("value")), zip(values), value=DOUBLE
    )
    assert rounded == [round(value, 2) for value in values]


@few_examples
@given(st.lists(st.tuples(st.integers(0, 10**11), st.integers(1, 10**7)), min_size=50))
def test_rates_round_half_even_exactly(spark, pairs):
    pairs += [
        (pay, hundredths)
        for pay in range(1, 40)
        for hundredths in (32, 160, 800, 20_000)
    ]
    rate = hourly_rate(F.col("pay"), F.col("hundredths") / 100)
    rates = evaluate_expression(spark, rate, pairs, pay=BIGINT, hundredths=BIGINT)
    assert rates == [
        round(Fraction(pay * 10_000, hundredths)) / 100 for pay, hundredths in pairs
    ]


def test_hourly_rate_is_null_for_null_inputs_or_zero_hours(spark):
    rate = hourly_rate(F.col("pay"), F.col("hours"))
    rows = [(5, 0.0), (5, None), (None, 1.0), (0, 1.0)]
    assert evaluate_expression(spark, rate, rows, pay=BIGINT, hours=DOUBLE) == [
        None,
        None,
        None,
        0.0,
    ]


def test_exact_mean_does_not_overflow_on_trillions_of_shifts(spark):
    mean = divide_half_up(F.col("total"), F.col("shifts"))
    rows = [(86_398_005 * 10**10, 10**13), (None, 0)]
    assert evaluate_expression(spark, mean, rows, total=BIGINT, shifts=BIGINT) == [
        86_398.01,
        None,
    ]


def test_timestamps_in_dst_gap_are_preserved(spark):
    timestamp = timestamp_at_second(F.col("day"), F.lit(9000))
    formatted = F.concat_ws(" / ", timestamp, hour_of(timestamp))
    assert evaluate_expression(spark, formatted, [("2020-03-08",)], day=DATE) == [
        "2020-03-08 02:30:00 / 2020-03-08 02:00:00"
    ]


@pytest.mark.parametrize(
    "text", ["", "20200304", "2019-02-29", "2020-03-04T00:00", "today", None]
)
def test_malformed_run_dates_are_rejected(text):
    with pytest.raises(RunDateError):
        parse_run_date(text)


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    days = DateRange.parse("2020-2-28", "2020-03-01")
    assert [str(day) for day in days] == ["2020-02-28", "2020-02-29", "2020-03-01"]
    assert None not in days
    assert add_days(date.min, -30) == date.min
    with pytest.raises(RunDateError):
        DateRange.parse("2020-03-01", "2020-02-29")
