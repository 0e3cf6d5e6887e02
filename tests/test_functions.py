"""Test column expressions against hand-computed values. The invalid inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from mealmile.functions import delivery, geo, numbers, text, times
from tests.building import column, create_df


@pytest.fixture
def check(strained_spark):
    def assert_cases(function, input_types, cases):
        ddl = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        input_df = create_df(strained_spark, ddl, *rows)
        result_df = input_df.select(
            function(*map(F.col, input_df.columns)).alias("result")
        )
        assert dict(zip(cases, column(result_df, "result"))) == cases

    return assert_cases


def test_clean_text_trims_unicode_whitespace_and_nulls_only_exact_nan_marker(check):
    padded = "\N{IDEOGRAPHIC SPACE} a\tb\N{NO-BREAK SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}x"
    cases = {"NaN ": None, "\tUrban ": "Urban", None: None, "nan": "nan", " ": ""}
    check(text.clean_text, "string", cases | {padded: "a\tb", zero_width: zero_width})


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"24": 24, " 24.0 ": 24, "-.5": -0.5, "5.": 5, "+1e2": 100}
    invalid = [
        "abc",
        "NaN",
        "inf",
        "1e999",
        "4,5",
        "1d",
        "0x1p3",
        "",
        ".",
        "24\n",
        "٤",
        None,
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_32_bit_integers(check):
    cases = {"-2147483648": -(2**31), "2147483648": None, "1.0": None}
    check(numbers.parse_integer, "string", cases)


def test_parse_date_accepts_only_valid_day_first_dates(check):
    valid = {"19-03-2022": date(2022, 3, 19), "1-3-2022": date(2022, 3, 1)}
    invalid = ["31-02-2022", "03-27-2022", "2022-03-19", "1-3-22", "1-1-0000", "", None]
    check(times.parse_date, "string", valid | dict.fromkeys(invalid))


def test_time_parsing_requires_three_fields_in_range(check):
    invalid = dict.fromkeys(
        ["24:00:00", "21:55", "1:60:00", "001:00:00", " 1:00:00", None]
    )
    check(
        times.parse_seconds_of_day, "string", {"0:0:0": 0, "23:59:59": 86_399} | invalid
    )
    check(
        times.normalize_time,
        "string",
        {"8:5:00": "08:05:00", "18:05:09": "18:05:09"} | invalid,
    )
    check(times.parse_hour, "string", {"8:5:00": 8} | invalid)


def test_calendar_attributes(check):
    saturday, sunday, monday = (date(2022, 3, day) for day in (19, 20, 21))
    check(times.day_name, "date", {saturday: "Saturday", monday: "Monday", None: None})
    check(times.month_name, "date", {saturday: "March", None: None})
    check(
        times.is_weekend,
        "date",
        {saturday: True, sunday: True, monday: False, None: False},
    )
    check(times.week_start, "date", {sunday: date(2022, 3, 14), monday: monday})


def test_local_timestamp_is_unaffected_by_dst_gap(check):
    def build_timestamp(day, seconds):
        return times.to_timestamp_ntz(times.to_local_epoch_seconds(day, seconds))

    check(
        build_timestamp,
        "date int",
        {(date(2025, 3, 9), 9_000): datetime(2025, 3, 9, 2, 30)},
    )


def test_position_keys_round_half_to_even_and_are_not_padded(check):
    cases = {
        (12.972793, 80.249982): "12.9728_80.25",
        (12.352058, 76.60665): "12.3521_76.6066",
        (18.56245, 15.51315): "18.5624_15.5132",
        (79.0, 0.0004): "79.0_0.0004",
        (-0.00001, 1e8): "0.0_100000000.0",
        (None, float("inf")): "nan_nan",
    }
    check(geo.position_key, "double double", cases)


def test_great_circle_distances(check):
    cases = {
        (10.0, 77.0, 11.0, 77.0): pytest.approx(111.19, abs=0.005),
        (10.0, 77.0, 10.0, 77.0): 0,
        (12.0, 8.0, -12.0, -172.0): pytest.approx(20015.09, abs=0.005),
        (10.0, None, 10.0, 77.0): None,
    }
    check(geo.haversine_km, "double double double double", cases)


def test_business_rules_at_boundary_values(check):
    check(delivery.meets_sla, "double", {30.0: True, 30.5: False, None: False})
    peak_cases = dict.fromkeys([12, 13, 19, 21], True) | dict.fromkeys(
        [11, 14, 22, None], False
    )
    check(delivery.is_peak_hour, "int", peak_cases)
    short, medium, long, very_long = delivery.DISTANCE_LABELS
    band_cases = {
        4.99: short,
        5.0: medium,
        10.0: long,
        20.0: very_long,
        None: very_long,
    }
    check(delivery.distance_band, "double", band_cases)


@pytest.mark.parametrize("wrap_midnight, seconds", [(False, -85_800), (True, 600)])
def test_pickup_after_midnight(check, wrap_midnight, seconds):
    def prep_seconds(time_ordered, time_picked):
        return delivery.prep_seconds(time_ordered, time_picked, wrap_midnight)

    check(
        prep_seconds,
        "string string",
        {("23:55:00", "00:05:00"): seconds, ("23:55", "00:05:00"): None},
    )
