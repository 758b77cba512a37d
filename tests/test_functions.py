"""Compare column expressions with Python arithmetic and check that text formats round-trip."""

import ipaddress
import math
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import (
    exact_sum,
    round_half_up,
    rounded_mean,
    to_long_or_null,
)
from clicktide.functions.ipv4 import format_address, parse_address, to_signed
from clicktide.functions.times import (
    format_utc,
    seconds_before,
    time_bucket_start,
    utc_day,
)
from clicktide.operators.lines import format_event_line, parse_lines
from clicktide.schemas import EVENTS
from clicktide.session import create_local_df
from tests.awkward import VALID_LINE, INVALID_ADDRESSES
from tests.support import assert_tables_equal, make_df, rows

few_batches = settings(max_examples=5, deadline=None, derandomize=True, database=None)

INTS = st.integers(-(2**31), 2**31 - 1)
LONGS = st.integers(-(2**63), 2**63 - 1)
TIMESTAMPS = st.datetimes(timezones=st.just(UTC))
EVENT_FIELD_STRATEGIES = {name: LONGS for name in EVENTS.names} | {
    "src": INTS,
    "ts": TIMESTAMPS,
    "method": st.text('G",\\ \nNULé'),
}


def make_single_column_df(spark, values, data_type):
    return create_local_df(spark, [(value,) for value in values], f"value {data_type}")


@few_batches
@given(st.lists(LONGS, min_size=1, max_size=50))
@example([2**63 - 1] * 9)
@example([-(2**63)] * 9)
@example([-2, -3])
@example([2, 3])
def test_sums_and_means_are_exact(spark, values):
    value = F.col("value")
    [(total, mean)] = (
        make_single_column_df(spark, values, "long")
        .agg(exact_sum(value), rounded_mean(value))
        .collect()
    )
    assert total == sum(values)
    assert mean == math.floor(Fraction(sum(values), len(values)) + Fraction(1, 2))


def test_ties_round_toward_positive_infinity(spark):
    values = [-2.5, -1.5, -0.5, 0.49999999999999994, 0.5, 2.5, 3.5, 2.0**52 + 1, -2.6]
    rounded = (
        make_single_column_df(spark, values, "double")
        .select("value", round_half_up(F.col("value")))
        .collect()
    )
    assert dict(rounded) == {
        value: math.floor(Fraction(value) + Fraction(1, 2)) for value in values
    }


@pytest.mark.parametrize("bits", [32, 64])
def test_doubles_outside_integer_range_become_null(spark, bits):
    bound = 2.0 ** (bits - 1)
    df = make_single_column_df(
        spark, [-bound, bound, -2 * bound, math.nan, math.inf, -math.inf], "double"
    )
    converted = [
        number
        for (number,) in df.select(to_long_or_null(F.col("value"), bits)).collect()
    ]
    assert converted == [-bound, None, None, None, None, None]


@few_batches
@given(st.lists(INTS, min_size=20, max_size=100))
@example([0, -1, -1062731519, 2**31 - 1, -(2**31)])
def test_ipv4_addresses_round_trip(spark, addresses):
    formatted_col = format_address(F.col("value"))
    converted = (
        make_single_column_df(spark, addresses, "int")
        .select(formatted_col, to_signed(parse_address(formatted_col)))
        .collect()
    )
    assert converted == [
        (str(ipaddress.IPv4Address(src % 2**32)), src) for src in addresses
    ]


def test_invalid_addresses_parse_to_null(spark):
    parsed_df = make_single_column_df(spark, INVALID_ADDRESSES, "string").select(
        parse_address(F.col("value"))
    )
    assert set(rows(parsed_df)) == {(None,)}


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 58, 250_000, tzinfo=UTC)
    result_df = make_single_column_df(spark, [timestamp], "timestamp").select(
        time_bucket_start("value", 5),
        seconds_before("value", 60),
        utc_day("value"),
        format_utc("value"),
    )
    truncated = timestamp.replace(microsecond=0)
    assert rows(result_df) == [
        (
            truncated.replace(second=55),
            truncated.replace(minute=58),
            timestamp.date(),
            "1969-12-31 23:59:58.250000",
        )
    ]


@few_batches
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                name: st.none() | strategy
                for name, strategy in EVENT_FIELD_STRATEGIES.items()
            }
        ),
        min_size=20,
    )
)
def test_event_lines_round_trip(spark, records):
    events = make_df(spark, records)
    assert_tables_equal(
        parse_lines(events.select(format_event_line())),
        events.select(F.lit(True).alias("well_formed"), "*"),
    )


def test_parses_long_quoted_method_without_truncation(spark):
    method = '",x' * 50_000
    line = VALID_LINE.replace("GET", method.replace('"', '""'))
    assert rows(
        parse_lines(create_local_df(spark, [(line,)], "line string")), "method"
    ) == [(method,)]
