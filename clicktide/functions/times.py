"""UTC timestamp arithmetic. All operations round down, including for timestamps before 1970."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide time bucket containing ``ts``, counted from the epoch."""
    return floor_div(F.unix_seconds(ts), seconds)


def time_bucket_start(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(time_bucket(ts, seconds) * seconds)


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate ``ts`` to second precision."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def seconds_before(ts: Column | str, seconds: int) -> Column:
    """Truncate ``ts`` to second precision and subtract ``seconds``."""
    return F.timestamp_seconds(F.unix_seconds(ts) - seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""

    def format_field(value: Column, modulus: int, width: int) -> Column:
        return F.lpad(F.pmod(value, F.lit(modulus)).cast("string"), width, "0")

    return F.concat(
        utc_day(ts).cast("string"),
        F.lit(" "),
        format_field(time_bucket(ts, HOUR), 24, 2),
        F.lit(":"),
        format_field(time_bucket(ts, MINUTE), 60, 2),
        F.lit(":"),
        format_field(F.unix_seconds(ts), 60, 2),
        F.lit("."),
        format_field(F.unix_micros(ts), MICROS_PER_SECOND, 6),
    )
