"""Timestamp helpers that are independent of the session time zone.

`local_time` is a wall-clock time (`TIMESTAMP_NTZ`) as written by the producer. `instant` is a point
in UTC time (`TIMESTAMP`) as assigned by the broker. `date_trunc`, `date_format` and `timestampdiff`
convert through the session time zone and shift times that fall in a daylight saving gap, so these
helpers use epoch microsecond arithmetic instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
)

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# A date with an optional time, which may end in a UTC offset. Group 1 excludes the offset.
ISO_TIME_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_moment(text: Column) -> Column:
    """Parse an ISO timestamp as `TIMESTAMP_NTZ`, ignoring its offset. Return null if invalid.

    The pattern is stricter than a cast, which also accepts `2024-06`, `2024-6-5` and padding.
    """
    local_time_str = regexp_extract(text, ISO_TIME_PATTERN, 1)
    return local_time_str.try_cast("timestamp_ntz")


def epoch_micros(local_time: Column) -> Column:
    """Convert a `TIMESTAMP_NTZ` to microseconds since the epoch."""
    return call_function("div", local_time - expr(_EPOCH), expr(_MICROSECOND))


def micros_to_timestamp(micros: Column) -> Column:
    """Convert microseconds since the epoch to a `TIMESTAMP_NTZ`."""
    return expr(_EPOCH) + micros * expr(_MICROSECOND)


def epoch_period(micros: Column, period_us: int) -> Column:
    """Return the index of the fixed-length period containing `micros`, negative before 1970."""
    period = lit(period_us)
    return call_function("div", micros - pmod(micros, period), period)


def epoch_hour(local_time: Column) -> Column:
    """Return hours since the epoch, a much cheaper grouping key than a formatted string."""
    return unix_date(local_time.cast("date")).cast("bigint") * 24 + F.hour(local_time)


def hour_key(hour: Column) -> Column:
    """Format an `epoch_hour` as a sortable `YYYY-MM-DD HH:00` string."""
    return substring(micros_to_timestamp(hour * HOUR_US).cast("string"), 1, 16)


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a `TIMESTAMP_NTZ` in UTC."""
    return micros_to_timestamp(unix_micros(instant))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(epoch_period(unix_micros(instant), DAY_US).cast("int"))


def utc_floor(instant: Column, period_us: int) -> Column:
    """Truncate an instant to the start of its UTC second, minute, hour or day."""
    return timestamp_micros(epoch_period(unix_micros(instant), period_us) * period_us)


def send_time_literal(send_time: datetime | None = None) -> Column:
    """Return `send_time` (default: now) as a UTC ISO string with microseconds and no offset.

    Using a literal keeps the value stable across task retries. A naive datetime is treated as UTC.
    """
    send_time = send_time or datetime.now(UTC)
    if send_time.tzinfo:
        send_time = send_time.astimezone(UTC).replace(tzinfo=None)
    return lit(send_time.isoformat(timespec="microseconds"))
