"""Parsing, unit conversion and formatting for play durations."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_number, format_string, lit, replace

from spinledger.functions.text import (
    UNKNOWN,
    pad_right,
    pad_left,
    non_empty,
    parse_integer,
)

MINUTE_MS = 60_000
HOUR_MS = 3_600_000

# Plays shorter than this count as skips.
SKIP_THRESHOLD_MS = 30_000

# Report line format and the minimum widths of its three fields.
REPORT_LINE_FORMAT = "🎵 Artist: %s | Total ms: %s | Minutes: %s"
ARTIST_WIDTH = 40
TOTAL_WIDTH = 10
MINUTES_WIDTH = 6


def parse_duration(text: Column) -> Column:
    """Parse a string as milliseconds. Return 0 if null or empty, and null if not an integer."""
    return parse_integer(coalesce(non_empty(text), lit("0")))


def to_minutes(total_ms: Column) -> Column:
    """Convert milliseconds to minutes, rounded to two decimal places."""
    return _format_decimal(total_ms / MINUTE_MS, 2).cast("double")


def to_hours(total_ms: Column) -> Column:
    """Convert milliseconds to hours, rounded to two decimal places."""
    return _format_decimal(total_ms / HOUR_MS, 2).cast("double")


def report_line(artist: Column, total_ms: Column) -> Column:
    """Format an aligned line of the listening report. A null artist is shown as `Unknown`."""
    return format_string(
        REPORT_LINE_FORMAT,
        pad_right(coalesce(artist, lit(UNKNOWN)), ARTIST_WIDTH),
        pad_left(format_number(total_ms, 0), TOTAL_WIDTH),
        pad_left(_format_decimal(total_ms / MINUTE_MS, 1), MINUTES_WIDTH),
    )


def _format_decimal(number: Column, decimals: int) -> Column:
    # Only format_number rounds the double's exact binary value. `round` and `bround` use its
    # shortest decimal representation, and would round 900 ms (just under 0.015 minutes) to 0.02.
    return replace(format_number(number, decimals), lit(","))
