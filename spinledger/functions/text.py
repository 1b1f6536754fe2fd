"""String column helpers for empty values, defaults, integer parsing and padding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    repeat,
)

UNKNOWN = "Unknown"

# An optional sign followed by ASCII digits, allowing surrounding Unicode whitespace.
INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def first_non_empty(*columns: Column) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(non_empty, columns))


def name_or_unknown(name: Column) -> Column:
    """Replace a null or empty name with `Unknown`."""
    return coalesce(non_empty(name), lit(UNKNOWN))


def is_known(name: Column) -> Column:
    """Check that the name is not null, empty or `Unknown`."""
    return name.isNotNull() & ~name.isin("", UNKNOWN)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if invalid. Accepts ` 12 ` and `007`, not `12.0`."""
    return non_empty(regexp_extract(text, INTEGER_PATTERN, 1)).try_cast("bigint")


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to `width` code points. Unlike `rpad`, this never truncates."""
    return concat(text, _padding(text, width))


def pad_left(text: Column, width: int) -> Column:
    """Left-pad with spaces to `width` code points. Unlike `lpad`, this never truncates."""
    return concat(_padding(text, width), text)


def _padding(text: Column, width: int) -> Column:
    return repeat(lit(" "), width - length(text))
