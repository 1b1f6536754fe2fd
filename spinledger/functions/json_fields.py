"""Parse untrusted JSON, where messages may be arbitrary bytes and fields may have any type.

These expressions are heavily conditional, so they are written in SQL and take column names.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, size, when, xxhash64

from spinledger.functions.text import parse_integer

# Falsy values other than null and "", as the JSON parser renders them.
_FALSY_VALUES = "('0', '0.0', '-0.0', 'false', '[]', '{}')"
# The parser's scientific notation for very large or small floats, and the format that replaces it.
_SCIENTIFIC_NOTATION_PATTERN = "^-?[0-9][.][0-9]+E-?1?[0-9]$"
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 40

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_wrapped_json(json_col: str, data_type: str) -> Column:
    """Parse the bytes in `json_col` as one JSON value of `data_type`, for use with `unwrap_json`.

    Spark's parser ignores everything after the first value. Wrapping the message in an envelope
    that ends with its hash exposes trailing content as a syntax error or a second item.
    """
    wrapped = f"""concat('{{"items":[', string({json_col}), '],"seal":', xxhash64({json_col}), '}}')"""
    schema = f"items ARRAY<{data_type}>, seal BIGINT, corrupt STRING"
    return expr(
        f"from_json(try_validate_utf8({wrapped}), '{schema}', {_STRICT_JSON_OPTIONS})"
    )


def is_valid_json(envelope: Column, json_col: str) -> Column:
    """Check that the message is valid UTF-8 and exactly one JSON value of the expected type."""
    is_intact = envelope["corrupt"].isNull() & envelope["seal"].eqNullSafe(
        xxhash64(json_col)
    )
    return is_intact & size(envelope["items"]).eqNullSafe(1)


def unwrap_json(envelope: Column, json_col: str) -> Column:
    """Extract the parsed value from its envelope, or return null if the message is invalid."""
    return when(is_valid_json(envelope, json_col), get(envelope["items"], 0))


def string_fields_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema that reads the given fields as strings, regardless of their JSON types."""
    return "STRUCT<" + ", ".join(f"`{name}`: STRING" for name in field_names) + ">"


def json_type(variant_col: str) -> Column:
    """Return the JSON type name of the value in `variant_col`."""
    return expr(f"""CASE left(to_json({variant_col}), 1)
            WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END""")


class JsonField:
    """Accessor for a top-level field of the bytes in `json_col`, parsed as strings in `fields_col`.

    The string value is usually sufficient, but cannot distinguish `0` from `"0"` or null from a
    missing field. Only the few rows where this matters are reparsed to get the field's type.
    """

    def __init__(self, json_col: str, fields_col: str, name: str):
        self._message = f"string({json_col})"
        self._text = f"{fields_col}.`{name}`"
        self._typed = f"from_json({self._message}, '`{name}` VARIANT', {_STRICT_JSON_OPTIONS}).`{name}`"
        self._is_string = f"(schema_of_variant({self._typed}) <=> 'STRING')"

    def text(self) -> Column:
        """Return strings unchanged, other values as JSON text, and null if null or missing.

        The parser renders 0.0001 as 1.0E-4. Such values are converted back to plain decimals unless
        the same notation appears in the raw message.
        """
        text = self._text
        return expr(
            f"""if({text} < ':' AND {text} RLIKE '{_SCIENTIFIC_NOTATION_PATTERN}'
                AND NOT contains({self._message}, {text}),
                format_number(try_cast({text} AS DOUBLE), '{_PLAIN_DECIMAL_FORMAT}'), {text})"""
        )

    def is_blank(self) -> Column:
        """Check for a missing, null, false, zero or empty value. The string "0" is not blank."""
        return expr(
            f"""CASE WHEN {self._text} IN {_FALSY_VALUES} THEN NOT {self._is_string}
                ELSE coalesce({self._text}, '') = '' END"""
        )

    def is_absent(self) -> Column:
        """Check whether the field is missing, as opposed to explicitly null."""
        return expr(f"""CASE WHEN {self._text} IS NOT NULL THEN false
                WHEN contains({self._message}, 'null') THEN {self._typed} IS NULL
                ELSE true END""")

    def unless_blank(self) -> Column:
        """Return the string value, or null if the field is blank."""
        return when(~self.is_blank(), self.text())

    def or_if_absent(self, default: str) -> Column:
        """Return `default` if the field is missing, else its string value, even null or empty."""
        return when(self.is_absent(), default).otherwise(self.text())

    def as_integer(self) -> Column:
        """Convert a number, boolean or integer string to BIGINT, returning null on overflow.

        Numbers are truncated toward zero, and booleans become 1 or 0.
        """
        double_expr = f"try_cast({self._text} AS DOUBLE)"
        converted = expr(
            f"""CASE WHEN {self._text} IS NULL OR {self._is_string} THEN NULL
                WHEN {self._text} = 'true' THEN 1
                WHEN {self._text} = 'false' THEN 0
                WHEN contains({self._text}, '.') AND {double_expr} < pow(2, 63)
                    THEN try_cast({double_expr} AS BIGINT) END"""
        )
        return coalesce(parse_integer(col(self._text)), converted)
