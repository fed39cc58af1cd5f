"""Strict parsers for the string columns of source feeds.

Each parser takes a column name or SQL expression and returns null for malformed input. The parsers
never raise and do not depend on the session time zone or ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder strings that export tools write for missing values.
NULL_MARKERS = (
    "",
    "nan",
    "NaN",
    "None",
    "<NA>",
    "NaT",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"\.[0-9]{1,6}"
_NUMBER = r" *-?[0-9]{1,9}(?:\.[0-9]{1,3})? *"


def _if_matches(column: str, pattern: str, result_expr: str) -> Column:
    return expr(rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' THEN {result_expr} END")


def parse_timestamp(column: str) -> Column:
    """Parse a UTC timestamp with a ``T`` or space separator.

    Fractional seconds and a ``Z`` or ``+00:00`` suffix are optional.
    """
    pattern = rf"{_DATE}[T ]{_TIME}(?:{_FRACTION})?(?:Z|\+00:00)?"
    return _if_matches(column, pattern, f"try_cast({column} AS timestamp_ntz)")


def parse_log_timestamp(column: str) -> Column:
    """Parse a timestamp in the league log's exact format, ``YYYY-MM-DDThh:mm:ss.fZ``."""
    return _if_matches(
        column, f"{_DATE}T{_TIME}{_FRACTION}Z", f"try_cast({column} AS timestamp_ntz)"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _if_matches(column, _DATE, f"try_cast({column} AS date)")


def parse_decimal(column: str) -> Column:
    """Parse a decimal with up to nine integer digits and three fractional digits.

    A leading minus sign and surrounding spaces are allowed.
    """
    return _if_matches(column, _NUMBER, f"try_cast({column} AS decimal(18, 3))")


def parse_thousandths(columns: Sequence[str]) -> Column:
    """Parse columns by the rules of ``parse_decimal`` into an array of integers scaled by 1000.

    A single array transform keeps the generated code small enough for the JVM to compile.
    """
    return expr(
        f"transform(array({', '.join(columns)}), text -> {thousandths_sql('text')})"
    )


def thousandths_sql(column: str) -> str:
    """Build SQL that parses a value like ``parse_decimal``, as an integer scaled by 1000.

    The most common values skip the regex: single digits, and words, which sort after digits.
    """
    return rf"""CASE
        WHEN {column} IS NULL OR {column} = '' OR {column} >= ':' THEN NULL
        WHEN octet_length({column}) = 1 AND {column} >= '0' THEN bigint({column}) * 1000
        WHEN {column} RLIKE r'\A{_NUMBER}\z' THEN bigint(rint(double({column}) * 1000))
    END"""


def parse_id(column: str) -> Column:
    """Parse a numeric id of up to 18 digits."""
    return _if_matches(column, "[0-9]{1,18}", f"try_cast({column} AS bigint)")


def parse_dollars(column: str) -> Column:
    """Parse a whole-dollar amount such as ``12`` or ``$12``."""
    return _if_matches(
        column, r"\$?[0-9]{1,9}", f"try_cast(replace({column}, '$', '') AS int)"
    )


def is_null_marker(column: str) -> Column:
    """Check whether the value is one of ``NULL_MARKERS``."""
    return expr(f"{column} IN {NULL_MARKERS}")


def null_if_marker(column: str) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return expr(f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END")


def format_iso_timestamp(column: str) -> Column:
    """Format a ``timestamp_ntz`` as ISO 8601, with six fractional digits unless all are zero."""
    text = f"replace(cast({column} AS string), ' ', 'T')"
    return expr(
        f"if(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )
