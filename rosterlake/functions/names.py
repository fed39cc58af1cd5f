"""Normalize the JSON keys and CSV headers of source feeds into column names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate


def api_name(key: Column) -> Column:
    """Convert a JSON key to snake_case: ``batting_atBats`` becomes ``batting_at_bats``.

    A leading digit is replaced with an underscore, so ``2B`` and ``3B`` collide as ``_b``.
    """
    separated = regexp_replace(key, "([a-z])(?=[A-Z])", "$1_")
    sanitized = regexp_replace(separated, r"\W", "")
    normalized = regexp_replace(sanitized, r"\A[0-9]_*|_+", "_")
    return translate(normalized, string.ascii_uppercase, string.ascii_lowercase)


def csv_name(header: Column) -> Column:
    """Convert a CSV header to a column name: ``40-Man Status`` becomes ``_40_man_status``."""
    return lower(regexp_replace(header, r"\A(?=[0-9])|[^\p{L}0-9_]+", "_"))


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in SQL and ``select``."""
    return "`" + name.replace("`", "``") + "`"
