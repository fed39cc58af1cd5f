"""Expressions that parse JSON and CSV payloads while preserving the text of every value."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_OBJECT = rf"\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?\}}{_SPACE}"
_FLAT_OBJECT_ARRAY = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_OBJECT}(?:,{_SPACE}{_OBJECT})*+)?\]{_SPACE}\z"
)
_UP_TO_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'

_QUOTED_CSV_FIELD = r'"((?:[^"]++|"")*+)"([^,]*+)'
_CSV_FIELD = rf'(?:{_QUOTED_CSV_FIELD}|(?!")[^,]*+)'


def parse_json_objects(body: str) -> Column:
    """Parse a JSON array of flat objects into string maps, or return null for any other input.

    ``from_json`` alone accepts trailing text and nested values and rewrites ``1.50`` as ``1.5``,
    so the structure is validated and numbers are quoted first. If an object has duplicate keys,
    the last value is used.
    """
    quoted_json = f"""regexp_replace({body}, r'{_UP_TO_NUMBER}', '$1"$2"')"""
    distinct_keys = "array_distinct(map_keys(o))"
    last_value = (
        "element_at(map_values(o), -int(array_position(reverse(map_keys(o)), k)))"
    )
    return expr(f"""
        CASE WHEN {body} RLIKE r'{_FLAT_OBJECT_ARRAY}' THEN transform(
            from_json({quoted_json}, 'array<map<string, string>>'),
            o -> if(
                size({distinct_keys}) = size(o),
                o,
                map_from_arrays({distinct_keys}, transform({distinct_keys}, k -> {last_value}))
            )
        ) END
        """)


def parse_csv_line(line: str) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, or return null for an unclosed quote."""
    unescaped = (
        f"""replace(regexp_extract(cell, r'{_QUOTED_CSV_FIELD}', 1), '""', '"')"""
    )
    suffix = f"regexp_extract(cell, r'{_QUOTED_CSV_FIELD}', 2)"
    return expr(rf"""
        CASE WHEN {line} RLIKE r'\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z' THEN transform(
            regexp_extract_all(concat({line}, ','), r'\G({_CSV_FIELD}),', 1),
            cell -> if(startswith(cell, '"'), concat({unescaped}, {suffix}), cell)
        ) END
        """)
