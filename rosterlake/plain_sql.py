"""Reference implementations of the jobs in plain DuckDB SQL.

Each job with an exact expected result has a ``<job name>.sql`` file next to its code that defines
that result without optimizing for scale. The tests run both and compare the output. A file can
declare dependencies in a ``-- uses:`` line; each is included as a CTE of the same name.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_query(name: str) -> bool:
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query over views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep.strip()
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return [
        *dict.fromkeys(
            cte_name for dep in deps for cte_name in _resolve_dependencies(dep)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
