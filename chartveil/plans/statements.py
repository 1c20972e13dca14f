"""Reference implementations of the queries in plain SQL (DuckDB dialect), used to validate the Spark results.

A statement declares its dependencies on its first line: ``-- uses: white_space, findings``.
``upload_cells as scanned_cells`` includes a dependency under an alias, which is how the generic detection and
masking steps are bound to their input. If a name is defined more than once, the first definition takes precedence.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_HEADER_PATTERN = re.compile(r"-- uses: (.*)\n")


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` as a single self-contained SELECT over the input tables."""
    return expand_with_ctes(_load_sql_files()[name])


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def expand_with_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    header = _USES_HEADER_PATTERN.match(sql)
    for dependency in header[1].split(", ") if header else ():
        source, _, alias = dependency.partition(" as ")
        if (alias or source) not in ctes:
            _collect_dependencies(_load_sql_files()[source], ctes)
            ctes[alias or source] = _load_sql_files()[source]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
