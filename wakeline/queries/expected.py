"""DuckDB reference SQL that defines each query's expected result with default parameters.

The statements in ``sql/`` are written for readability, not performance, and share no code with the
Spark queries. The tests compare the results of the two.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"@\{(\w+)\}")


def expand_includes(sql: str) -> str:
    """Recursively replace each ``@{name}`` with the contents of ``sql/shared/name.sql``."""

    def resolve_include(match: re.Match) -> str:
        return expand_includes(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        )

    return _INCLUDE_PATTERN.sub(resolve_include, sql)


def load_expected_sql() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    names = sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        name: expand_includes((_SQL_FOLDER / f"{name}.sql").read_text("utf-8"))
        for name in names
    }
