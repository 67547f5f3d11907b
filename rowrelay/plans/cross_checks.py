"""DuckDB reference queries for verifying plan results, written independently of the Spark code.

Each query is a file in ``sql/`` and expects the input tables as views. A ``-- uses: a, b`` directive prepends the
common table expressions in ``sql/common/a.sql`` and ``b.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_query(name: str) -> str:
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    cte_names = [
        cte_name
        for line in _USES_PATTERN.findall(query)
        for cte_name in line.split(", ")
    ]
    if not cte_names:
        return query
    ctes = ",\n".join(
        (_SQL_DIR / "common" / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_USES_PATTERN.sub('', query)})"
