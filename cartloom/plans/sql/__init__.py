"""DuckDB SQL reference queries for cross-checking job output, run against views named after the tables.

Each file is named for what it computes. A ``-- uses: a, b`` directive includes other files as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def build_query(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query from the named SQL file, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [directory / f"{cte_name}.sql" for directory in (*extra_dirs, _SQL_DIR)]
        sql = next((path for path in paths if path.exists()), paths[-1]).read_text()
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def names(*extra_dirs: Path) -> list[str]:
    """Return the sorted names of all SQL files, including shared ones."""
    return sorted(
        path.stem
        for directory in (*extra_dirs, _SQL_DIR)
        for path in directory.glob("*.sql")
    )
