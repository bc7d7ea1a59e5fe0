"""Loader for the DuckDB reference queries used to independently verify job and report output.

Each ``sql/<name>.sql`` file in a package is a single ``SELECT`` over the landed tables. It can
depend on other such files by listing their names on a line that starts with ``-- uses:``. An entry
``name=other`` overrides ``name`` with the file ``other`` across all of the query's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


def load_sql(name: str, *search_dirs: Path) -> str:
    """Load the query ``name`` with its dependencies as CTEs, searching the library and ``search_dirs``."""
    files = {
        path.stem: path
        for folder in (Path(__file__).parent, *search_dirs)
        for path in folder.rglob("*.sql")
    }

    def read_query(file_stem: str) -> tuple[str, list[tuple[str, str]]]:
        sql = files[file_stem].read_text(encoding="utf-8")
        return sql, re.findall(
            r"(\w+)(?:=(\w+))?", " ".join(_USES_PATTERN.findall(sql))
        )

    def add_cte(cte_name: str, file_stem: str) -> None:
        sql, dependencies = read_query(file_stem)
        if cte_name != name and any(override for _, override in dependencies):
            sql, dependencies = load_sql(file_stem, *search_dirs), []
        for dependency, override in dependencies:
            if dependency not in ctes:
                add_cte(dependency, override or dependency)
        ctes[cte_name] = sql

    ctes: dict[str, str] = {}
    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
