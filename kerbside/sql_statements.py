"""Reference SQL implementations of the jobs, for DuckDB.

Each package stores its statements in a `sql` directory, one file per result. They favour clear correctness over
performance, and the tests compare the Spark jobs against them. A statement references input tables by name and
declares dependencies on other statements in its `-- uses:` line. Output timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the named statement as a single query, with its transitive dependencies prepended as CTEs."""
    sql_files, sql_by_name = _find_sql_files(), {}

    def load_with_dependencies(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                load_with_dependencies(dependency)
            sql_by_name[cte_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
