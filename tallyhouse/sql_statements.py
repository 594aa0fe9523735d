"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each statement is stored in a ``sql`` folder next to the corresponding code. They are written for
clarity rather than scale, and the tests validate the Spark jobs against them. A ``-- uses: a, b``
line declares dependencies on other statements, which are read as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_LIBRARY_ROOT = Path(__file__).parent


@cache
def statement_files(root: Path = _LIBRARY_ROOT) -> dict[str, Path]:
    """Return the paths of all SQL files under ``root``, keyed by statement name."""
    return {path.stem: path for path in sorted(root.rglob("*.sql"))}


def build_statement(name: str, root: Path = _LIBRARY_ROOT) -> str:
    """Build a standalone query over the input tables, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files(root)[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
