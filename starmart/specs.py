"""Reference SQL queries that define each job's expected output.

Each `.sql` file is stored next to its job and written for DuckDB, independently of the Spark code.
The tests run both and compare the rows. A first-line directive such as `-- uses: a, b` makes
`a.sql` and `b.sql` available to the query as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def spec_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_spec_sql(name: str) -> str:
    """Load a spec as a single query over the source tables, inlining its dependencies as CTEs."""
    sql = spec_files()[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        dep.strip() for dep in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{dep} AS ({load_spec_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM ({body})"
