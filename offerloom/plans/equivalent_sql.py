"""Reference DuckDB SQL for each query, used to independently validate the Spark implementation.

Each ``.sql`` file is stored next to the code it validates. A file can depend on the results of others by declaring
them in a ``-- uses: name, name`` line.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"
_PACKAGES = ("plans", "jobs", "streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = (
        path
        for package in _PACKAGES
        for path in (Path(__file__).parents[1] / package).rglob("*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def names() -> list[str]:
    return sorted(_load_sql_files())


def steps(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, in topological order."""
    sql, ordered_steps = _load_sql_files()[name], {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                ordered_steps |= steps(dependency.strip())
    return ordered_steps | {name: sql}


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with one CTE per step."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
