"""Reference DuckDB queries used to verify the Spark jobs independently.

Each SQL file is named after its query, lives in the `sql` folder of that query's package, and reads the input
tables as views. A first line of `-- uses: a, b` declares dependencies, which are included as CTEs of those names.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def plain_sql(name: str) -> str:
    """Combine the named statement and its dependencies into a single query."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text('utf-8')})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    first_line = _SQL_FILES[name].read_text("utf-8").splitlines()[0]
    dependencies = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in dependencies
                    for cte in _resolve_dependencies(dep.strip())
                ),
                name,
            ]
        )
    )
