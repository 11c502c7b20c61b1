"""DuckDB SQL reference implementations of the queries, using the dataset's table names.

A file may start with `-- uses: a, b` to declare dependencies on other files in this directory or
in `parts`, which are included as CTEs. A part named `x_of` is a template for any relation:
`x_of_y` resolves to that template with `y` substituted for `$source`.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement for query `name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = (path.name for path in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _read_sql(name)
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql


def _read_sql(name: str) -> str:
    for sql_dir in (files(__name__), files(__name__) / "parts"):
        if (sql_dir / f"{name}.sql").is_file():
            return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    template, _, source = name.partition("_of_")
    if not source:
        raise KeyError(f"there is no SQL for {name}")
    return _read_sql(f"{template}_of").replace("$source", source)
