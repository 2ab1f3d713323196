"""Reference DuckDB SQL for validating query results.

The files in ``sql`` favor obvious correctness over scalability. They read the input tables by
name and assume the UTC time zone. A ``-- with: a, b`` header on the first line includes other
files as CTEs with those names.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_HEADER = "-- with:"


def sql_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Inline any dependencies listed in the statement's header as CTEs."""
    if not sql.startswith(_DEPENDENCY_HEADER):
        return sql
    header, _, body = sql.partition("\n")
    dependencies = [
        name.strip() for name in header.removeprefix(_DEPENDENCY_HEADER).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
