"""Reference DuckDB SQL for each query, written independently of its Spark implementation.

`sql/<query>.sql` references tables by name and may also use the views in `sql/views`, such as
`decoded_messages`. Tests compare each query's output with that of its reference statement.
"""

import re
from importlib.resources import files

_SQL = files(__package__) / "sql"


def _read_all(directory) -> dict[str, str]:
    scripts = (entry for entry in directory.iterdir() if entry.name.endswith(".sql"))
    return {
        s.name.removesuffix(".sql"): s.read_text(encoding="utf-8").strip()
        for s in scripts
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return a statement's transitive view dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\w+", sql):
        if name in views:
            dependencies += [*_resolve_view_dependencies(views[name], views), name]
    return list(dict.fromkeys(dependencies))


def all_statements() -> dict[str, str]:
    """Return the reference statements by query name, with required views inlined as CTEs."""
    views = _read_all(_SQL / "views")
    statements = {}
    for name, sql in sorted(_read_all(_SQL).items()):
        dependencies = _resolve_view_dependencies(sql, views)
        ctes = ",\n".join(
            f"{view} AS MATERIALIZED (\n{views[view]}\n)" for view in dependencies
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    return statements
