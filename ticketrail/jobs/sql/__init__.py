"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify job results.

Each file contains one SELECT and is named after its result. It may read the warehouse tables and reference other
files' results by name. The queries favor readability over performance, for example by using inequality joins.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("ticketrail.jobs") / "sql", files("ticketrail.streaming") / "sql")


def load_definitions() -> dict[str, str]:
    """Load the query from each SQL file, keyed by file name without the extension."""
    sql_files = [
        sql_file
        for sql_dir in _SQL_DIRS
        for sql_file in sql_dir.iterdir()
        if sql_file.name.endswith(".sql")
    ]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def resolve_dependencies(query: str, definitions: dict[str, str]) -> list[str]:
    """Return the names of the query's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in dict.fromkeys(re.findall(r"(?:FROM|JOIN) (\w+)", query))
        if name in definitions
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*resolve_dependencies(definitions[dep], definitions), dep)
        )
    )


def inline_definitions(query: str) -> str:
    """Inline the query's dependencies as CTEs, so that it depends only on the warehouse tables."""
    definitions = load_definitions()
    ctes = [
        f"{name} AS MATERIALIZED (\n{definitions[name]})"
        for name in resolve_dependencies(query, definitions)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for the named result."""
    return inline_definitions(load_definitions()[name])
