"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the `sql` folder next to its query. They are written for clarity rather than speed, share
no code with the Spark jobs, and provide the expected results in tests. A file declares its dependencies
on shared definitions with a line such as `-- uses: parsed_listings`; `-- uses: a AS b` substitutes the
definition `a` for the table `b` from that point on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition's transitive dependencies, keyed by alias, in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(_text(name)):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            dependencies |= _resolve_dependencies(dependency) | {
                alias or dependency: _text(dependency)
            }
    return dependencies


def list_definition_names() -> set[str]:
    """Return the names of all definitions, including shared ones."""
    return set(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Return a self-contained statement over the catalog's tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})" if ctes else _text(name)
