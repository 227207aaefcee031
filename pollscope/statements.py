"""Reference implementations in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each statement lives in the ``sql`` folder next to the code it validates. It reads the exports as views of the same
name and declares its dependencies on other statements in a ``-- builds on: a, b`` line.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))}


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql``, keyed by name, in topological order."""
    dependencies = {}
    for line in re.findall(r"^-- builds on: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            statement = _FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(statement) | {name: statement}
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, producing a single query that reads only the exports."""
    ctes = ",\n".join(
        f"{name} AS (\n{statement})"
        for name, statement in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for the named result."""
    return name in _FILES


def get_statement(name: str) -> str:
    """Return the self-contained reference query for the named result."""
    return inline_dependencies(_FILES[name].read_text(encoding="utf-8"))
