"""Reference SQL definitions of the expected query results.

Each package stores its definitions in its ``sql`` folder. They target DuckDB, favor clarity over
speed, and share no code with the Spark jobs; the tests compare the two. A definition reads the raw
tables and may reference other definitions by name after declaring them in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Load the named definition as a single statement that depends only on the raw tables."""
    return prepend_definitions(get_definition_files()[name].read_text(encoding="utf-8"))


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    files = get_definition_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                body = files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
