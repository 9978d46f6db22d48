"""Load the reference SQL definitions from each package's ``sql`` directory.

The definitions specify each job's expected output in DuckDB SQL, favoring clarity over
scalability. The tests compare every job against its definition.

A ``-- with: a, b of c`` header declares a file's dependencies: definition ``a``, and definition
``b`` evaluated with ``c`` in place of the raw events, exposed as ``b_of_c``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in dependency order."""
    base_name, _, source = name.partition(" of ")
    if source:
        wrapped_sql = (
            f"WITH raw_events AS (FROM {source}) FROM ({statement(base_name)})"
        )
        return {**_resolve_definitions(source), f"{base_name}_of_{source}": wrapped_sql}

    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions = {}
    for header in re.findall(r"^-- with: (.+)$", sql, re.MULTILINE):
        for dependency in header.split(", "):
            definitions |= _resolve_definitions(dependency)
    return {**definitions, name: sql}


def statement(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
