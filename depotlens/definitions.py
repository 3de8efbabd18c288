"""Reference SQL definitions of job results, in the DuckDB dialect.

A ``<name>.sql`` file next to a job defines its expected result over the source tables. It is not
written to scale; tests compare the Spark job's output against it. A ``-- uses: a, b`` line makes
the named statements available as CTEs.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep for line in _USES_PATTERN.findall(statement) for dep in line.split(", ")
    ]
    chains = (
        [*_resolve_dependencies(_load_statements()[dep]), dep] for dep in direct_deps
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))


def inline_dependencies(statement: str, name: str = "defined") -> str:
    """Return the statement with all its dependencies inlined as CTEs."""
    statements = {
        dep: _load_statements()[dep] for dep in _resolve_dependencies(statement)
    } | {name: statement}
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def sql_definition(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained SQL statement."""
    return inline_dependencies(_load_statements()[name], name)
