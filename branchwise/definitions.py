"""Reference SQL definitions of the queries.

Each ``<name>.sql`` file is stored next to the code it describes and runs on DuckDB, over views
named after the extracts. The SQL favours clarity over performance; the tests use it to verify the
Spark results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    """Return the SQL definition names. Estimates and models have no exact result to define."""
    return set(_files())


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, inlining each ``$other`` placeholder's SQL file as a subquery."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
