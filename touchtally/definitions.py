"""Reference SQL for the named queries, stored in the ``sql`` directory next to each implementation.

The definitions are straightforward DuckDB SQL, use the default analysis date and are not optimised
for scale. They specify each query's expected output, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str, **replacements: str) -> str:
    """Return a query's expanded SQL, which reads from views named after the input tables."""
    return expand_sql(_SQL_FILES[name].read_text(), **replacements)


def expand_sql(sql: str, **replacements: str) -> str:
    """Expand each ``{{name}}`` into a subquery, using its replacement SQL if given, otherwise its definition."""

    def render_subquery(match: re.Match) -> str:
        return f"(\n{replacements.get(match[1]) or load_definition(match[1], **replacements)}\n)"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, sql)
