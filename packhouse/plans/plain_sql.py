"""Reference DuckDB SQL queries, used to independently validate the Spark jobs.

Each file in ``sql/`` is one SELECT over the input tables. A ``{name}`` placeholder inlines another file as a
subquery. ``{name with one as other}`` also replaces that file's references to ``one`` with ``other``, recursively.
"""

import re
from importlib.resources import files


def build_sql_statement(name: str, /, **substitutions: str) -> str:
    """Build the SQL statement for the named query, recursively expanding its placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{build_sql_statement(match[1], **substitutions, **({match[2]: match[3]} if match[2] else {}))})"

    template = (
        files(__package__)
        .joinpath("sql", f"{substitutions.get(name, name)}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{([a-z_]+)(?: with ([a-z_]+) as ([a-z_]+))?\}", expand_placeholder, template
    )
