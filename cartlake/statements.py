"""Plain SQL statements of what the queries return, in DuckDB's dialect. The tests compare the two.

A statement lies in the `sql` folder of its query's package. It reads the input tables, and other
statements, by their names.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Whether there is a statement of this name."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """The named statement as one query over the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Put the statements that a SELECT reads, directly or not, in front of it."""
    needed: dict[str, str] = {}

    def include(text: str) -> None:
        for name in _RELATION.findall(text):
            if name in _SQL_FILES and name not in needed:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                include(body)
                needed[name] = f"{name} AS (\n{body})"

    include(query)
    return f"WITH {', '.join(needed.values())}\n{query}" if needed else query
