"""Reference DuckDB SQL for cross-checking query results on a second engine.

Each statement is stored in the `sql` folder of its query's package and reads the tables through
views of the same name. A `${other}` placeholder expands to that SQL file as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _sql_files()


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with placeholders expanded."""
    sql = _sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])}\n)", sql)
