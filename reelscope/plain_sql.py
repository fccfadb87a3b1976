"""Reference DuckDB SQL statements used to validate the results of the Spark jobs.

Each is stored in the ``sql`` directory of the package containing the Spark code. A ``${name}``
placeholder expands to the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
