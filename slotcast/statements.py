"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps its statements in its ``sql`` folder. They read a dataset's tables by name and are written for
clarity, not for scale. Tests validate the Spark jobs against them. ``{{name}}`` expands to another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
