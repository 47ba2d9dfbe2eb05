"""Reference DuckDB SQL that tests use to cross-check query results.

There is one file per statement, named for what it computes. A statement can reference the
dataset's tables and other statements by name.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named statement."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source not in ctes and has_statement(source):
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
