"""Reference queries in DuckDB SQL, over views named after the input tables.

Each file is named after the query it implements. They serve as readable specifications and as cross-checks in tests.
An ``@name`` directive at the start of a line expands to the common table expressions in ``_name.sql``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^@(\w+)", lambda match: load_statement(f"_{match[1]}").rstrip(), sql
    )


def list_sql_queries() -> list[str]:
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )
