"""Reference SQL statements that define the expected query results.

Each subpackage stores them in its ``sql`` folder, in the DuckDB dialect. They favor readability
over performance, and the tests compare Spark results against them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{{other}}`` include with that statement."""
    (sql_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]), sql_path.read_text(encoding="utf-8")
    )
