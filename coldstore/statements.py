"""Reference SQL statements that define the expected output of the jobs.

Each job whose output can be expressed in SQL has a `.sql` file of the same name next to its code.
The files target DuckDB and favor clarity over scalability: they document the output, and the tests
compare the Spark jobs against them. `${name}` includes another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding `${name}` includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: statement(match[1]), sql)
