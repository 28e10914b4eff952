"""Reference SQL implementations of the jobs.

Each package's ``sql`` folder contains a DuckDB statement for every job that can be expressed in
SQL. The statements favour clarity over performance, and tests compare job output against them.
A ``{{name}}`` placeholder includes another statement as a subquery.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_placeholders(path.read_text(encoding="utf-8"))
    raise KeyError(f"No SQL statement is named {name!r}")


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
