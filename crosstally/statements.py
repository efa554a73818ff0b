"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder. They favor clarity over scalability, and the tests
validate the Spark jobs against them. A statement references input tables by their stored names, and the
result of another statement with a ``{name}`` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_statement_names() -> list[str]:
    """Return the names of all statements, covering both jobs and their shared intermediate steps."""
    return list(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a statement, recursively inlining its dependencies as subqueries."""
    return re.sub(
        r"\{([a-z]\w+)\}",
        lambda m: f"(\n{load_statement(m[1])})",
        _SQL_FILES[name].read_text("utf-8"),
    )
