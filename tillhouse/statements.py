"""Reference SQL statements, in the DuckDB dialect, that define each query's expected result.

Each statement is stored in the ``sql`` folder of its query's package. It shares no code with the
Spark implementation, so it serves as an independent test. A ``{{name}}`` placeholder expands to
the common table expressions in ``sources/sql/name.sql``.
"""

import re
from importlib import resources


def load_statement(package: str, name: str) -> str:
    """Load statement ``name`` from a package such as ``"marts"`` and expand its placeholders."""
    template = (
        resources.files(f"tillhouse.{package}") / "sql" / f"{name}.sql"
    ).read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_statement("sources", match[1]).strip(),
        template,
    )
