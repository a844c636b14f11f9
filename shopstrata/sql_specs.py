"""Load the DuckDB ``.sql`` reference queries that specify each job's expected output.

Each file is stored next to its job and favours readability over performance; the tests compare
their results. A ``${other}`` placeholder expands to ``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_specs(*extra_folders: Path) -> dict[str, str]:
    """Return the expanded SQL from this package and ``extra_folders``, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    paths_by_name = {
        path.stem: path for folder in folders for path in folder.rglob("*.sql")
    }

    def expand_query(name: str) -> str:
        sql = paths_by_name[name].read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand_query(match[1])})", sql
        )

    return {name: expand_query(name) for name in paths_by_name}
