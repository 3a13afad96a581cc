"""Reference SQL for each job, used both to document and to validate its result.

A job ``name`` has a ``name.sql`` file next to its module unless its result cannot be expressed in SQL.
The queries run on DuckDB against views named after the tables, and assume the job's default arguments.
They include the shared fragments in this folder through ``{{fragment}}`` placeholders.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expand_fragments(statement: str) -> str:
    """Recursively replace the placeholders in a statement with their shared SQL fragments."""

    def load_fragment(match: re.Match) -> str:
        return expand_fragments(
            Path(__file__).with_name(f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, statement).strip()


def get_expected_sql(job: Callable) -> str | None:
    """Return the reference query that produces the same rows as a job, or None if it has none."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return expand_fragments(path.read_text(encoding="utf-8")) if path.exists() else None
