"""Access to the reference SQL of the jobs."""

from __future__ import annotations

from .reference_sql import REFERENCE_SQL


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw extracts registered as views under their names."""
    return dict(REFERENCE_SQL)
