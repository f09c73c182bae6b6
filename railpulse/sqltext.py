"""Assembling reference SQL texts from common table expressions."""

from __future__ import annotations


def with_ctes(ctes: list[str], body: str) -> str:
    """``WITH cte1, cte2, ... body``; each CTE text is ``name AS (...)`` (possibly several, comma-joined)."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
