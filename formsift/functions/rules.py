"""Ordered rule chains: the first matching rule gives reason and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: list[tuple[Column, str, int | None]], default: str | None = None,
                default_status: int | None = None) -> tuple[Column, Column]:
    """``CASE WHEN`` chains for reason and status. Catalyst keeps the order,
    so precedence is exact; conditions must not be null (coalesce inputs)."""
    reason = status = None
    for cond, r, s in rules:
        reason = F.when(cond, F.lit(r)) if reason is None else reason.when(cond, F.lit(r))
        status = F.when(cond, F.lit(s)) if status is None else status.when(cond, F.lit(s))
    reason = reason.otherwise(F.lit(default))
    status = status.otherwise(F.lit(default_status))
    return reason, status.cast("int")
