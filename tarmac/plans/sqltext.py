"""Pieces of DuckDB SQL that state what the plans compute, for checking them.

DuckDB differs from Spark in a few places, so the checks spell the Spark
behaviour out: a rounded mean of whole numbers is computed exactly from its
integer sum (Spark rounds the decimal value half away from zero), division
is forced to double, and weekdays are shifted to 1 = Sunday.
"""

from __future__ import annotations


def mean2(col: str) -> str:
    """Mean of a whole-number column rounded half away from zero to 2 decimals, exactly."""
    s = f"CAST(sum({col}) AS HUGEINT)"
    return (
        f"(CAST(sign({s}) AS DOUBLE) * CAST((200 * abs({s}) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 + 0.0)"
    )


def rate2(flag: str) -> str:
    """Percentage of rows with ``flag`` = 1, rounded to 2 decimals, in Spark's order of operations."""
    return f"round(CAST(sum({flag}) AS DOUBLE) / count(*) * 100, 2)"
