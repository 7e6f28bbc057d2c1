"""Column expressions shared by the operators.

Each function returns a ``Column`` built only from Spark built-ins, so every
expression stays inside whole-stage code generation and runs on the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay-cause columns in the order they are tested, with the label each one
# gives; a flight takes the first of these that is positive.
DELAY_CAUSES: tuple[tuple[str, str], ...] = (
    ("DELAY_DUE_CARRIER", "Carrier"),
    ("DELAY_DUE_WEATHER", "Weather"),
    ("DELAY_DUE_NAS", "NAS"),
    ("DELAY_DUE_SECURITY", "Security"),
    ("DELAY_DUE_LATE_AIRCRAFT", "Late Aircraft"),
)
NO_DELAY = "No Delay"

# Minutes of departure delay above which a flight counts as delayed.
DELAY_LIMIT_MIN = 15


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exceeds(c: str | Column, limit: float = DELAY_LIMIT_MIN) -> Column:
    """1 when the value is strictly above ``limit``, else 0 (NULL gives 0)."""
    return F.when(col_of(c) > F.lit(limit), F.lit(1)).otherwise(F.lit(0)).cast("int")


def first_positive(rules: Sequence[tuple[str, str]] = DELAY_CAUSES, default: str = NO_DELAY) -> Column:
    """Label of the first column in ``rules`` whose value is > 0.

    The first positive column wins, not the largest; NULL is never positive.
    """
    expr = None
    for column, label in rules:
        cond = F.col(column) > F.lit(0)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def hhmm_hour(c: str | Column) -> Column:
    """Hour of an ``hhmm`` clock time, truncated toward zero (2400 gives 24)."""
    return (col_of(c) / F.lit(100)).try_cast("int")


def width_band(c: str | Column, width: float = 500.0, offset: float = 1.0) -> Column:
    """``(value - offset) / width`` truncated toward zero.

    With the defaults, distances 0 to 500 give band 0 and 501 gives band 1;
    truncation (not floor) keeps distance 0 out of band -1.
    """
    return ((col_of(c) - F.lit(offset)) / F.lit(width)).try_cast("int")


def key_text(cols: Iterable[str | Column], sep: str = "|") -> Column:
    """Join columns as text with ``sep``; a NULL contributes an empty string.

    Dates render as ``yyyy-MM-dd`` and integers as plain decimal digits.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Stable bucket in ``[0, buckets)`` from the md5 digest of ``'<seed>:' + key``.

    The first eight hex digits of the lower-case digest are read as an
    unsigned number. The value depends only on the key, so it is the same
    on every partitioning and every engine that implements md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col_of(c), scale)


def mean2(c: str | Column) -> Column:
    """Mean rounded half away from zero to two decimals."""
    return round_half_away(F.avg(col_of(c)), 2)


def rate_pct(flag: str | Column) -> Column:
    """Percentage of rows whose 0/1 flag is 1, rounded to two decimals.

    Computed as ``(flagged / rows) * 100`` in double precision, in that order.
    """
    flagged = F.sum(col_of(flag)).cast("double")
    return round_half_away(flagged / F.count(F.lit(1)).cast("double") * F.lit(100.0), 2)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, or 0.0 when the denominator is 0."""
    return F.when(den == F.lit(0), F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def clock_minute(date: str | Column, hhmm: str | Column) -> Column:
    """Minutes from 1970-01-01 to an ``hhmm`` clock time on ``date``; 2400 is the following midnight."""
    time = col_of(hhmm).cast("bigint")
    return F.unix_date(col_of(date)) * F.lit(1440) + F.floor(time / F.lit(100)) * F.lit(60) + time % F.lit(100)
