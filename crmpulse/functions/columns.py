"""Column expressions shared by every layer.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar functions assume the session time zone is UTC
(:func:`crmpulse.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MONEY = "decimal(20,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; any other text is kept as is."""
    return F.nullif(col(c), F.lit(""))


def typed(c: str | Column, dtype: str) -> Column:
    """Blank becomes NULL, then a strict cast.

    Spark runs with ANSI casts, so text that is neither blank nor a valid
    value raises instead of being hidden as NULL.  Booleans accept
    ``true``/``false``; ISO-8601 timestamps keep their offset.
    """
    return blank_to_null(c).cast(dtype)


def ts(c: str | Column) -> Column:
    return typed(c, "timestamp")


def money(c: str | Column) -> Column:
    return typed(c, MONEY)


def flag(c: str | Column) -> Column:
    """Boolean text, NULL becoming false."""
    return F.coalesce(typed(c, "boolean"), F.lit(False))


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds given as a JSON number (or its text) to a timestamp."""
    return F.timestamp_millis(typed(c, "bigint"))


def month_start(c: str | Column) -> Column:
    """First instant of the UTC month, as a timestamp."""
    return F.date_trunc("month", col(c))


def year_start(c: str | Column) -> Column:
    """First instant of the UTC year, as a timestamp."""
    return F.date_trunc("year", col(c))


def month_date(c: str | Column) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def year_date(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "year")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is NULL or zero."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (negative when reversed)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_DAY))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0, never NULL, on empty input."""
    return F.count_if(cond)


def joined_name(first: str | Column, last: str | Column) -> Column:
    """First and last names joined by a space and trimmed; '' when both are NULL."""
    return F.trim(F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit(""))))


def first_digits(c: str | Column) -> Column:
    """First run of ASCII digits in the text, NULL when there is none."""
    return F.regexp_substr(col(c), F.lit("[0-9]+"))
