"""Array and calendar row generators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import month_date


def bridge(df: DataFrame, parent: str, array: str, parent_as: str, element_as: str,
           element_type: str = "bigint") -> DataFrame:
    """One row per array element; an empty, NULL or missing array gives no row.

    Elements are cast strictly, so a non-numeric id fails instead of vanishing.
    """
    return df.select(
        F.col(parent).alias(parent_as),
        F.explode(F.col(array)).alias("_element"),
    ).select(parent_as, F.col("_element").cast(element_type).alias(element_as))


def months_between_inclusive(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start``'s month to ``end``'s month.

    Empty when ``start`` is after ``end`` (``sequence`` would raise instead).
    """
    return F.when(
        start <= end,
        F.sequence(month_date(start), month_date(end), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def spread_months(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """One row per calendar month a period touches, both ends included."""
    return df.withColumn(out, F.explode(months_between_inclusive(F.col(start), F.col(end))))
