"""The calendar dimension: one row per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import CALENDAR_END, CALENDAR_START, date_key


def date_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``weekday`` is the day of the week as text, ``'0'`` for Sunday to ``'6'``
    for Saturday; Saturdays and Sundays are weekend days.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.dayofweek("date")
    return (
        spark.range(days)
        .select(d.alias("date"))
        .select(
            date_key("date").alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            (dow - 1).cast("string").alias("weekday"),
            dow.isin(1, 7).alias("is_weekend"),
            F.quarter("date").alias("quarter"),
        )
    )


def in_calendar(day, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """True for days the calendar holds; NULL days are outside it."""
    return day.isNotNull() & day.between(F.lit(start), F.lit(end))
