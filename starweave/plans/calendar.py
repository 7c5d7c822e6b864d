"""The calendar dimension.

One row per day from the first to the last calendar day, keyed by days since
the first day, plus a sentinel row (key -1, 9999-12-31) for unknown dates.
The sentinel gets the same derived attributes as any other day.  Weekdays
are numbered from Sunday = 1, and weeks start on Sunday with 1 January in
week 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    UNKNOWN_DATE,
    UNKNOWN_DATE_KEY,
    day_name,
    month_name,
    week_of_year_us,
)


def build_dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar with its sentinel row; 1,097 rows for 1996 to 1998."""
    days = (end - start).days + 1
    span = spark.range(days).select(
        F.col("id").cast("int").alias("TimeKey"), F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
    )
    sentinel = spark.range(1).select(F.lit(UNKNOWN_DATE_KEY).cast("int").alias("TimeKey"), F.lit(UNKNOWN_DATE).alias("d"))
    d = F.col("d")
    return span.unionByName(sentinel).select(
        "TimeKey",
        d.cast("timestamp_ntz").alias("Date"),
        day_name(d).alias("Day"),
        F.dayofweek(d).cast("smallint").alias("DayOfWeek"),
        F.dayofmonth(d).cast("smallint").alias("DayOfMonth"),
        F.dayofyear(d).cast("smallint").alias("DayOfYear"),
        week_of_year_us(d).alias("WeekOfYear"),
        month_name(d).alias("Month"),
        F.month(d).cast("smallint").alias("MonthOfYear"),
        F.quarter(d).cast("smallint").alias("QuarterOfYear"),
        F.year(d).cast("int").alias("Year"),
    )
