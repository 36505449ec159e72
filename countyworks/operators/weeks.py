"""Daily time series packed by calendar week: each row has a ``week_start`` and seven-element arrays, Monday first.

Joins and windows over this layout shuffle one seventh as many rows as they would at daily grain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    when,
    zip_with,
)

WEEKDAYS = range(7)


def map_weekdays(array_col: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, which may be an aggregate, to each weekday's element and return the results as an array."""
    return array(*(func(col(array_col)[weekday]) for weekday in WEEKDAYS))


def week_over_week_diff(array_col: str, key_col: str) -> Column:
    """Return each day's value minus the value exactly seven days earlier, or null if either is missing."""
    by_week = Window.partitionBy(key_col).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(by_week)) == len(
        WEEKDAYS
    )
    return zip_with(
        array_col,
        when(is_consecutive, lag(array_col).over(by_week)),
        lambda curr, prev: curr - prev,
    )


def explode_days(weeks: DataFrame, *array_cols: str) -> DataFrame:
    """Explode weekly arrays into one row per ``date``, dropping days where the first array's element is null."""
    weekday = col("_weekday")
    return (
        weeks.withColumn("_weekday", explode(lit(list(WEEKDAYS))))
        .withColumns(
            {
                "date": date_add("week_start", weekday),
                **{name: col(name)[weekday] for name in array_cols},
            }
        )
        .filter(col(array_cols[0]).isNotNull())
        .drop("week_start", "_weekday")
    )
