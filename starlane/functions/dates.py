"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard labels for weekends and weekdays, in that order.
DAY_TYPE_LABELS = ("Fin de semana", "Día hábil")

SUNDAY, SATURDAY = 1, 7


def parse_timestamp_ntz(column: str, lenient: bool = False) -> Column:
    """Cast a string or timestamp to `timestamp_ntz`. If `lenient`, malformed values become null."""
    value = F.col(column)
    return value.try_cast("timestamp_ntz") if lenient else value.cast("timestamp_ntz")


def date_of(column: str) -> Column:
    """Return the date part of a timezone-naive timestamp."""
    return F.col(column).cast("date")


def month_label(column: str) -> Column:
    """Format the month as YYYY-MM, avoiding `date_format` because it uses the session time zone."""
    return F.substring_index(date_of(column).cast("string"), "-", 2)


def month_number(column: str) -> Column:
    """Return the months since January of year 0, for computing calendar-month differences."""
    return F.year(column) * 12 + F.month(column) - 1


def day_type(day_of_week: Column, labels: tuple[str, str] = DAY_TYPE_LABELS) -> Column:
    """Return the first label for Saturday and Sunday, and the second otherwise."""
    weekend_label, weekday_label = labels
    return F.when(day_of_week.isin(SUNDAY, SATURDAY), weekend_label).otherwise(
        weekday_label
    )
