"""Calendar features for ``timestamp_ntz`` columns, independent of session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainlane.functions.names import column, sql_array

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Rush hours as inclusive (first, last) hour ranges, so 19:59 still counts.
MORNING_RUSH, EVENING_RUSH = (7, 9), (16, 19)

TIME_PARTS = {"hour": F.hour, "day": F.dayofmonth, "month": F.month, "year": F.year}


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    timestamp = column(timestamp)
    return _start_of_day(timestamp) + F.hour(timestamp) * F.expr("INTERVAL 1 HOUR")


def round_to_hour(timestamp: Column | str) -> Column:
    """Round a timestamp to the nearest hour. Ties round to the even hour."""
    timestamp = column(timestamp)
    midnight = _start_of_day(timestamp)
    hours = (timestamp - midnight).cast("decimal(11,6)").cast("double") / 3600
    return midnight + F.rint(hours).cast("int") * F.expr("INTERVAL 1 HOUR")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return _name_at_index(DAY_NAMES, F.weekday(column(timestamp)))


def is_weekend(timestamp: Column | str) -> Column:
    """Return true on Saturday and Sunday."""
    return F.weekday(column(timestamp)) >= 5


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(column(timestamp))


def is_rush_hour(timestamp: Column | str) -> Column:
    """Return true during the morning and evening rush hours."""
    hour = hour_of_day(timestamp)
    return hour.between(*MORNING_RUSH) | hour.between(*EVENING_RUSH)


def season(timestamp: Column | str) -> Column:
    """Return the meteorological season in the Northern Hemisphere."""
    return _name_at_index(SEASONS, (F.month(column(timestamp)) % 12 / 3).cast("int"))


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring_index(column(timestamp).cast("date").cast("string"), "-", 2)


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the four calendar columns of the gold table, for ``DataFrame.withColumns``."""
    timestamp = column(timestamp)
    return {
        "day_of_week": day_of_week(timestamp),
        "is_weekend": is_weekend(timestamp),
        "hour": hour_of_day(timestamp),
        "is_rush_hour": is_rush_hour(timestamp).cast("int"),
    }


def _start_of_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def _name_at_index(names: tuple[str, ...], index: Column) -> Column:
    return F.get(F.expr(sql_array(names)), index)
