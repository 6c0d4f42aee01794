"""Expressions that repair, parse and format timestamps without a time zone (``timestamp_ntz``).

Results do not depend on the session time zone, even for local times that fall in a daylight
saving time (DST) gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.functions.text import trim_text

# Inclusive range of valid years for a reading.
VALID_YEARS = (1678, 2261)

# Sentinel values that sensors emit when the time is unknown, mapped to their replacements.
PLACEHOLDER_TIMES = {"99:99": "00:00", "99:61": "00:01"}

# (pattern, replacement) pairs for strings whose first token has exactly two dashes. They fix
# month 00, day 00, a missing time of day, and trailing tokens such as "UTC".
_DATE_PART_PATTERN = "[^ -]*+"
_DASHED_DATE_REPAIRS = (
    (rf"\A({_DATE_PART_PATTERN})-00-({_DATE_PART_PATTERN})(?= |\z)", "$1-01-$2"),
    (rf"\A({_DATE_PART_PATTERN}-{_DATE_PART_PATTERN})-00(?= |\z)", "$1-01"),
    (
        rf"\A({_DATE_PART_PATTERN}-{_DATE_PART_PATTERN}-{_DATE_PART_PATTERN})\z",
        "$1 00:00",
    ),
    (
        rf"(?s)\A({_DATE_PART_PATTERN}-{_DATE_PART_PATTERN}-{_DATE_PART_PATTERN} [^ ]*+) .*",
        "$1",
    ),
)

# Fast path for strings that only need T and Z stripped. Nearly all rows match and skip the repairs.
_WELL_FORMED_PATTERN = r"\A(?!.*(?:-00|99:))[0-9/-]++[ T][0-9:APM]++Z?\z"

_TIME_24H_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_DASHED_DATETIME_PATTERN = rf"\A\d{{4}}-\d\d?-\d\d? {_TIME_24H_PATTERN}(?::[0-5]\d)?"
_HOUR_12H_PATTERN = r"(0?[1-9]|1[0-2])[AaPp][Mm]"

# (pattern, replacement) pairs that convert slash-separated timestamps to ISO format, preferring
# day-first or month-first order. Unmatched capture groups expand to an empty string.
_DAY_MONTH = r"(\d\d?)/(0?\d|1[0-2])"
_MONTH_DAY = r"(0?\d|1[0-2])/(\d\d?)"
_YEAR_TIME_PATTERN = rf"/(\d{{4}}) (?:({_TIME_24H_PATTERN})|{_HOUR_12H_PATTERN})\z"
_DAY_FIRST_REWRITE = (
    rf"\A(?:{_DAY_MONTH}|{_MONTH_DAY}){_YEAR_TIME_PATTERN}",
    "$5-$2$3-$1$4 $6$7",
)
_MONTH_FIRST_REWRITE = (
    rf"\A(?:{_MONTH_DAY}|{_DAY_MONTH}){_YEAR_TIME_PATTERN}",
    "$5-$1$4-$2$3 $6$7",
)

# Strict ISO format. Captures the local time and an optional UTC offset of at most 18 hours.
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
    r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)

# Lenient ISO format: allows unpadded fields, fractional seconds, or a date only. Captures the
# local time without its zone.
LENIENT_ISO_PATTERN = rf"(\d{{4}}-\d\d?-\d\d?(?:[ T]{_TIME_24H_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?)?)(?:Z| ?UTC|{_UTC_OFFSET_PATTERN})?"


def repair_timestamp_text(text: Column | str) -> Column:
    """Fix extra whitespace, placeholders, zero months or days and suffixes in timestamp strings."""
    text = column(text)
    repaired = trim_text(text)
    for placeholder, default_time in PLACEHOLDER_TIMES.items():
        repaired = F.replace(repaired, F.lit(placeholder), F.lit(default_time))
    repaired = F.regexp_replace(trim_text(_strip_iso_markers(repaired)), " {2,}", " ")
    for pattern, replacement in _DASHED_DATE_REPAIRS:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return F.when(text.rlike(_WELL_FORMED_PATTERN), _strip_iso_markers(text)).otherwise(
        repaired
    )


def parse_timestamp(
    text: Column | str,
    day_first: bool = True,
    year_range: tuple[int, int] = VALID_YEARS,
) -> Column:
    """Parse a repaired string as a timestamp; invalid dates and unknown formats return null.

    Supported formats are ``YYYY-M-D H:MM[:SS][+HH:MM]`` (converted to UTC), ``A/B/YYYY H:MM`` and
    ``A/B/YYYY hAM``. ``day_first`` controls whether A is the day when the date is ambiguous.
    ``text`` is referenced many times, so pass a precomputed column rather than a long expression.
    """
    text = column(text)
    slash_pattern, iso_replacement = (
        _DAY_FIRST_REWRITE if day_first else _MONTH_FIRST_REWRITE
    )
    has_offset = text.substr(-6, 1).isin("+", "-") & text.rlike(
        rf"{_DASHED_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    )
    local_text = (
        F.when(text.rlike(rf"{_DASHED_DATETIME_PATTERN}\z"), text)
        .when(
            text.rlike(slash_pattern),
            F.regexp_replace(text, slash_pattern, iso_replacement),
        )
        .when(has_offset, F.left(text, F.length(text) - 6))
    )
    shift_minutes = F.when(
        has_offset, -_parse_offset_minutes(text.substr(-6, 6))
    ).otherwise(_am_pm_offset_minutes(text))
    timestamp = local_text.try_cast("timestamp_ntz") + _minutes_interval(shift_minutes)
    text_from_year = F.substring_index(text, "/", -1)
    return F.when(_starts_with_year(text_from_year, year_range), timestamp)


def wall_clock(text: Column | str) -> Column:
    """Parse the local time of a trimmed, strict ISO string, ignoring its offset; else null."""
    text = column(text)
    local_text = F.nullif(
        F.regexp_extract(text, _ZONED_TIMESTAMP_PATTERN, 1), F.lit("")
    )
    return F.when(
        _starts_with_year(text, VALID_YEARS), local_text.try_cast("timestamp_ntz")
    )


def parse_lenient_local_time(text: Column | str) -> Column:
    """Parse the local time like ``wall_clock``, but accept any ``LENIENT_ISO_PATTERN`` match."""
    text = column(text)
    local_text = F.regexp_extract(text, rf"\A{LENIENT_ISO_PATTERN}\z", 1)
    return F.when(
        _starts_with_year(text, VALID_YEARS), local_text.try_cast("timestamp_ntz")
    )


def parse_local_time_with_format(text: Column | str, pattern: str) -> Column:
    """Parse a string with a Spark datetime ``pattern`` that has no zone; null if parsing fails."""
    return to_local_time(
        F.try_to_timestamp(F.concat(column(text), F.lit(" Z")), F.lit(f"{pattern} X"))
    )


def to_local_time(instant: Column | str, zone: str = "UTC") -> Column:
    """Convert a time-zone-aware timestamp to local time in ``zone``."""
    utc_time = _epoch() + F.unix_micros(column(instant)) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def offset_minutes(text: Column | str) -> Column:
    """Extract the signed UTC offset of a trimmed, strict ISO string: 0 for ``Z``, null if none."""
    offset = F.regexp_extract(column(text), _ZONED_TIMESTAMP_PATTERN, 2)
    return F.when(offset == "Z", 0).when(offset != "", _parse_offset_minutes(offset))


def to_utc(local_time: Column | str, offset: Column | str) -> Column:
    """Subtract a UTC offset in minutes from a local time; a null offset is treated as zero."""
    return column(local_time) - _minutes_interval(column(offset))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, so that quantiles can be computed."""
    return (column(timestamp) - _epoch()).cast("decimal(18,6)").cast("double")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz``; the inverse of ``epoch_seconds``."""
    return _epoch() + column(seconds).cast("decimal(18,6)").cast("interval second")


def format_timestamp(
    timestamp: Column | str, date_pattern: str, time_pattern: str
) -> Column:
    """Format a ``timestamp_ntz`` using separate Spark datetime patterns for the date and time.

    ``date_format`` would shift a time that falls in a DST gap of the session time zone, so the
    time of day is formatted on a fixed date with no DST transition.
    """
    timestamp = column(timestamp)
    date = timestamp.cast("date")
    time_of_day = F.expr("TIMESTAMP_NTZ '2001-01-20 00:00:00'") + (
        timestamp - date.cast("timestamp_ntz")
    )
    return F.concat(
        F.date_format(date, date_pattern), F.date_format(time_of_day, time_pattern)
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _strip_iso_markers(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("T"), F.lit(" ")), F.lit("Z"))


def _starts_with_year(text: Column, year_range: tuple[int, int]) -> Column:
    return text.substr(1, 4).between(*(f"{year:04d}" for year in year_range))


def _minutes_interval(minutes: Column) -> Column:
    return F.coalesce(minutes, F.lit(0)) * F.expr("INTERVAL 1 MINUTE")


def _am_pm_offset_minutes(text: Column) -> Column:
    """Return the minutes to add to convert 12-hour to 24-hour time: 12AM is 0, and 1PM is 13."""
    half_day_minutes = 12 * 60
    hour_12_shift = F.when(text.substr(-5, 3) == " 12", -half_day_minutes).otherwise(0)
    meridiem = text.substr(-2, 1)
    is_am = meridiem.isin("A", "a")
    is_pm = meridiem.isin("P", "p")
    return F.when(is_am, hour_12_shift).when(is_pm, hour_12_shift + half_day_minutes)


def _parse_offset_minutes(offset: Column) -> Column:
    minutes = offset.substr(2, 2).cast("int") * 60 + offset.substr(5, 2).cast("int")
    return F.when(offset.startswith("-"), -1).otherwise(1) * minutes
