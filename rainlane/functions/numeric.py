"""Expressions for numeric parsing, range checks and type inference."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.functions.text import PADDING_PATTERN, is_in_ignore_case, trim_text

Bound = Column | float | None

_DECIMAL_PATTERN = rf"\A{PADDING_PATTERN}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{PADDING_PATTERN}\z"
_INTEGER_PATTERN = rf"\A{PADDING_PATTERN}[+-]?\d{{1,18}}{PADDING_PATTERN}\z"

# Candidate types for inference, narrowest first, each with its bit in ``compatible_type_mask``.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_double(text: Column | str) -> Column:
    """Parse a string in decimal or scientific notation as a double, overflowing to infinity.

    Any other string returns null. A plain cast would also accept ``12d``, ``0x1p3`` and ``NaN``.
    """
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), trim_text(text).cast("double"))


def coerce_numeric(text: Column | str) -> Column:
    """Parse a decimal string as a finite double; invalid input returns null."""
    return finite_or_null(parse_double(text))


def double_to_bigint(value: Column | str) -> Column:
    """Cast a double to bigint if it is an integer small enough to be exact, else return null."""
    value = column(value)
    return F.when(
        (F.abs(value) < 2.0**53) & (value == F.rint(value)), value.cast("bigint")
    )


def parse_bigint(text: Column | str) -> Column:
    """Parse a decimal string as a bigint, or return null if it is not an in-range integer.

    Both ``7.0`` and ``70e-1`` parse as 7. The cast goes through a decimal, so long ids do not
    lose precision.
    """
    text = column(text)
    magnitude = F.abs(parse_double(text))
    truncated = trim_text(text).try_cast("decimal(38,19)").try_cast("bigint")
    integer_part = F.when(magnitude < 0.5, 0).when(magnitude < 1e19, truncated)
    significant_digits = F.btrim(
        F.regexp_replace(text, r"(?s)[eE].*|\D", ""), F.lit("0")
    )
    is_lossless = significant_digits == F.btrim(
        integer_part.cast("string"), F.lit("-0")
    )
    fast_path = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(r"\A\d{1,18}(?:\.0)?\z"), fast_path).when(
        is_lossless, integer_part
    )


def null_out_of_range(
    value: Column | str, low: Bound = None, high: Bound = None
) -> Column:
    """Replace values outside the inclusive bounds with null. A null bound is ignored."""
    value = column(value)
    return F.when((value < low) | (value > high), None).otherwise(value)


def clip_range(value: Column | str, low: Bound = None, high: Bound = None) -> Column:
    """Clamp values to the bounds. Null values stay null, and a null bound is ignored."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def compatible_type_mask(text: Column | str) -> Column:
    """Return a bitmask of the types a string can be parsed as, or null for null input.

    Aggregating with ``bit_and`` gives the types compatible with every value in a column; see
    ``narrowest_type``.
    """
    text = column(text)
    return (
        F.when(
            text.rlike(_INTEGER_PATTERN), _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
        )
        .when(F.abs(parse_double(text)) < math.inf, _TYPE_BITS["double"])
        .when(is_in_ignore_case(text, ["true", "false"]), _TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )


def narrowest_type(type_mask: Column | str) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask``, defaulting to ``string``."""
    candidates = [
        F.when(column(type_mask).bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
