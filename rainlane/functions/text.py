"""Expressions for normalizing and matching strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainlane.functions.names import column, sql_array, sql_text

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Matches zero or more of the same whitespace characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Strings that represent a missing value. They are matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches one quoted or unquoted CSV field and its trailing comma.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Maps the JVM's output for initial letters with special casing rules to their correct title case.
_TITLE_CASE_OVERRIDES = {
    "I\N{COMBINING DOT ABOVE}": "İ",
    **{
        letter: letter.title()
        for letter in map(chr, range(0xFC00))
        if len(letter.title()) > 1
    },
}


def trim_text(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only spaces."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(trim_text(text), F.lit(""))


def title_case(text: Column | str) -> Column:
    """Title-case each sequence of letters: ``wET-icy`` becomes ``Wet-Icy``.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each
    sequence. The result is the same whether the session uses ICU or JVM case mappings.
    """
    text = column(text)
    dot = "\N{COMBINING DOT ABOVE}"
    spaced = F.initcap(F.regexp_replace(text, rf"\p{{L}}++|{dot}", " $0"))
    pairs = ", ".join(
        sql_array([f" {old}", f" {new}"]) for old, new in _TITLE_CASE_OVERRIDES.items()
    )
    corrected = F.aggregate(
        F.expr(f"array({pairs})"),
        spaced,
        lambda acc, pair: F.replace(acc, pair[0], pair[1]),
    )
    is_ascii = F.octet_length(text) == F.length(text)
    title_cased = F.regexp_replace(
        F.when(is_ascii, spaced).otherwise(corrected), rf" (?=[\p{{L}}{dot}])", ""
    )
    return F.when(text.rlike(r"\A[A-Z][a-z]*+\z"), text).otherwise(title_cased)


def map_values(
    text: Column | str, mapping: Mapping[str, str], default: str | None
) -> Column:
    """Look up the trimmed string case-sensitively; null and unmapped values return ``default``."""
    entries = ", ".join(sql_text(item) for pair in mapping.items() for item in pair)
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), trim_text(text)), F.lit(default)
    )


def is_in_ignore_case(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the string is in ``values``, ignoring case and surrounding whitespace."""
    choices = "|".join(re.escape(value) for value in values)
    return column(text).rlike(
        rf"(?i)\A{PADDING_PATTERN}(?:{choices}){PADDING_PATTERN}\z"
    )


def is_digits(text: Column | str) -> Column:
    """Check whether the untrimmed string consists only of ASCII digits."""
    return column(text).rlike(r"\A[0-9]++\z")
