"""Parsing raw report text into typed values with built-in expressions.

All functions return Columns, so typing stays inside whole-stage codegen.
They never raise on bad input: a value that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the four ASCII
# separator controls U+001C..U+001F, which Python's str.strip() also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Report time with a T or a space between date and time, second precision.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and CR included)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


# Letters other than the exponent's e: text with one of these is a number only
# when it spells an infinity (the cast also accepts d/f suffixes and
# hexadecimal, which are not decimal text).
_LETTERS = r"[A-DF-Za-df-z]"
# Unicode white space plus U+001C..U+001F as a Java regex class.
_WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_INTEGER_TEXT = rf"(?U)^{_WS_CLASS}*([+-]?[0-9]+){_WS_CLASS}*$"


def parse_double(col: Column) -> Column:
    """Decimal text (white space around it ignored, exponent allowed) as a double.

    Infinities are kept; null, empty or non-numeric text and NaN give null.
    The cast already ignores ASCII white space; only text it rejects is
    stripped of other Unicode white space and tried again.  A report has five such fields, so the expression is kept short: Java only
    compiles methods up to a fixed size, and runs longer ones many times slower.
    """
    value = F.coalesce(col.try_cast("double"), strip_ws(col).try_cast("double"))
    return F.when(~col.rlike(_LETTERS) | (F.abs(value) == F.lit(float("inf"))), value)


def is_integer_text(col: Column) -> Column:
    """True when the trimmed text is an optional sign and decimal digits; null-safe."""
    return F.coalesce(col.rlike(_INTEGER_TEXT), F.lit(False))


def parse_mmsi(col: Column) -> Column:
    """Vessel id text as a long; leading zeros ignored, anything else null."""
    return F.regexp_extract(col, _INTEGER_TEXT, 1).try_cast("long")


def parse_report_time(col: Column) -> Column:
    """Report time text as a UTC timestamp, or null.

    Accepts exactly ``yyyy-M-d'T'H:m:s`` or ``yyyy-M-d H:m:s``: four-digit
    year, one or two digits elsewhere, no fraction, zone or padding, and a
    real calendar date and time (year 0, second 60 and hour 24 are rejected;
    the cast checks the calendar).  The regular expression fixes the shape;
    an explicit zone makes the result UTC whatever the session time zone.
    """
    shaped = col.rlike(TIMESTAMP_PATTERN) & ~col.startswith("0000")
    return F.when(shaped, F.concat(col, F.lit("Z")).try_cast("timestamp"))


def month_folder(path: Column) -> Column:
    """The six-digit folder that holds a file (``.../<yyyymm>/<name>``), or null."""
    folder = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    return F.when(folder.rlike(r"^[0-9]{6}$"), folder)


def parent_folder(path: Column) -> Column:
    """The path segment just before the file name."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
