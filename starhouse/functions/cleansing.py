"""Column expressions that clean landed text and build display values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An id cell is valid only when it is one or more ASCII digits and nothing else. ``\A``
#: and ``\z`` anchor the whole text (``$`` would also accept a trailing newline).
DIGITS_PATTERN = r"\A[0-9]+\z"

#: A time cell is valid only as ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` (year 0001 to 9999).
TIME_TEXT_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c) -> Column:
    """The integer an all-digit text spells; 0 for anything else (signs, spaces, decimals,
    empty or NULL text, non-ASCII digits, values beyond 64 bits)."""
    text = _col(c)
    return F.coalesce(
        F.when(text.rlike(DIGITS_PATTERN), text.try_cast("long")),
        F.lit(0).cast("long"),
    )


def is_valid_id_text(c) -> Column:
    """True when ``digits_to_long`` keeps the value (false for NULL)."""
    text = _col(c)
    return F.coalesce(text.rlike(DIGITS_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def parse_time_text(c) -> Column:
    """A timestamp without time zone from strict ISO text; NULL when the text is not a real
    date and time of day in one of the two accepted shapes. A date alone is midnight."""
    text = _col(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_text(c) -> Column:
    """The calendar date of strict ISO time text, or NULL (see ``parse_time_text``)."""
    return parse_time_text(c).cast("date")


def blank_if_null(c) -> Column:
    """Text with NULL replaced by the empty string, as the staged load stores missing text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def full_name(first, last) -> Column:
    """First name, one space, last name, exactly as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def code_point_length(c) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(_col(c))
