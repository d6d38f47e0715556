"""Lenient, zone-free parsing of raw text fields into typed columns.

All functions return Column expressions built from Spark's own functions, so
they run inside whole-stage codegen and never raise on bad text: a value that
does not parse becomes NULL. None of them depends on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.config import ALLOWED_LOCATIONS, MISSING_TOKENS

# Day-first reading time: day and month with one or two digits, a four-digit
# year, a space, hour with one or two digits, a colon and two minute digits.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})\z"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point then digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"


def is_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text is NULL or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(list(tokens))


def present(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text itself, or NULL when it is a missing value."""
    return F.when(~is_missing(c, tokens), c)


def parse_day_first(c: Column) -> Column:
    """Parse ``d-M-yyyy H:mm`` text into TIMESTAMP_NTZ; anything else is NULL.

    Impossible dates (31-02, day 0, month 13, 29-02 outside leap years) and
    hours above 23 give NULL, as the cast refuses them. The value is
    wall-clock time, so times inside daylight-saving gaps stay as written.
    No missing-value token matches the pattern, so none needs a separate check.
    The text is matched once per row and then cut at its signs into year-first text, which Spark casts.
    """
    year_and_time = F.substring_index(c, "-", -1)
    month = F.substring_index(F.substring_index(c, "-", 2), "-", -1)
    date = F.concat_ws("-", F.substring(year_and_time, 1, 4), month, F.substring_index(c, "-", 1))
    ts = F.concat(date, F.substring(year_and_time, 5, 6), F.lit(":00")).try_cast("timestamp_ntz")
    return F.when(c.rlike(DAY_FIRST_PATTERN), ts)


# Notations of a reading time, tried in this order.
TIME_NOTATIONS = ("d-M-yyyy H:mm", "d-M-yyyy H:mm:ss", "yyyy-M-d H:mm", "yyyy-M-d H:mm:ss")
_TIME_FIELDS = {"yyyy": r"\d{4}", "M": r"\d{1,2}", "d": r"\d{1,2}", "H": r"\d{1,2}", "mm": r"\d{2}", "ss": r"[0-5]\d"}


def parse_time(c: Column, notations: Sequence[str]) -> Column:
    """Parse text in the first notation that fits it into TIMESTAMP_NTZ; NULL where none does.

    A notation names the fields yyyy, M, d, H, mm and, if wanted, ss, with any signs between them.
    How a text parses depends on nothing but the list, so mixed notations need no order of rows.
    """
    parts = F.split(c, r"\D")

    def read(notation: str) -> Column:
        fields = re.findall(r"[A-Za-z]+", notation)
        pattern = "".join(_TIME_FIELDS.get(x) or re.escape(x) for x in re.findall(r"[A-Za-z]+|[^A-Za-z]", notation))
        value = {f: parts.getItem(i).try_cast("int") for i, f in enumerate(fields)}
        time = F.try_make_timestamp_ntz(*[value[f] for f in ("yyyy", "M", "d", "H", "mm")], value.get("ss", F.lit(0)))
        return F.when(c.rlike(rf"^{pattern}\z"), time)

    return F.coalesce(*[read(n) for n in notations])


def parse_temperature(c: Column) -> Column:
    """Parse temperature text into DOUBLE.

    Accepts plain decimal numbers with an optional exponent and the words
    inf/infinity (any case, optional sign). NaN, missing tokens, decimal
    commas, type suffixes (30d), hexadecimal and words give NULL, never NaN:
    neither pattern admits them. Surrounding white space is ignored.
    """
    text = F.trim(c)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    infinity = F.when(
        text.rlike(INFINITY_PATTERN),
        F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
    )
    return F.coalesce(number, infinity)


def normalize_location(c: Column, allowed: Iterable[str] = ALLOWED_LOCATIONS) -> Column:
    """Keep the location only when it is exactly one of the allowed values."""
    return F.when(c.isin(list(allowed)), c)
