"""Parsing of delivered event text into typed values.

All functions return Spark ``Column`` expressions, so they run inside whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that count as a missing value in delivered CSV files: the default
# missing-value markers of the pandas CSV reader, matched exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number: optional minus, digits, optional dot and digits.
_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional minus and digits.
_INTEGER_RE = r"^-?[0-9]+\z"
# ISO-like event times: date, space or T, clock, optional fraction of 1-6 digits,
# then optionally Z, " UTC" or a +HH:MM / -HH:MM offset.
_TIME_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.([0-9]{1,6}))?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?\z"
)

_WS = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The text itself, or null when it is a missing-value token. Other text is untouched."""
    c = _col(c)
    return F.when(~is_missing_text(c), c)


def parse_decimal(c: str | Column) -> Column:
    """Text with outer spaces removed, read as a double when it is a plain decimal."""
    t = F.trim(null_if_missing(c))
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """Text with outer spaces removed, read as a 64-bit integer; null otherwise or on overflow."""
    t = F.trim(null_if_missing(c))
    return F.when(t.rlike(_INTEGER_RE), t.try_cast("bigint"))


def parse_event_time(c: str | Column) -> Column:
    """Event time text to a UTC timestamp.

    Accepts ``YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}][Z| UTC|+HH:MM|-HH:MM]``; a missing zone
    means UTC and offsets are converted. The date and the clock must exist, anything
    else (a time alone, day-first dates, epoch numbers, words) gives null.

    The text is rewritten to ``YYYY-MM-DDTHH:MM:SS.ffffff+HH:MM`` by a chain of three
    replacements, each reading the previous result once, and then read by Spark's ISO
    cast, which rejects dates and clocks that do not exist. A linear chain keeps the
    cost per row fixed even when the optimizer copies the expression into a filter.
    """
    t = F.trim(null_if_missing(c))
    spread = F.regexp_replace(t, _TIME_RE, "$1T$2.$4000000|$5")
    utc = F.regexp_replace(spread, r"^(.{26})[0-9]*\|(Z| UTC)?$", "$1+00:00")
    canonical = F.regexp_replace(utc, r"^(.{26})[0-9]*\|", "$1")
    return F.when(t.rlike(_TIME_RE), canonical.try_cast("timestamp"))


def strip_unicode(c: str | Column) -> Column:
    """Removes outer white space, Unicode spaces and tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _WS, "")


def utc_instant(value) -> Column:
    """A timestamp literal for an instant given as ``datetime``, ``date`` or ISO text.

    Naive values are read as UTC. The literal is built from epoch microseconds, so it
    does not depend on the session time zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_date(value) -> _dt.date:
    """A ``date`` from ``date``, ``datetime`` or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])
