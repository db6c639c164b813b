"""Scalar column functions.

Parsing is strict on purpose: Spark's plain casts trim spaces and accept partial dates such as
``2026-9``, while extract values must match their format exactly. Each parser returns NULL for a
value that does not parse, so a load can count failures (``cast_failures``) before it stores
anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlake.schema import COST_TYPE, LEVEL_LABELS, LEVEL_NAMES

_INTEGER_RE = r"\A-?[0-9]+\z"
_DECIMAL_RE = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HASH_RE = r"\A[0-9a-f]{32}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: str | Column) -> Column:
    """Text to a 32-bit int; NULL unless the text is an optionally signed run of digits in range."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_RE), c.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Text to decimal(15,2), rounding extra fraction digits half up; NULL on bad text or overflow."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_RE), c.try_cast(COST_TYPE))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day to a date; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def label_level(c: str | Column) -> Column:
    """Severity or sensitivity label to its level 1-4; NULL for any other text, compared exactly."""
    c = _col(c)
    expr = None
    for label, level in LEVEL_LABELS.items():
        expr = (F.when(c == label, F.lit(level)) if expr is None else expr.when(c == label, F.lit(level)))
    return expr.cast("smallint")


def level_name(level: str | Column) -> Column:
    """Level 1-4 to its catalogue name; level 4 is always named ``Critica``."""
    level = _col(level)
    expr = None
    for lv, name in LEVEL_NAMES.items():
        expr = F.when(level == lv, F.lit(name)) if expr is None else expr.when(level == lv, F.lit(name))
    return expr


def is_valid_hash(c: str | Column) -> Column:
    """True when the text is exactly 32 lower-case hexadecimal digits."""
    return _col(c).rlike(_HASH_RE)


def trim_trailing_cr(c: str | Column) -> Column:
    """Drops one trailing carriage return, left by files with CRLF line endings."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; 0 on the same day."""
    return F.datediff(_col(end), _col(start)).cast("int")


def date_minus_year(d: str | Column) -> Column:
    """One calendar year earlier; 29 February falls back to 28 February."""
    return F.add_months(_col(d), -12)


def default_current_date(d) -> Column:
    """The given date, or today's date when it is NULL."""
    if d is None:
        return F.current_date()
    if not isinstance(d, Column):
        d = F.lit(d).cast("date")
    return F.coalesce(d, F.current_date())


def concat_ifnull(prefix: str, c: str | Column, default: str) -> Column:
    """``prefix`` followed by the text, or by ``default`` when the text is NULL."""
    return F.concat(F.lit(prefix), F.coalesce(_col(c), F.lit(default)))
