"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and inside whole-stage code generation; none needs a Python worker.
Money stays exact: products and sums are decimals cast back to the declared
``decimal(10,2)`` with ``try_cast``, which yields NULL instead of failing on
overflow whatever the session's ANSI setting is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = dt.datetime(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- derived columns


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact quantity times unit price as money; NULL if a part is NULL or it overflows."""
    return (col(quantity).cast("decimal(10,0)") * col(unit_price)).try_cast(MONEY)


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """The same product without money's limit, for sums that must miss no line."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def shift_span_micros(start: str | Column = "start_time", end: str | Column = "end_time", wrap: bool = False) -> Column:
    """End minus start of a shift in microseconds; with ``wrap`` an end before
    the start is taken to fall on the next day."""
    span = col(end) - col(start)
    if wrap:
        span = F.when(col(end) < col(start), span + F.lit(MICROS_PER_DAY)).otherwise(span)
    return span


def hours_from_micros(span: Column) -> Column:
    """Microseconds as hours rounded half away from zero to two places, as
    decimal(4,2). Integer arithmetic keeps the rounding exact."""
    half = F.lit(MICROS_PER_HOUR // 200)
    unit = F.lit(MICROS_PER_HOUR // 100)
    hundredths = F.when(span >= 0, F.floor((span + half) / unit)).otherwise(-F.floor((-span + half) / unit))
    return (hundredths.cast("decimal(12,0)") / F.lit(100)).try_cast("decimal(4,2)")


def signed_hours(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Hours worked as stored by the shift table: not wrapped at midnight."""
    return hours_from_micros(shift_span_micros(start, end, wrap=False))


def wrapped_hours(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Hours worked with an overnight shift counted past midnight."""
    return hours_from_micros(shift_span_micros(start, end, wrap=True))


# ---------------------------------------------------------------- time


def ntz(value: dt.datetime) -> Column:
    """A zoneless timestamp literal. Built from text, so neither the Python
    process's nor the session's time zone can shift its wall-clock value."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), col(ts))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, ntz(EPOCH))


def day_start(date: str | Column) -> Column:
    """Midnight of a date as a zoneless timestamp."""
    return col(date).cast("timestamp_ntz")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def quarter_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the calendar quarter of ``as_of`` and of the next one."""
    first_month = 3 * ((as_of.month - 1) // 3) + 1
    lo = dt.datetime(as_of.year, first_month, 1)
    hi = dt.datetime(as_of.year + (first_month == 10), 1 if first_month == 10 else first_month + 3, 1)
    return lo, hi


def in_quarter_of(ts: str | Column, as_of: dt.date) -> Column:
    """Half-open range test that a Parquet scan can use, unlike year()/quarter()."""
    lo, hi = quarter_bounds(as_of)
    return (col(ts) >= ntz(lo)) & (col(ts) < ntz(hi))


def quarter_start(ts: str | Column) -> Column:
    """First day of the calendar quarter of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "quarter")


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(date), F.weekday(col(date)))


# ---------------------------------------------------------------- text


def trimmed_length(text: str | Column) -> Column:
    """Length in Unicode code points after removing trailing spaces, the way a
    ``varchar(n)`` limit counts it."""
    return F.char_length(F.rtrim(col(text)))


SALARY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_money_text(text: str | Column, pattern: str = SALARY_TEXT) -> Column:
    """Money written as an optional minus, digits and up to two decimals; NULL otherwise."""
    return F.when(col(text).rlike(pattern), col(text).try_cast(MONEY))


def parse_iso_date(text: str | Column) -> Column:
    """A real calendar date written YYYY-MM-DD; NULL otherwise."""
    return F.when(col(text).rlike(ISO_DATE_TEXT), F.try_to_date(col(text), "yyyy-MM-dd"))


def first_reason(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule whose condition is TRUE, else NULL.

    A NULL condition counts as not failing, like a SQL check constraint."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
