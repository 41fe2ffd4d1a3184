"""Scalar and aggregate column helpers.

Each helper exists because the plain Spark function means something slightly different
from what the reports need:

* ``int_mean``: the mean of whole numbers as a whole number, truncated toward zero
  (-1.5 gives -1). ``avg`` gives a double and ``floor`` rounds -1.5 to -2.
* ``trimmed_length``: string length without trailing blanks, in code points.
* ``in_year``: a calendar-year test written as a half-open date range, so that the
  predicate reaches the Parquet scan as ``PushedFilters``; ``year(d) = y`` would not.
* ``line_value``: quantity times unit price, in exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid_to value of the current version of a row in a history table.
CURRENT_VALID_TO = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)

MONEY = "decimal(18,2)"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(value: dt.datetime) -> Column:
    """A timestamp without time zone, the same whatever zone Python and the session use."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_current(valid_to: "str | Column" = "valid_to") -> Column:
    """True for the open-ended (current) version of a row."""
    return _col(valid_to) == moment(CURRENT_VALID_TO)


def in_year(date_col: "str | Column", year: int) -> Column:
    """``date_col`` falls in calendar ``year``, as a pushable range."""
    return in_years(date_col, year, year)


def in_years(date_col: "str | Column", first: int, last: int) -> Column:
    """``date_col`` falls in the calendar years ``first`` to ``last`` inclusive."""
    c = _col(date_col)
    return (c >= F.lit(dt.date(first, 1, 1))) & (c < F.lit(dt.date(last + 1, 1, 1)))


def in_year_ts(ts_col: "str | Column", year: int) -> Column:
    """A timestamp falls in calendar ``year``, as a pushable range."""
    c = _col(ts_col)
    lo = moment(dt.datetime(year, 1, 1))
    hi = moment(dt.datetime(year + 1, 1, 1))
    return (c >= lo) & (c < hi)


def int_mean_of(total: Column, n: Column) -> Column:
    """Integer mean truncated toward zero from an already summed total and count."""
    return F.when(n > 0, ((total - total % n) / n).cast("int"))


def days_between(start: "str | Column", end: "str | Column") -> Column:
    """Signed whole days from ``start`` to the calendar date of ``end``."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def int_mean(values: "str | Column") -> Column:
    """Aggregate: integer mean truncated toward zero; null when all values are null.

    The remainder is taken off before dividing, so the quotient is exact and truncates
    toward zero as integer division does.
    """
    v = _col(values).cast("bigint")
    return int_mean_of(F.sum(v), F.count(v))


def trimmed_length(s: "str | Column") -> Column:
    """Number of code points in ``s`` once trailing blanks are removed."""
    return F.char_length(F.rtrim(_col(s)))


def money(c: "str | Column") -> Column:
    return _col(c).cast(MONEY)


def line_value(quantity: "str | Column" = "quantity", unit_price: "str | Column" = "unit_price") -> Column:
    """quantity x unit_price as an exact decimal; null when either side is null."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price).cast(MONEY)
