"""Numeric text cleaning and line values.

``safe_to_decimal`` is the master-data rule for numbers typed by people: delete
every character other than ASCII digits, minus and dot, then read what is left
as DECIMAL(38,10), giving NULL when it is malformed or too large.  The rule is
lossy on purpose (an accounting ``(45.00)`` becomes 45, ``1e5`` becomes 15);
``operators.items.cleanse_numeric`` reports how often that happens.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stockledger.schemas import CLEAN_DECIMAL, LINE_VALUE

# Characters the safe-to-decimal rule keeps.
NON_NUMERIC_PATTERN = "[^0-9.-]"

# Largest magnitude a DECIMAL(12,2) line value can hold.
LINE_VALUE_LIMIT = "9999999999.99"

# The rule as a SQL expression over a parameter ``s``, for SQL functions.
SAFE_TO_DECIMAL_SQL = "try_cast(regexp_replace(s, '[^0-9.-]', '') AS DECIMAL(38,10))"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_numeric(s) -> Column:
    """Remove everything except ASCII digits, minus and dot."""
    return F.regexp_replace(_col(s), NON_NUMERIC_PATTERN, "")


def try_decimal(s, dtype=CLEAN_DECIMAL) -> Column:
    """Cast text to a decimal, NULL on bad syntax or overflow (rounds half up)."""
    return _col(s).try_cast(dtype)


def safe_to_decimal(s) -> Column:
    """The lenient numeric-text rule: strip, then try to read DECIMAL(38,10)."""
    return try_decimal(strip_non_numeric(s))


def exact_line_value(quantity, unit_price) -> Column:
    """Exact product of an integer quantity and a decimal price (no rounding)."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)


def line_value(quantity, unit_price) -> Column:
    """``quantity * unit_price`` as DECIMAL(12,2); NULL if either is NULL or it overflows."""
    return exact_line_value(quantity, unit_price).try_cast(LINE_VALUE)


def line_value_overflows(quantity, unit_price) -> Column:
    """True when both sides are present and the product does not fit DECIMAL(12,2)."""
    product = exact_line_value(quantity, unit_price)
    return (_col(quantity).isNotNull() & _col(unit_price).isNotNull()
            & (F.abs(product) > F.lit(LINE_VALUE_LIMIT).cast("decimal(12,2)")))


def decimal_mean(total, count) -> Column:
    """Mean of DECIMAL(10,2) values from their sum and count, as DECIMAL(14,6).

    Divides exactly as Spark's own ``avg`` over DECIMAL(10,2) does (sum as
    DECIMAL(20,2) over the count as DECIMAL(20,0), rounded half up), so
    pre-aggregated partial sums give the same mean as a direct ``avg``.
    NULL when the count is zero.
    """
    return F.when(_col(count) > 0,
                  (_col(total).cast("decimal(20,2)") / _col(count).cast("decimal(20,0)"))
                  .cast("decimal(14,6)"))
