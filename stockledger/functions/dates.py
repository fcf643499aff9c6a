"""Date functions: the day of a timestamp and the columns of both fiscal calendars.

The Gregorian calendar uses the plain year, quarter and month of a day.  The
4-4-5 retail calendar is built on ISO weeks (Monday to Sunday): the ISO
week-year is the fiscal year, every quarter has 13 weeks split 4, 4 and 5, and
week 53 of a long year joins the twelfth period.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts) -> Column:
    """``yyyy-MM`` label of the UTC month of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d) -> Column:
    return F.date_format(_col(d), "EEEE")


def month_name_of(month) -> Column:
    """Full English name of month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def period_label(year, month) -> Column:
    return F.format_string("%04d-%02d", _col(year), _col(month))


def transaction_day(ts) -> Column:
    """The calendar day a transaction belongs to: its UTC date."""
    return utc_date(ts)


def fiscal_parts(d) -> list[Column]:
    """Gregorian fiscal year, quarter and month of a day."""
    d = _col(d)
    return [F.year(d).cast("int").alias("fiscal_year"),
            F.quarter(d).cast("int").alias("fiscal_quarter"),
            F.month(d).cast("int").alias("fiscal_month")]


def week_of_month(d) -> Column:
    """Seven-day blocks counted from the 1st of the month, 1 to 5."""
    return ((F.dayofmonth(_col(d)) - 1) / 7).cast("int") + 1


def period_bounds(d) -> list[Column]:
    """First and last day of the day's month."""
    d = _col(d)
    return [F.trunc(d, "month").alias("fiscal_period_start_date"),
            F.last_day(d).alias("fiscal_period_end_date")]


def period_end_flags(d, month, period_end) -> list[Column]:
    """Month, quarter and year end flags from the day, its month and its period end."""
    month_end = _col(d) == _col(period_end)
    return [month_end.alias("is_month_end"),
            (month_end & _col(month).isin(3, 6, 9, 12)).alias("is_quarter_end"),
            (month_end & (_col(month) == 12)).alias("is_year_end")]


def date_names(d, month, quarter) -> list[Column]:
    """Full English day and month names and the quarter name Q1-Q4."""
    return [day_name(d).alias("day_name"), month_name_of(month).alias("month_name"),
            F.concat(F.lit("Q"), _col(quarter).cast("string")).alias("quarter_name")]


def gregorian_columns(d) -> list[Column]:
    """The 16 calendar-dimension columns of day ``d`` under Gregorian rules."""
    d = _col(d)
    year, quarter, month = fiscal_parts(d)
    week = week_of_month(d)
    start, end = period_bounds(d)
    return [
        d.alias("calendar_date"), year, quarter, month,
        week.alias("fiscal_week"),
        F.date_format(d, "yyyy-MM").alias("fiscal_period"),
        start, end,
        *period_end_flags(d, F.month(d), F.last_day(d)),
        week.alias("week_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        *date_names(d, F.month(d), F.quarter(d)),
    ]


def iso_week_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def iso_year_start(year) -> Column:
    """Monday of ISO week 1 of ``year`` (the week holding 4 January)."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    return F.date_sub(jan4, F.weekday(jan4))


def retail_445_month(week) -> Column:
    """4-4-5 period (1 to 12) of an ISO week."""
    quarter = F.least(F.floor((week - 1) / 13), F.lit(3))
    return (3 * quarter + F.least(F.floor((week - 13 * quarter - 1) / 4), F.lit(2)) + 1).cast("int")


def retail_445_bounds(year, month) -> tuple[Column, Column]:
    """First and last day of a 4-4-5 period."""
    year, month = _col(year), _col(month)
    quarter, place = F.floor((month - 1) / 3), F.pmod(month - 1, F.lit(3))
    start = F.date_add(iso_year_start(year), (7 * (13 * quarter + 4 * place)).cast("int"))
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    weeks = (F.when(place < 2, 4).when((month == 12) & (weeks_in_year == 53), 6).otherwise(5))
    return start, F.date_add(start, (7 * weeks - 1).cast("int"))


def retail_445_columns(d) -> list[Column]:
    """The 16 calendar-dimension columns of day ``d`` under the 4-4-5 rules."""
    d = _col(d)
    y, w = iso_week_year(d), iso_week(d)
    q = F.least((((w - 1) / 13).cast("int") + 1), F.lit(4))
    m = retail_445_month(w)
    start, end = retail_445_bounds(y, m)
    w0 = (F.datediff(start, iso_year_start(y)) / 7).cast("int") + 1
    return [
        d.alias("calendar_date"),
        y.alias("fiscal_year"),
        q.cast("int").alias("fiscal_quarter"),
        m.alias("fiscal_month"),
        w.alias("fiscal_week"),
        period_label(y, m).alias("fiscal_period"),
        start.alias("fiscal_period_start_date"),
        end.alias("fiscal_period_end_date"),
        *period_end_flags(d, m, end),
        (w - w0 + 1).cast("int").alias("week_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        *date_names(d, m, q),
    ]
