"""Column functions: numeric text rule and both calendars."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockledger.functions.numeric import safe_to_decimal
from stockledger.operators.calendar import (calendar_445, calendar_profile, date_spine,
                                            gregorian_calendar)

CASES = [
    ("$1,234.56", D("1234.56")), ("-12.5 kg", D("-12.5")), ("+7", D("7")), ("15%", D("15")),
    (".5", D("0.5")), ("5.", D("5")), ("(45.00)", D("45")), ("−5", D("5")),
    ("1.234,56", D("1.23456")), ("1e5", D("15")), ("Rs. 100", D("0.1")),
    ("0.12345678905", D("0.1234567891")), ("9" * 28, D("9" * 28)), ("9" * 29, None),
    ("12-", None), ("--5", None), ("1.2.3", None), ("2024-01-15", None), ("-", None),
    (".", None), ("-.", None), ("", None), ("n/a", None), (None, None),
]


def test_safe_to_decimal_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "s string")
    got = [r[0] for r in df.select(safe_to_decimal("s")).collect()]
    for (text, want), value in zip(CASES, got):
        assert (value is None and want is None) or value == want, text


def test_gregorian_default_range(spark):
    cal = gregorian_calendar(spark)
    stats = cal.agg(F.count(F.lit(1)), F.count_distinct("fiscal_year"),
                    F.count_if("is_month_end"), F.count_if("is_quarter_end"),
                    F.max("fiscal_week")).first()
    assert tuple(stats) == (5844, 16, 192, 64, 5)
    ends = {r.calendar_date: r.is_month_end for r in cal.where(
        F.col("calendar_date").isin(dt.date(2024, 2, 28), dt.date(2024, 2, 29))).collect()}
    assert ends == {dt.date(2024, 2, 28): False, dt.date(2024, 2, 29): True}


def test_empty_and_reversed_ranges(spark):
    assert date_spine(spark, "2024-02-01", "2024-01-01").count() == 0
    prof = calendar_profile(gregorian_calendar(spark, "2024-02-01", "2024-01-01")).first()
    assert tuple(prof) == (None, None, 0, 0)


@pytest.mark.parametrize("day,expected", [
    ("2024-01-01", (2024, 1, 1, 1, "2024-01-01", "2024-01-28", 1, False, "January")),
    ("2024-01-28", (2024, 1, 1, 4, "2024-01-01", "2024-01-28", 4, True, "January")),
    ("2024-01-29", (2024, 1, 2, 5, "2024-01-29", "2024-02-25", 1, False, "February")),
    ("2024-02-26", (2024, 1, 3, 9, "2024-02-26", "2024-03-31", 1, False, "March")),
    ("2024-03-31", (2024, 1, 3, 13, "2024-02-26", "2024-03-31", 5, True, "March")),
    ("2015-01-01", (2015, 1, 1, 1, "2014-12-29", "2015-01-25", 1, False, "January")),
    ("2021-01-03", (2020, 4, 12, 53, "2020-11-23", "2021-01-03", 6, True, "December")),
    ("2024-12-30", (2025, 1, 1, 1, "2024-12-30", "2025-01-26", 1, False, "January")),
])
def test_calendar_445_days(spark, day, expected):
    r = calendar_445(spark, day, day).first()
    got = (r.fiscal_year, r.fiscal_quarter, r.fiscal_month, r.fiscal_week,
           r.fiscal_period_start_date.isoformat(), r.fiscal_period_end_date.isoformat(),
           r.week_of_month, r.is_month_end, r.month_name)
    assert got == expected


def test_calendar_445_has_no_gaps_and_periods_tile(spark):
    cal = calendar_445(spark, "1995-01-01", "2030-12-31")
    periods = cal.groupBy("fiscal_year", "fiscal_month").agg(
        F.min("calendar_date").alias("a"), F.max("calendar_date").alias("b"),
        F.first("fiscal_period_start_date").alias("s"), F.first("fiscal_period_end_date").alias("e"))
    inner = periods.where((F.col("a") > F.lit(dt.date(1995, 1, 1)))
                          & (F.col("b") < F.lit(dt.date(2030, 12, 31))))
    assert inner.where((F.col("a") != F.col("s")) | (F.col("b") != F.col("e"))).count() == 0
    assert cal.count() == (dt.date(2030, 12, 31) - dt.date(1995, 1, 1)).days + 1


def test_calendar_refresh_default_range_and_empty(spark):
    from stockledger.plans.calendars import calendar_refresh
    from stockledger.session import fresh_namespace

    r = calendar_refresh(spark, dt.date(2015, 1, 1), dt.date(2030, 12, 31),
                         fresh_namespace(spark, "cal"), dt.datetime(2026, 1, 1)).first()
    assert (r.status, r.records_generated, r.date_range, r.total_records, r.distinct_years) == \
        ("SUCCESS", 5844, "2015-01-01 to 2030-12-31", 5844, 16)
    assert (r.min_date, r.max_date) == (dt.date(2015, 1, 1), dt.date(2030, 12, 31))
    ns = fresh_namespace(spark, "cal")
    e = calendar_refresh(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1), ns).first()
    assert (e.records_generated, e.date_range, e.min_date, e.total_records) == \
        (0, "2024-02-01 to 2024-01-01", None, 0)
