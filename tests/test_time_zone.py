"""Day and month attribution is by UTC whatever the session time zone."""

import pytest

from tests.helpers import SQL_DIR, compare
from tests.test_oracle import JOBS

ZONE_SENSITIVE = ["daily_movement", "txn_calendar_view", "fiscal_summary_445",
                  "location_period_value", "header_activity_sessions", "gregorian_calendar",
                  "conform_headers", "export_fiscal_partitions"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(new_york, small_dir, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert compare(JOBS[name](new_york, small_dir), sql, small_dir) is None
