"""Jobs: operators composed over the stored inventory tables.

Every ``*_job(spark, data_dir)`` function reads the tables it needs from
``data_dir`` (``<name>.parquet`` each) and returns its result as a
DataFrame; jobs that write do so under the session's shared work folder.
"""

import datetime as dt

# Audit time used by jobs when none is given, so reruns are repeatable.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
