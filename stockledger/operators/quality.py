"""Data-quality checks: rule counts, violations, contracts, profiles and audits.

Checks that look at one table are single scans with conditional counts
(``count_if``) turned into rows with ``unpivot``, so adding a rule never adds
a scan.  Checks across tables use anti/semi joins against distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException

from stockledger.functions.dates import utc_date
from stockledger.functions.numeric import exact_line_value, line_value, line_value_overflows
from stockledger.functions.rules import (QUALITY_CHECKS, broken_contract_rules,
                                         missing_upc, negative_quantity, nonpositive_price,
                                         valid_transaction)
from stockledger.operators.calendar import DEFAULT_END, DEFAULT_START
from stockledger.operators.joins import skew_split_join


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def issue_count(df: DataFrame, predicate, name: str) -> DataFrame:
    """One row: the check's name and how many rows match it (0 when none)."""
    return df.agg(F.count_if(predicate).cast("bigint").alias("issue_count")) \
        .select(F.lit(name).alias("check_name"), "issue_count")


def quality_report(txn: DataFrame) -> DataFrame:
    """Rows breaking each of the three transaction rules; always three rows, one scan."""
    counts = txn.agg(*[F.count_if(rule()).cast("bigint").alias(key)
                       for _, key, rule in QUALITY_CHECKS])
    names = F.create_map(*[x for label, key, _ in QUALITY_CHECKS for x in (F.lit(key), F.lit(label))])
    return (counts.unpivot([], [key for _, key, _ in QUALITY_CHECKS], "check", "issue_count")
            .select(names[F.col("check")].alias("check_name"), "issue_count"))


def quality_violations(feed: DataFrame) -> DataFrame:
    """Each feed row breaking at least one quality rule, with a flag per rule."""
    flagged = feed.select("transaction_id", "batch_id", "upc", "quantity", "unit_price",
                          missing_upc().alias("missing_upc"),
                          negative_quantity().alias("negative_quantity"),
                          nonpositive_price().alias("nonpositive_price"))
    return flagged.where(F.col("missing_upc") | F.col("negative_quantity")
                         | F.col("nonpositive_price"))


def label_contract(feed: DataFrame) -> DataFrame:
    """Feed rows with their line value, every contract rule broken, and validity."""
    return (feed.withColumn("total_value", line_value("quantity", "unit_price"))
            .withColumn("broken_rules", broken_contract_rules())
            .withColumn("is_valid", F.size("broken_rules") == 0))


def split_by_contract(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of a labelled batch; together they are the batch."""
    labelled = label_contract(feed)
    return labelled.where(F.col("is_valid")), labelled.where(~F.col("is_valid"))


def line_value_overflow(feed: DataFrame) -> DataFrame:
    """Rows whose exact quantity x price does not fit the DECIMAL(12,2) line value."""
    return (feed.where(line_value_overflows("quantity", "unit_price"))
            .select("transaction_id", "batch_id", "quantity", "unit_price",
                    exact_line_value("quantity", "unit_price").alias("line_value")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole-table row counts, one row per table."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column of every table, one scan per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                          for c in df.columns])
        frames.append(
            counts.unpivot(["__rows"], df.columns, "column_name", "null_count")
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.col("__rows").alias("row_count"), "null_count",
                    F.when(F.col("__rows") > 0,
                           F.col("null_count").cast("double") / F.col("__rows"))
                    .alias("null_share")))
    return union_all(frames)


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring more than once, per table; NULL keys are not values."""
    frames = [df.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > 1)
              .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                      F.col("count").alias("occurrences"))
              for name, (df, key) in tables.items()]
    return union_all(frames)


def orphan_transactions(feed: DataFrame, headers: list[DataFrame],
                        start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Feed rows that the header join or the calendar join would drop, with reasons."""
    known = union_all([h.select("inventory_id") for h in headers]) \
        .where(F.col("inventory_id").isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    day = utc_date("transaction_date")
    rows = feed.select("transaction_id", "inventory_id", "transaction_date")
    flagged = (skew_split_join(rows, known, "inventory_id", "left")
               .select("transaction_id", "inventory_id", "transaction_date",
                       F.col("__known").isNull().alias("missing_header"),
                       F.coalesce(~day.between(F.lit(start), F.lit(end)), F.lit(True))
                       .alias("missing_calendar")))
    return flagged.where(F.col("missing_header") | F.col("missing_calendar"))


def orphan_rows(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent row (what an inner join drops)."""
    keys = parent.select(on).where(F.col(on).isNotNull()).distinct()
    return child.join(keys, on, "left_anti")


def empty_headers(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Header ids that no transaction names, with their header row counts."""
    used = txn.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    return (header.where(F.col("inventory_id").isNotNull())
            .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("header_rows"))
            .join(used, "inventory_id", "left_anti"))


def header_conflicts(headers: DataFrame) -> DataFrame:
    """Header ids sent with two or more different business-value tuples."""
    values = F.struct("location_id", "fiscal_period", "fiscal_year", "fiscal_month",
                      "fiscal_quarter")
    return (headers.where(F.col("inventory_id").isNotNull())
            .groupBy("inventory_id")
            .agg(F.count_distinct(values).alias("versions"),
                 F.count(F.lit(1)).alias("header_rows"))
            .where(F.col("versions") >= 2))


PERIOD_FORMAT = "^[0-9]{4}-[0-9]{2}$"


def fiscal_problems() -> F.Column:
    """Problems of a header's fiscal text and numbers, in reporting order."""
    p, y, m, q = (F.col(c) for c in ("fiscal_period", "fiscal_year", "fiscal_month",
                                     "fiscal_quarter"))
    good = p.isNotNull() & p.rlike(PERIOD_FORMAT) & (F.length(p) == 7)
    year_text = F.substring(p, 1, 4).cast("int")
    month_text = F.substring(p, 6, 2).cast("int")
    expected_q = ((m - 1) / 3).cast("int") + 1
    return F.array_compact(F.array(
        F.when(p.isNull() | y.isNull() | m.isNull() | q.isNull(), F.lit("missing")),
        F.when(p.isNotNull() & ~good, F.lit("bad_format")),
        F.when(good & y.isNotNull() & (year_text != y), F.lit("year_mismatch")),
        F.when(good & m.isNotNull() & (month_text != m), F.lit("month_mismatch")),
        F.when(m.isNotNull() & q.isNotNull() & (q != expected_q), F.lit("quarter_mismatch"))))


def header_fiscal_mismatch(tables: dict[str, DataFrame]) -> DataFrame:
    """Header rows of any table whose fiscal text and numbers are missing or disagree."""
    frames = [df.select(F.lit(name).alias("table_name"), "inventory_id", "fiscal_period",
                        "fiscal_year", "fiscal_month", "fiscal_quarter",
                        fiscal_problems().alias("problems"))
              for name, df in tables.items()]
    return union_all(frames).where(F.size("problems") > 0)


def _floor_seconds(micros):
    return (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)


def late_arrivals(feed: DataFrame, lateness_hours: float = 72) -> DataFrame:
    """Per landing batch: late, early and undated rows and the largest lag."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("transaction_date")
    late_micros = int(lateness_hours * 3_600_000_000)
    return (feed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag_micros > late_micros).cast("bigint").alias("late_rows"),
                 F.count_if(lag_micros < 0).cast("bigint").alias("early_rows"),
                 F.count_if(F.col("transaction_date").isNull()).cast("bigint")
                 .alias("undated_rows"),
                 F.max(lag_micros).alias("__max_lag"))
            .withColumn("max_lag_seconds", _floor_seconds(F.col("__max_lag")).cast("bigint"))
            .drop("__max_lag"))


def landing_batch_audit(feed: DataFrame, target: DataFrame, key: str, valid) -> DataFrame:
    """Per landing batch: rows, invalid, repeated within the batch, known and new keys.

    ``known_rows`` counts rows whose key the target holds; ``new_ids`` counts
    distinct keys the target lacks whose first batch is this one.
    """
    loaded = target.select(key).distinct().withColumn("__known", F.lit(True))
    labeled = feed.withColumn("__valid", valid).join(loaded, key, "left")
    base = labeled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("__valid")).cast("bigint").alias("invalid_rows"),
        F.count_if(F.col("__known").isNotNull()).cast("bigint").alias("known_rows"))
    repeated = (feed.groupBy(*feed.columns).count()
                .groupBy("batch_id")
                .agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeated_rows")))
    first_seen = (feed.where(F.col(key).isNotNull())
                  .groupBy(key).agg(F.min("batch_id").alias("batch_id"))
                  .join(loaded, key, "left_anti")
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_ids")))
    return (base.join(repeated, "batch_id", "left").join(first_seen, "batch_id", "left")
            .select("batch_id", "rows", "invalid_rows",
                    F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
                    "known_rows",
                    F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids")))


def batch_load_audit(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Per transaction landing batch: rows, invalid, repeated, known and new ids."""
    return landing_batch_audit(feed, target, "transaction_id", valid_transaction())


def header_batch_audit(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Per header landing batch: rows, rows with a NULL header column, repeated,
    known and new header ids."""
    valid = F.lit(True)
    for c in ["inventory_id", "location_id", "fiscal_period", "fiscal_year", "fiscal_month",
              "fiscal_quarter"]:
        valid = valid & F.col(c).isNotNull()
    return landing_batch_audit(feed, target, "inventory_id", valid)


def source_load_control_totals(feed: DataFrame, target_first: DataFrame) -> DataFrame:
    """Per batch: feed rows and value against rows and value that reached the table."""
    loaded = target_first.select("transaction_id", F.col("total_value").alias("__loaded_value"),
                                 F.lit(True).alias("__loaded"))
    j = feed.join(loaded, "transaction_id", "left")
    return (j.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("feed_rows"),
                 F.sum(exact_line_value("quantity", "unit_price")).cast("decimal(38,2)")
                 .alias("feed_value"),
                 F.count_if(F.col("__loaded").isNotNull()).cast("bigint").alias("loaded_rows"),
                 F.sum("__loaded_value").cast("decimal(38,2)").alias("loaded_value")))


def raw_data_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Top-level JSON keys of the raw payloads, with missing and invalid payloads."""
    frames = []
    for name, df in tables.items():
        raw = F.col("raw_data")
        keys = F.json_object_keys(raw)
        # As the only element of an array, the payload can have nothing behind it.
        alone = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>",
                            {"allowSingleQuotes": "false"})
        is_object = (keys.isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))
                     & F.regexp_replace(raw, r"^\s+", "").startswith("{"))
        labels = (F.when(raw.isNull(), F.array(F.lit("#null")))
                  .when(~is_object, F.array(F.lit("#invalid")))
                  .otherwise(F.array_distinct(keys)))
        frames.append(df.select(F.explode(labels).alias("json_key"))
                      .groupBy("json_key").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "json_key", "row_count"))
    return union_all(frames)


def table_health(spark: SparkSession, expectations, paths: dict[str, str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Present, readable, row count and bounds check per expected table.

    ``expectations`` holds ``(table_name, min_rows, max_rows)`` with ``max_rows``
    None for no upper bound.  A table is looked up by path when ``paths`` names
    it, else in the catalog.  Counting is a Spark job per table; only the
    counts come back to the driver.
    """
    paths = paths or {}
    rows = []
    for name, lo, hi in expectations:
        present, readable, count = _probe_table(spark, name, paths.get(name), fmt)
        within = bool(readable and count >= lo and (hi is None or count <= hi))
        rows.append((name, present, readable, count, within))
    return spark.createDataFrame(
        rows, "table_name string, present boolean, readable boolean, row_count bigint, "
              "within_bounds boolean")


def _probe_table(spark: SparkSession, name: str, path: str | None, fmt: str):
    """(present, readable, row count) of a table given by path or catalog name."""
    try:
        if path is not None:
            df = spark.read.format(fmt).load(path)
        elif spark.catalog.tableExists(name):
            df = spark.table(name)
        else:
            return False, False, None
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "TABLE_OR_VIEW_NOT_FOUND" in str(exc):
            return False, False, None
        return True, False, None
    try:
        return True, True, df.count()
    except Exception:
        return True, False, None
