"""Standard forms of header records."""

from stockledger.plans.headers import standardize_headers, write_standard_headers
from stockledger.session import fresh_namespace

SCHEMA = ("inventory_id string, location_id string, fiscal_period string, fiscal_year int, "
          "fiscal_month int, fiscal_quarter int, batch_id long, received_at timestamp")


def rows(spark, *values):
    return spark.createDataFrame([("I", *v, 1, None) for v in values], SCHEMA)


def test_spellings_and_fallbacks(spark):
    got = standardize_headers(rows(
        spark, (" loc0012 ", "2025/7", 2024, 1, 1), ("LOC-0012", "2025-07", 2025, 7, 3),
        ("LOC12A", "July", 2025, 10, 1), ("  ", "2025-13", 2025, 13, 2),
        (None, None, None, None, None))).collect()
    every = ["location_id", "fiscal_period", "fiscal_year", "fiscal_month", "fiscal_quarter"]
    assert [(*r[1:6], r.repaired_columns) for r in got] == [
        ("LOC-0012", "2025-07", 2025, 7, 3, every), ("LOC-0012", "2025-07", 2025, 7, 3, []),
        ("LOC12A", "2025-10", 2025, 10, 4, ["fiscal_period", "fiscal_quarter"]),
        (None, None, 2025, 13, 2, ["location_id", "fiscal_period"]),
        (None, None, None, None, None, [])]


def test_a_second_pass_changes_nothing_and_incomplete_rows_are_set_apart(spark):
    namespace = fresh_namespace(spark, "headers")
    source = rows(spark, ("loc7", "202501", None, None, None), ("loc8", "?", 2025, 0, 1))
    written = write_standard_headers(spark, source, namespace)
    again = standardize_headers(written).collect()
    assert {tuple(r[:8]) for r in again} == {tuple(r[:8]) for r in written.collect()}
    assert all(r.repaired_columns == [] for r in again)
    locations = [[r.location_id for r in spark.table(f"{namespace}.{view}").collect()]
                 for view in ("standard_header", "header_quarantine")]
    assert locations == [["LOC-7"], ["LOC-8"]]
