"""Jobs whose output is approximate, random or a forecast, checked on the stored tables
against exact counts computed independently in DuckDB."""

import math

import pytest

from stockledger.plans import reports
from tests.helpers import duck

FOLDERS = ["sf0.001", "odd"]

PAIRS = """
  SELECT h.location_id, t.*, strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS m
  FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_skus_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(data_dir).sql(
        f"SELECT location_id, m, COUNT(*), COUNT(DISTINCT sku) FROM ({PAIRS}) GROUP BY 1, 2"
    ).fetchall()}
    got = {(r.location_id, r.txn_month): (r.transaction_count, r.distinct_skus)
           for r in reports.approx_distinct_skus_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - d) <= 0.05 * d


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_value_quantiles_rank_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    values = {}
    for m, v in con.sql("SELECT strftime(timezone('UTC', transaction_date), '%Y-%m'), "
                        "CAST(total_value AS DOUBLE) FROM stock_txn").fetchall():
        values.setdefault(m, []).append(v)
    for r in reports.approx_value_quantiles_job(spark, data_dir).collect():
        vals = values[r.txn_month]
        assert r.row_count == len(vals)
        for frac, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vals
            at_or_below = sum(v <= q for v in vals) / len(vals)
            below = sum(v < q for v in vals) / len(vals)
            assert below <= frac + 0.01 and at_or_below >= frac - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_skus_support(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = dict(duck(data_dir).sql(
        "SELECT sku, COUNT(*) FROM txn_feed WHERE sku IS NOT NULL GROUP BY sku").fetchall())
    n = sum(counts.values())
    got = {r.sku: r.est_rows for r in reports.approx_top_skus_job(spark, data_dir).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    for sku, est in got.items():
        assert counts[sku] >= 0.005 * n and abs(est - counts[sku]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_sample_counts_per_location(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    strata = dict(duck(data_dir).sql(
        f"SELECT location_id, COUNT(*) FROM ({PAIRS}) GROUP BY 1").fetchall())
    rows = reports.audit_sample_job(spark, data_dir).collect()
    drawn = {}
    for r in rows:
        drawn[r.location_id] = drawn.get(r.location_id, 0) + 1
        assert r.stratum_rows == strata[r.location_id]
    assert drawn == {loc: math.ceil(0.01 * n) for loc, n in strata.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_demand_forecast_matches_weighted_average(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    monthly = con.sql("""
      WITH t1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                  ORDER BY created_date, inventory_id, upc, sku, product_name, quantity,
                  unit_price, total_value, transaction_date, transaction_type, updated_date,
                  created_by, updated_by) AS rn FROM stock_txn) WHERE rn = 1),
           h1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id
                  ORDER BY created_date, location_id, fiscal_period, fiscal_year,
                  fiscal_month, fiscal_quarter, updated_date, created_by, updated_by) AS rn
                  FROM stock_header) WHERE rn = 1)
      SELECT h1.location_id, t1.sku,
             CAST(date_trunc('month', timezone('UTC', t1.transaction_date)) AS DATE) AS m,
             SUM(t1.quantity) AS q
      FROM t1 JOIN h1 USING (inventory_id) GROUP BY 1, 2, 3""").fetchall()
    last = max(m for _, _, m, _ in monthly)
    series = {}
    for loc, sku, m, q in monthly:
        series.setdefault((loc, sku), {})[(m.year, m.month)] = q
    got = {(r.location_id, r.sku): r for r in reports.demand_forecast_job(spark, data_dir).collect()}
    assert set(got) == set(series)
    for key, by_month in series.items():
        first = min(by_month)
        months, (y, mo) = [], first
        while (y, mo) <= (last.year, last.month):
            months.append(by_month.get((y, mo), 0))
            y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
        recent = months[::-1][:3]
        weights = [3, 2, 1][:len(recent)]
        want = sum(w * q for w, q in zip(weights, recent)) / sum(weights)
        r = got[key]
        assert r.history_months == len(months) and r.last_month_quantity == months[-1]
        assert math.isclose(r.forecast_quantity, round(want, 3), abs_tol=1e-3)
