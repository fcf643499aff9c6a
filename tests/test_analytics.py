"""Analytic operators against brute-force versions on rows built here, odd rows included."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockledger.operators import analytics, graph, items
from stockledger.operators.reconcile import reconcile

BASE = dt.datetime(2024, 3, 1, 0, 0)


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for inv in ["HOT", "A", "B", None]:
        t = BASE
        for _ in range(300 if inv == "HOT" else 40):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 59, 61, 200]))
            rows.append((inv, t, rng.choice([1, -2, None])))
    rows += [("A", None, 3), ("A", rows[5][1], 7)]  # an undated row and a repeated time
    df = spark.createDataFrame(rows, "inventory_id string, transaction_date timestamp, quantity int")
    got = Counter(tuple(r) for r in analytics.header_activity_sessions(df).collect())
    expected = Counter()
    by_id = defaultdict(list)
    for inv, t, q in rows:
        if inv is not None and t is not None:
            by_id[inv].append((t, q))
    for inv, evs in by_id.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > dt.timedelta(minutes=30):
                expected[_session(inv, cur)] += 1
                cur = [e]
            else:
                cur.append(e)
        expected[_session(inv, cur)] += 1
    assert got == expected


def test_sessions_stay_spread_over_all_partitions(spark):
    feed = spark.range(2000).select(
        F.concat(F.lit("I"), F.col("id") % 200).alias("inventory_id"),
        F.timestamp_seconds(F.col("id") * 600).alias("transaction_date"),
        F.lit(1).alias("quantity"))
    where = analytics.header_activity_sessions(feed).select(F.spark_partition_id()).distinct()
    assert where.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _session(inv, evs):
    qs = [q for _, q in evs if q is not None]
    return (inv, evs[0][0], evs[-1][0], len(evs), sum(qs) if qs else None)


def test_audit_sample_draws_exact_counts(spark):
    rows = [("L1", f"T{i}") for i in range(1000)] + [("L2", f"U{i}") for i in range(7)] + \
        [("L3", "V0"), ("L3", "V0"), (None, "W0"), (None, "W1")]
    df = spark.createDataFrame(rows, "location_id string, transaction_id string")
    out = analytics.audit_sample(df, "location_id", 0.05, seed=5).collect()
    counts = Counter(r.location_id for r in out)
    assert counts == {"L1": 50, "L2": 1, "L3": 1, None: 1}
    assert {r.stratum_rows for r in out if r.location_id == "L1"} == {1000}
    assert len({r.transaction_id for r in out if r.location_id == "L1"}) == 50


def test_ranked_cumulative_sum_matches_sorting(spark):
    rng = random.Random(1)
    vals = [(f"S{i:03d}", D(rng.choice([1, 5, 5, 10, 250])) + D(i % 3)) for i in range(200)]
    df = spark.createDataFrame(vals, "sku string, v decimal(22,2)")
    got = {r.sku: (r.value_rank, r.running_total) for r in
           analytics.ranked_cumulative_sum(df, "v", "sku", partitions=5).collect()}
    order = sorted(vals, key=lambda x: (-x[1], x[0]))
    run = D(0)
    for i, (sku, v) in enumerate(order, 1):
        run += v
        assert got[sku] == (i, run)


def test_top_n_per_group_matches_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["m1", "m2"]), f"S{i}", D(rng.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "m string, sku string, v decimal(10,2)")
    got = {(r.m, r.rank): r.sku for r in analytics.top_n_per_group(
        df, ["m"], [F.col("v").desc(), F.col("sku").asc()], 10, "sku", salts=8).collect()}
    for m in ("m1", "m2"):
        best = sorted([r for r in rows if r[0] == m], key=lambda r: (-r[2], r[1]))[:10]
        assert [got[(m, i + 1)] for i in range(10)] == [r[1] for r in best]


def test_approx_value_quantiles_rank_bounds(spark):
    rng = random.Random(4)
    vals = [D(rng.randint(1, 5000)) / 100 for _ in range(5000)]
    df = spark.createDataFrame([(BASE, v) for v in vals],
                               "transaction_date timestamp, total_value decimal(12,2)")
    r = analytics.approx_value_quantiles(df).first()
    n = len(vals)
    for frac, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        at_or_below = sum(1 for v in vals if float(v) <= got) / n
        below = sum(1 for v in vals if float(v) < got) / n
        assert below <= frac + 0.01 and at_or_below >= frac - 0.01


def test_approx_top_skus_bounds(spark):
    rows = [("HOT",)] * 500 + [("MID",)] * 15 + [(f"S{i}",) for i in range(485)] + [(None,)] * 9
    df = spark.createDataFrame(rows, "sku string")
    got = {r.sku: r.est_rows for r in analytics.approx_top_skus(df, 0.01).collect()}
    assert got == {"HOT": 500, "MID": 15}


def test_approx_distinct_skus_within_five_percent(spark):
    rows = [(f"I{i % 3}", f"SKU{j}", BASE) for i in range(3) for j in range(i * 700, i * 700 + 900)]
    txn = spark.createDataFrame(rows, "inventory_id string, sku string, transaction_date timestamp")
    hdr = spark.createDataFrame([("I0", "L"), ("I1", "L"), ("I2", "M")],
                                "inventory_id string, location_id string")
    got = {r.location_id: r.distinct_skus for r in analytics.approx_distinct_skus(hdr, txn).collect()}
    assert abs(got["L"] - 1600) <= 80 and abs(got["M"] - 900) <= 45


def test_item_clusters_match_union_find(spark):
    rng = random.Random(7)
    rows = [(f" sku-{rng.randint(0, 60)} ", f"UPC{rng.randint(0, 70)}") for _ in range(90)]
    rows += [("", "UPC1"), (None, "UPC2"), ("SKU-LONE", None), ("SKU-LONE2", "  ")]
    df = spark.createDataFrame(rows, "sku string, upc string")
    got = {r.sku: (r.cluster_id, r.cluster_size) for r in items.item_clusters(df).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_upc = defaultdict(set)
    for s, u in rows:
        s2 = (s or "").strip().upper()
        if s2:
            parent.setdefault(s2, s2)
            if u is not None and u.strip():
                by_upc[u.strip()].add(s2)
    for skus in by_upc.values():
        first, *rest = sorted(skus)
        for s in rest:
            a, b = find(first), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    for root, ms in members.items():
        for s in ms:
            assert got[s] == (min(ms), len(ms))
    assert set(got) == set(parent)


def test_reconcile_statuses(spark):
    cols = "id string, a string, b int"
    src = spark.createDataFrame([("1", "x", 1), ("2", "x", 1), ("3", "x", 1), ("3", "y", 2),
                                 ("5", None, 1), ("6", "p", 1), ("6", "q", 2), (None, "z", 0)], cols)
    tgt = spark.createDataFrame([("2", "x", 1), ("2", "x", 1), ("3", "x", 1), ("4", "x", 1),
                                 ("5", None, 2), ("6", "p", 2), ("6", "q", 1)], cols)
    got = {r.id: (r.status, list(r.changed_columns)) for r in
           reconcile(src, tgt, "id", ["a", "b"]).collect()}
    assert got == {"1": ("added", []), "2": ("unchanged", []), "3": ("changed", ["a", "b"]),
                   "4": ("removed", []), "5": ("changed", ["b"]), "6": ("changed", [])}


def test_demand_forecast_weights_recent_months(spark):
    txn = spark.createDataFrame(
        [("T1", "I", "S", 10, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)),
         ("T2", "I", "S", 20, dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6))],
        "transaction_id string, inventory_id string, sku string, quantity int, "
        "transaction_date timestamp, created_date timestamp")
    hdr = spark.createDataFrame([("I", "L")], "inventory_id string, location_id string")
    r = analytics.demand_forecast(hdr, txn).first()
    # Months Jan=10, Feb=0, Mar=20, weights 3 (Mar), 2 (Feb), 1 (Jan).
    assert (r.forecast_month, r.history_months, r.last_month_quantity) == ("2024-04", 3, 20)
    assert math.isclose(r.forecast_quantity, (3 * 20 + 2 * 0 + 1 * 10) / 6, rel_tol=1e-3)


def test_skew_split_join_equals_plain_join(spark):
    from stockledger.operators.joins import skew_split_join

    fact = spark.createDataFrame(
        [("HOT", i) for i in range(300)] + [("A", 1), ("B", 2), (None, 3), ("ORPHAN", 4)],
        "k string, v int")
    dim = spark.createDataFrame([("HOT", "x"), ("HOT", "y"), ("A", "a"), ("B", None),
                                 (None, "n")], "k string, d string")
    for how in ("inner", "left"):
        want = Counter(tuple(r) for r in fact.join(dim, "k", how).collect())
        got = Counter(tuple(r) for r in skew_split_join(fact, dim, "k", how, 0.1).collect())
        assert got == want, how


@pytest.mark.parametrize("small_graph", [200_000, 10])  # one task, or rounds before it
def test_item_clusters_long_chain(spark, monkeypatch, small_graph):
    monkeypatch.setattr(graph, "SMALL_GRAPH", small_graph)
    # SKU i and SKU i+1 share UPC i: one chain of 200 SKUs, plus an odd blank row.
    rows = [(f"S{i:03d}", f"U{i:03d}") for i in range(200)] + \
        [(f"S{i + 1:03d}", f"U{i:03d}") for i in range(199)] + [(" ", "U000")]
    got = {r.sku: (r.cluster_id, r.cluster_size) for r in
           items.item_clusters(spark.createDataFrame(rows, "sku string, upc string")).collect()}
    assert got == {f"S{i:03d}": ("S000", 200) for i in range(200)}


def test_skew_split_join_deals_out_a_hot_key_with_many_dimension_rows(spark, monkeypatch):
    from stockledger.operators import joins

    monkeypatch.setattr(joins, "HOT_SIDE_MAX_ROWS", 1)
    fact = spark.createDataFrame([("HOT", i) for i in range(50)] + [("A", 1)], "k string, v int")
    dim = spark.createDataFrame([("HOT", "x"), ("HOT", "y"), ("A", "a")], "k string, d string")
    got = Counter(tuple(r) for r in joins.skew_split_join(fact, dim, "k", "inner", 0.1).collect())
    assert got == Counter(tuple(r) for r in fact.join(dim, "k").collect())
    assert sum(got.values()) == 101
