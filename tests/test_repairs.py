"""Withdrawn batches, the repaired quarantine and new environments."""

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from stockledger import schemas
from stockledger.operators.conform import conform_transactions
from stockledger.plans.checks import enforce_contract
from stockledger.plans.environment import environment_rollout_job
from stockledger.plans.loads import upsert_transactions
from stockledger.plans import quarantine
from stockledger.plans.withdrawal import largest_batch, withdraw_batches
from stockledger.session import fresh_namespace
from stockledger.sources.tables import append_table, qualified

RUN = dt.datetime(2025, 2, 1)
DAY = dt.datetime(2025, 1, 1)


def feed(spark, *rows):
    """Feed rows from (transaction, quantity, batch) and, if given, SKU and UPC."""
    full = [(*r, "S-1", "1")[:5] if len(r) == 3 else r for r in rows]
    return spark.createDataFrame(
        [(t, "I", upc, sku, None, q, D("1.00"), DAY, "INBOUND", None, None, b,
          DAY + dt.timedelta(days=b)) for t, q, b, sku, upc in full], schemas.TXN_FEED)


def quantities(df):
    return sorted((r.transaction_id, r.quantity) for r in df.collect())


@pytest.fixture
def merged(spark):
    namespace = fresh_namespace(spark, "withdraw")
    table = qualified(namespace, "inventory_transaction")
    stock = conform_transactions(feed(spark, ("old", 1, 0), ("kept", 1, 0)), DAY)
    landed = feed(spark, ("old", 2, 1), ("old", 3, 2), ("new", 3, 2), ("both", 3, 2),
                  ("both", 3, 3), ("other", 4, 3), ("bad", None, 4))
    upsert_transactions(spark, stock, landed, table, namespace, RUN)
    return namespace, table, stock, landed


def test_ids_fall_back_to_what_other_batches_say(spark, merged):
    namespace, table, stock, landed = merged
    assert largest_batch(landed) == 2
    for _ in range(2):
        left = withdraw_batches(spark, stock, landed, [2, 99], table, namespace, RUN)
        assert quantities(left) == [("both", 3), ("kept", 1), ("old", 2), ("other", 4)]
    assert [r.batch_id for r in spark.table(f"{namespace}.withdrawn_batch").collect()] == [2]
    left = withdraw_batches(spark, stock, landed, [1, 3, 4], table, namespace, RUN)
    assert quantities(left) == [("kept", 1), ("old", 1)]


def test_later_merges_leave_withdrawn_batches_out(spark, merged):
    namespace, table, stock, landed = merged
    withdraw_batches(spark, stock, landed, [2], table, namespace, RUN)
    again = landed.unionByName(feed(spark, ("new", 3, 5)))
    after = upsert_transactions(spark, spark.table(table), again, table, namespace, RUN)
    assert quantities(after) == [("both", 3), ("kept", 1), ("new", 3), ("old", 2), ("other", 4)]


def test_withdrawing_nothing(spark, merged):
    namespace, table, stock, landed = merged
    before = quantities(spark.table(table))
    assert quantities(withdraw_batches(spark, stock, landed, [], table, namespace)) == before
    assert largest_batch(landed.limit(0)) is None


ITEMS = [("s-1 ", "1"), ("S-1", " 1"), ("S-2", "2"), ("S-3", "2"), ("S-4", ""), (None, "5")]
REJECTED = [("sku", 1, 1, None, " 1"), ("upc", 1, 1, "s-1", None), ("upc", 1, 1, "s-1", None),
            ("ambiguous", 1, 1, None, "2"), ("unknown", 1, 1, "S-4", None),
            ("neither", 1, 1, None, None), ("more", None, 1, None, "1"), ("blank", 1, 1, None, "")]


@pytest.fixture
def rejected(spark):
    namespace = fresh_namespace(spark, "repair")
    enforce_contract(spark, feed(spark, *REJECTED, ("fine", 1, 1)), namespace, RUN)
    return (qualified(namespace, "transaction_quarantine"),
            spark.createDataFrame(ITEMS, "sku string, upc string"),
            qualified(namespace, "inventory_transaction"), namespace)


def ids(df):
    return sorted(r.transaction_id for r in df.collect())


def test_only_single_answers_are_filled_in(spark, rejected):
    got = sorted((r.transaction_id, r.sku, r.upc, r.filled_column, *r.broken_rules)
                 for r in quarantine.repair_quarantine(spark, *rejected, RUN).collect())
    assert got == [
        ("ambiguous", None, "2", None, "sku_null"), ("blank", None, "", None, "sku_null"),
        ("more", "S-1", "1", "sku", "quantity_null"),
        ("neither", None, None, None, "upc_null", "sku_null"), ("sku", "S-1", " 1", "sku"),
        ("unknown", "S-4", None, None, "upc_null"), ("upc", "s-1", "1", "upc"),
        ("upc", "s-1", "1", "upc")]
    left, _, table, _ = rejected
    assert ids(spark.table(table)) == ["fine", "sku", "upc", "upc"]
    assert ids(spark.table(left)) == ["ambiguous", "blank", "more", "neither", "unknown"]
    again = quarantine.repair_quarantine(spark, *rejected, RUN)
    assert not again.where("is_repaired").count() and spark.table(table).count() == 4


def test_a_stopped_repair_goes_on_where_it_was(spark, rejected, monkeypatch):
    left, _, table, _ = rejected

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(quarantine, "replace_table", stop)
        with pytest.raises(RuntimeError):
            quarantine.repair_quarantine(spark, *rejected, RUN)
    # A row that is quarantined between the stop and the next run waits for a run of its own.
    append_table(spark, spark.table(left).where("transaction_id = 'sku'"), left)
    quarantine.repair_quarantine(spark, *rejected, RUN)
    assert ids(spark.table(table)) == ["fine", "sku", "upc", "upc"]
    assert "sku" in ids(spark.table(left))
    quarantine.repair_quarantine(spark, *rejected, RUN)
    assert ids(spark.table(table)) == ["fine", "sku", "sku", "upc", "upc"]


def test_environments_do_not_share_rows(spark, small_dir):
    prefix = f"env_{uuid.uuid4().hex[:6]}_"
    first = environment_rollout_job(spark, small_dir, schema_prefix=prefix).collect()
    other = environment_rollout_job(spark, small_dir).collect()
    assert [r[2:] for r in first] == [r[2:] for r in other] and len(first) == 5
    counts = {r.object_name: r.row_count for r in first}
    assert counts["calendar_dim"] == 5844
    assert 0 < counts["v_inventory_txn_calendar"] <= counts["inventory_transaction"]
    with pytest.raises(ValueError, match="already holds"):
        environment_rollout_job(spark, small_dir, schema_prefix=prefix)
