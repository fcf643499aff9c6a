"""Lots that have expired or soon will."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockledger.functions.rules import normalize_code
from stockledger.operators.history import (first_loaded_headers, latest_per_key,
                                           merge_latest_headers)

LOT = ["sku", "lot_code", "expiry_date", "uom"]


def current_locations(header_feed: DataFrame, stored: DataFrame) -> DataFrame:
    """One location per inventory id: as last sent, else as first stored."""
    sent = merge_latest_headers(None, header_feed).select("inventory_id", "location_id")
    known = first_loaded_headers(stored).select("inventory_id", "location_id")
    return sent.unionByName(known.join(sent, "inventory_id", "left_anti"))


def expiring_lots(feed: DataFrame, locations: DataFrame, as_of, horizon_days: int = 90) -> DataFrame:
    """Quantities in and out of each lot that expires up to ``horizon_days`` after ``as_of``.

    The latest row of each transaction counts, and every row without an id.  Quantities are
    added up per inventory id before these meet their locations, so an id with very many
    transactions brings only its lots to the join.
    """
    as_of = F.lit(as_of).cast("date")
    current = latest_per_key(feed, "transaction_id", ["received_at", "batch_id"]).unionByName(
        feed.where("transaction_id is null"))
    kind = F.coalesce(normalize_code("transaction_type"), F.lit(""))
    quantity = F.coalesce("quantity", F.lit(0))
    kinds = {"inbound_quantity": kind == "INBOUND", "outbound_quantity": kind == "OUTBOUND",
             "other_quantity": ~kind.isin("INBOUND", "OUTBOUND")}
    return (current.where(F.col("expiry_date") <= F.date_add(as_of, horizon_days))
            .groupBy("inventory_id", *LOT)
            .agg(*[F.sum(F.when(is_kind, quantity).otherwise(0)).alias(name)
                   for name, is_kind in kinds.items()])
            .join(locations, "inventory_id", "left")
            .groupBy("location_id", *LOT).agg(*[F.sum(name).alias(name) for name in kinds])
            .select("location_id", *LOT, (F.col("expiry_date") < as_of).alias("is_expired"), *kinds))
