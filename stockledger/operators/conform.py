"""Conform source records to the target tables and stamp audit columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from stockledger import schemas
from stockledger.functions.numeric import line_value

DEFAULT_ACTOR = "etl_process"


def run_time(run_ts: dt.datetime | str | None = None) -> Column:
    """The audit time of a run: a given instant, or the query's current time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def audit_columns(run_ts=None, actor: str = DEFAULT_ACTOR) -> list[Column]:
    ts = run_time(run_ts)
    return [ts.alias("created_date"), ts.alias("updated_date"),
            F.lit(actor).alias("created_by"), F.lit(actor).alias("updated_by")]


def stamp_audit(df: DataFrame, run_ts=None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Set created/updated time to the run time and created/updated by to ``actor``."""
    audit = {"created_date", "updated_date", "created_by", "updated_by"}
    return df.select(*[c for c in df.columns if c not in audit], *audit_columns(run_ts, actor))


def conform_headers(df: DataFrame, run_ts=None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Header table rows: the six business columns, unchanged, then audit columns."""
    return df.select(*schemas.HEADER_BUSINESS, *audit_columns(run_ts, actor))


def conform_transactions(df: DataFrame, run_ts=None, actor: str = DEFAULT_ACTOR,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Transaction table rows: business columns, the exact line value, audit columns.

    The source's columns in ``keep`` follow them."""
    return df.select(
        "transaction_id", "inventory_id", "upc", "sku", "product_name", "quantity", "unit_price",
        line_value("quantity", "unit_price").alias("total_value"),
        "transaction_date", "transaction_type", *audit_columns(run_ts, actor), *keep)


def evolve_to_schema(df: DataFrame, schema, backfills: dict | None = None) -> DataFrame:
    """Rewrite rows to ``schema``: keep, narrow or widen each column by ``try_cast``
    (NULL where a value does not fit), and fill absent columns from ``backfills``
    (a Column per name) or with NULL.  Columns not in ``schema`` are dropped."""
    backfills = backfills or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(backfills.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def evolve_transactions_v2(df: DataFrame, run_ts=None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Rewrite rows of the wider v2 feed to the transaction table's schema plus new columns.

    Quantity narrows to INT and price to DECIMAL(10,2) (half away from zero),
    each NULL when it does not fit; the line value is recomputed from the
    converted values.  ``uom``, ``lot_code`` and ``expiry_date`` follow the 14
    table columns.
    """
    quantity = F.col("quantity").try_cast("int")
    price = F.col("unit_price").try_cast(schemas.PRICE)
    return (df.select("transaction_id", "inventory_id", "upc", "sku", "product_name",
                      quantity.alias("quantity"), price.alias("unit_price"),
                      "transaction_date", "transaction_type", "uom", "lot_code", "expiry_date")
            .select("transaction_id", "inventory_id", "upc", "sku", "product_name", "quantity",
                    "unit_price", line_value("quantity", "unit_price").alias("total_value"),
                    "transaction_date", "transaction_type", *audit_columns(run_ts, actor),
                    "uom", "lot_code", "expiry_date"))
