"""Declared schemas of the inventory sources and tables.

Sources are read under these schemas and never inferred.  Sources are all
nullable; the target tables declare their columns NOT NULL except
``product_name``, which ``enforce_contract`` checks before every write.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR, INT, BIGINT = T.StringType(), T.IntegerType(), T.LongType()
TS, DATE, BOOL = T.TimestampType(), T.DateType(), T.BooleanType()
PRICE = T.DecimalType(10, 2)
LINE_VALUE = T.DecimalType(12, 2)
CLEAN_DECIMAL = T.DecimalType(38, 10)


def _struct(fields, nullable=True):
    return T.StructType([T.StructField(n, t, nullable if not isinstance(nullable, dict)
                                       else nullable.get(n, True)) for n, t in fields])


AUDIT_FIELDS = [("created_date", TS), ("updated_date", TS), ("created_by", STR), ("updated_by", STR)]

HEADER_BUSINESS = ["inventory_id", "location_id", "fiscal_period", "fiscal_year", "fiscal_month",
                   "fiscal_quarter"]
# Columns of a header that describe it (everything but the id).
HEADER_VALUES = ["location_id", "fiscal_period", "fiscal_year", "fiscal_month", "fiscal_quarter"]

SOURCE_HEADER = _struct([
    ("inventory_id", STR), ("location_id", STR), ("fiscal_period", STR), ("fiscal_year", INT),
    ("fiscal_month", INT), ("fiscal_quarter", INT), ("source_system", STR), ("raw_data", STR)])

SOURCE_TRANSACTION = _struct([
    ("transaction_id", STR), ("inventory_id", STR), ("upc", STR), ("sku", STR),
    ("product_name", STR), ("quantity", INT), ("unit_price", PRICE), ("transaction_date", TS),
    ("transaction_type", STR), ("source_system", STR), ("raw_data", STR)])

LANDING_FIELDS = [("batch_id", BIGINT), ("received_at", TS)]

# The feeds as they land: source columns plus landing batch and time.
HEADER_FEED = T.StructType(SOURCE_HEADER.fields + _struct(LANDING_FIELDS).fields)
TXN_FEED = T.StructType(SOURCE_TRANSACTION.fields + _struct(LANDING_FIELDS).fields)

TXN_FEED_V2 = _struct([
    ("transaction_id", STR), ("inventory_id", STR), ("upc", STR), ("sku", STR),
    ("product_name", STR), ("quantity", BIGINT), ("unit_price", T.DecimalType(12, 4)),
    ("transaction_date", TS), ("transaction_type", STR), ("source_system", STR),
    ("raw_data", STR), ("uom", STR), ("lot_code", STR), ("expiry_date", DATE)]
    + LANDING_FIELDS)

INVENTORY_HEADER = _struct(
    [("inventory_id", STR), ("location_id", STR), ("fiscal_period", STR), ("fiscal_year", INT),
     ("fiscal_month", INT), ("fiscal_quarter", INT)] + AUDIT_FIELDS, nullable=False)

TXN_BUSINESS = ["transaction_id", "inventory_id", "upc", "sku", "product_name", "quantity",
                "unit_price", "transaction_date", "transaction_type"]

INVENTORY_TRANSACTION = _struct(
    [("transaction_id", STR), ("inventory_id", STR), ("upc", STR), ("sku", STR),
     ("product_name", STR), ("quantity", INT), ("unit_price", PRICE), ("total_value", LINE_VALUE),
     ("transaction_date", TS), ("transaction_type", STR)] + AUDIT_FIELDS,
    nullable={n: n == "product_name" for n in
              ["transaction_id", "inventory_id", "upc", "sku", "product_name", "quantity",
               "unit_price", "total_value", "transaction_date", "transaction_type",
               "created_date", "updated_date", "created_by", "updated_by"]})

# Columns added to the transaction table when the v2 feed is loaded.
TXN_V2_EXTRA = _struct([("uom", STR), ("lot_code", STR), ("expiry_date", DATE)])

CALENDAR_DIM = _struct([
    ("calendar_date", DATE), ("fiscal_year", INT), ("fiscal_quarter", INT), ("fiscal_month", INT),
    ("fiscal_week", INT), ("fiscal_period", STR), ("fiscal_period_start_date", DATE),
    ("fiscal_period_end_date", DATE), ("is_month_end", BOOL), ("is_quarter_end", BOOL),
    ("is_year_end", BOOL), ("week_of_month", INT), ("day_of_week", INT), ("day_name", STR),
    ("month_name", STR), ("quarter_name", STR)], nullable=False)

ITEM_FEED = _struct([
    ("sku", STR), ("upc", STR), ("product_name", STR), ("category", STR), ("unit_cost", STR),
    ("list_price", STR), ("weight_kg", STR), ("case_pack", STR), ("currency", STR),
    ("source_system", STR), ("updated_at", TS)])

ITEM_NUMERIC_COLUMNS = ["unit_cost", "list_price", "weight_kg", "case_pack"]


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def not_null_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
