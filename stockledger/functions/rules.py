"""Data-quality rules and normalizations shared by reports, checks and loads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stockledger.functions.numeric import line_value, line_value_overflows


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The three transaction quality checks, by report name.  A UPC of white space
# alone is not missing; a NULL quantity or price breaks nothing.
def missing_upc(upc="upc") -> Column:
    return _col(upc).isNull() | (_col(upc) == "")


def negative_quantity(quantity="quantity") -> Column:
    return F.coalesce(_col(quantity) < 0, F.lit(False))


def nonpositive_price(price="unit_price") -> Column:
    return F.coalesce(_col(price) <= 0, F.lit(False))


QUALITY_CHECKS = [
    ("Missing UPC", "missing_upc", missing_upc),
    ("Negative Quantity", "negative_quantity", negative_quantity),
    ("Zero Price", "nonpositive_price", nonpositive_price),
]

# Rules a transaction must pass before it may enter the transaction table, in
# the order they are reported.  Each maps to the column it tests; the overflow
# rule tests the computed line value.
CONTRACT_NULL_RULES = [
    ("transaction_id_null", "transaction_id"),
    ("inventory_id_null", "inventory_id"),
    ("upc_null", "upc"),
    ("sku_null", "sku"),
    ("quantity_null", "quantity"),
    ("unit_price_null", "unit_price"),
]
CONTRACT_LATE_NULL_RULES = [
    ("transaction_date_null", "transaction_date"),
    ("transaction_type_null", "transaction_type"),
]
OVERFLOW_RULE = "total_value_overflow"


def broken_contract_rules(quantity="quantity", unit_price="unit_price") -> Column:
    """Array of the names of every contract rule a transaction row breaks."""
    checks = [F.when(_col(c).isNull(), F.lit(name)) for name, c in CONTRACT_NULL_RULES]
    checks.append(F.when(line_value_overflows(quantity, unit_price), F.lit(OVERFLOW_RULE)))
    checks += [F.when(_col(c).isNull(), F.lit(name)) for name, c in CONTRACT_LATE_NULL_RULES]
    return F.array_compact(F.array(*checks))


def valid_transaction(quantity="quantity", unit_price="unit_price") -> Column:
    """True when a transaction row passes every contract rule."""
    cond = line_value(quantity, unit_price).isNotNull()
    for _, c in CONTRACT_NULL_RULES + CONTRACT_LATE_NULL_RULES:
        cond = cond & _col(c).isNotNull()
    return cond


def trimmed(c) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(" \t\n\v\f\r"))


def normalize_code(c) -> Column:
    """Trim surrounding white space and upper-case (SKUs, transaction types)."""
    return F.upper(trimmed(c))
