"""Item master operators: numeric parsing, cleansing report, current versions,
price changes, code conflicts and same-product clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.numeric import safe_to_decimal, strip_non_numeric
from stockledger.functions.rules import normalize_code, trimmed
from stockledger.operators.graph import connected_components
from stockledger.operators.history import version_history
from stockledger.schemas import ITEM_NUMERIC_COLUMNS


def normalized_items(items: DataFrame) -> DataFrame:
    """Item rows keyed by trimmed, upper-cased SKU; rows without a SKU dropped."""
    return (items.withColumn("__sku", normalize_code("sku"))
            .where(F.col("__sku").isNotNull() & (F.col("__sku") != "")))


def parse_item_numbers(items: DataFrame) -> DataFrame:
    """Each item row with its four numeric-text columns read by the safe-to-decimal rule."""
    return items.select("sku", "updated_at",
                        *[safe_to_decimal(c).alias(c) for c in ITEM_NUMERIC_COLUMNS])


def cleaned_items(items: DataFrame) -> DataFrame:
    """Item rows with the numeric columns replaced by their decimal values."""
    return items.withColumns({c: safe_to_decimal(c) for c in ITEM_NUMERIC_COLUMNS})


def cleanse_numeric_report(items: DataFrame, columns=ITEM_NUMERIC_COLUMNS) -> DataFrame:
    """Per column: values clean, repaired (characters deleted), failed and missing."""
    aggs = []
    for c in columns:
        raw, parsed = F.col(c), safe_to_decimal(c)
        untouched = F.length(strip_non_numeric(c)) == F.length(raw)
        aggs += [F.count_if(raw.isNull()).alias(f"{c}__null"),
                 F.count_if(parsed.isNotNull() & untouched).alias(f"{c}__clean"),
                 F.count_if(parsed.isNotNull() & ~untouched).alias(f"{c}__repaired"),
                 F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"{c}__failed")]
    counts = items.agg(F.count(F.lit(1)).alias("total_count"), *aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__null`, `{c}__clean`, `{c}__repaired`, `{c}__failed`" for c in columns)
    return counts.selectExpr(
        "total_count",
        f"stack({len(columns)}, {stacked}) AS (column_name, null_count, clean_count, "
        "repaired_count, failed_count)"
    ).select("column_name", "total_count",
             *[F.col(x).cast("bigint").alias(x) for x in
               ("null_count", "clean_count", "repaired_count", "failed_count")])


def latest_item_master(items: DataFrame) -> DataFrame:
    """One row per normalized SKU: its latest version, numbers parsed, version count.

    The latest row is the greatest (updated_at, then all columns) per SKU,
    found with a ``max`` over a struct so duplicates collapse in the partial
    aggregate before the shuffle.
    """
    ordered = ["updated_at"] + items.columns
    latest = (normalized_items(items)
              .groupBy("__sku")
              .agg(F.max(F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(ordered)]))
                   .alias("__row"), F.count(F.lit(1)).alias("versions")))
    picked = latest.select(F.col("__sku").alias("sku"), "versions",
                           *[F.col(f"__row.k{i}").alias(c) for i, c in enumerate(ordered)
                             if i > 0 and c != "sku"])
    return picked.select("sku", "upc", "product_name", "category",
                         *[safe_to_decimal(c).alias(c) for c in ITEM_NUMERIC_COLUMNS],
                         "currency", "updated_at", "versions")


def item_price_changes(items: DataFrame) -> DataFrame:
    """List-price changes between consecutive versions of each normalized SKU."""
    cols = items.columns
    order = [F.col("updated_at").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy("__sku").orderBy(*order)
    seq = (normalized_items(items)
           .withColumn("list_price_dec", safe_to_decimal("list_price"))
           .withColumn("__n", F.row_number().over(w))
           .withColumn("previous_price", F.lag("list_price_dec").over(w)))
    changed = seq.where((F.col("__n") > 1)
                        & ~F.col("list_price_dec").eqNullSafe(F.col("previous_price")))
    prev, cur = F.col("previous_price").cast("double"), F.col("list_price_dec").cast("double")
    return changed.select(F.col("__sku").alias("sku"), "updated_at", "previous_price",
                          F.col("list_price_dec").alias("list_price"),
                          F.when(prev != 0, (cur - prev) / prev * 100).alias("change_pct"))


def _sku_upc_pairs(items: DataFrame) -> DataFrame:
    return (items.select(normalize_code("sku").alias("sku"), trimmed("upc").alias("upc"))
            .where((F.col("sku") != "") & (F.col("upc") != ""))
            .distinct())


def sku_upc_conflicts(items: DataFrame) -> DataFrame:
    """SKUs with several UPCs and UPCs with several SKUs, with the sorted others."""
    pairs = _sku_upc_pairs(items)

    def side(kind, key, other):
        return (pairs.groupBy(key)
                .agg(F.count(F.lit(1)).alias("other_count"),
                     F.sort_array(F.collect_list(other)).alias("others"))
                .where(F.col("other_count") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("key_value"),
                        "other_count", "others"))

    return side("sku_many_upc", "sku", "upc").unionByName(side("upc_many_sku", "upc", "sku"))


def item_clusters(items: DataFrame) -> DataFrame:
    """SKUs linked, directly or through other SKUs, by a shared UPC.

    Connected components of the graph whose nodes are SKUs and UPCs, so that no
    pairs of SKUs are formed.  A cluster is named by its least SKU; a SKU without
    a UPC is a cluster of its own.
    """
    skus = (items.select(normalize_code("sku").alias("sku")).where(F.col("sku") != "")
            .distinct())
    links = _sku_upc_pairs(items).select(F.concat(F.lit("s"), "sku").alias("sku_node"),
                                         F.concat(F.lit("u"), "upc").alias("upc_node"))
    parts = (connected_components(links, "sku_node", "upc_node")
             .where(F.col("node").startswith("s"))
             .select(F.expr("substr(node, 2)").alias("sku"), "component"))
    named = parts.groupBy("component").agg(F.min("sku").alias("cluster_id"),
                                           F.count(F.lit(1)).alias("cluster_size"))
    return (skus.join(parts.join(named, "component"), "sku", "left")
            .select("sku", F.coalesce("cluster_id", "sku").alias("cluster_id"),
                    F.coalesce("cluster_size", F.lit(1)).alias("cluster_size")))


# Item values whose change makes a new version of an item record.
ITEM_VERSION_VALUES = ["upc", "product_name", "category", "unit_cost", "list_price",
                       "weight_kg", "case_pack", "currency"]


def item_master_history(items: DataFrame) -> DataFrame:
    """Slowly changing history of each normalized SKU's item record.

    Versions follow ``updated_at`` (then the values); consecutive records
    with the same stored values are one version.  Numbers are parsed by the
    safe-to-decimal rule.
    """
    keyed = normalized_items(items).withColumn("sku", F.col("__sku")).drop("__sku")
    hist = version_history(keyed, "sku", ITEM_VERSION_VALUES, ["updated_at"], "updated_at")
    return hist.select("sku", "version_no", "upc", "product_name", "category",
                       *[safe_to_decimal(c).alias(c) for c in ITEM_NUMERIC_COLUMNS],
                       "currency", "valid_from", "valid_to", "is_current")
