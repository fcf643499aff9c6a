"""Report jobs over the stored header and transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.functions.dates import utc_date
from stockledger.operators import (analytics, joins, ledger, lots, movement, quality,
                                   restatement, summaries, valuation)
from stockledger.operators.history import first_loaded_headers, first_loaded_transactions
from stockledger.session import cut_lineage, fresh_namespace
from stockledger.sources.feeds import (INVENTORY_TABLES, read_table, table_path, txn_feed,
                                       txn_feed_v2)
from stockledger.sources.tables import qualified, save_new_table


def fiscal_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers, transactions, value and mean price per fiscal month of the headers."""
    return summaries.fiscal_summary(read_table(spark, data_dir, "stock_header"),
                                    read_table(spark, data_dir, "stock_txn"))


def fiscal_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fiscal summary with quarter, year and total subtotals."""
    return summaries.fiscal_rollup(read_table(spark, data_dir, "stock_header"),
                                   read_table(spark, data_dir, "stock_txn"))


def txn_header_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their header's location."""
    return joins.txn_with_header(read_table(spark, data_dir, "stock_txn"),
                                 read_table(spark, data_dir, "stock_header"))


def txn_calendar_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with the Gregorian fiscal attributes of their own day."""
    return joins.txn_with_calendar(read_table(spark, data_dir, "stock_txn"))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the transaction table breaking each quality rule."""
    return quality.quality_report(read_table(spark, data_dir, "stock_txn"))


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each inventory table."""
    return quality.row_counts({t: read_table(spark, data_dir, t) for t in INVENTORY_TABLES})


def preview_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 transaction rows in a repeatable order."""
    return analytics.preview(read_table(spark, data_dir, "stock_txn"), 20, ["transaction_id"])


def location_period_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, quantity and value per header location and transaction month."""
    return summaries.location_period_value(read_table(spark, data_dir, "stock_header"),
                                           read_table(spark, data_dir, "stock_txn"))


def month_over_month_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location month's value against the previous calendar month."""
    return summaries.month_over_month_value(location_period_value_job(spark, data_dir))


def txn_calendar_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, value and mean price per Gregorian month of the transaction day."""
    return summaries.txn_calendar_summary(read_table(spark, data_dir, "stock_txn"))


def fiscal_summary_445_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, value and mean price per 4-4-5 period of the transaction day."""
    return summaries.fiscal_summary_445(read_table(spark, data_dir, "stock_txn"))


def daily_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, quantity and value per day and transaction type."""
    return summaries.daily_movement(read_table(spark, data_dir, "stock_txn"))


def stock_position_running_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running net quantity per SKU over first-loaded transactions."""
    txn = first_loaded_transactions(read_table(spark, data_dir, "stock_txn"))
    return summaries.stock_position_running(txn)


def stock_on_hand_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quantity and value per location and SKU."""
    return summaries.stock_on_hand_by_location(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def fiscal_attribution_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a transaction's own month differs from its header's period."""
    return summaries.fiscal_attribution_gap(read_table(spark, data_dir, "stock_header"),
                                            read_table(spark, data_dir, "stock_txn"))


def top_skus_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten SKUs with the highest value in each month."""
    return analytics.top_skus_per_month(read_table(spark, data_dir, "stock_txn"), 10)


def abc_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of SKUs by cumulative value share."""
    txn = first_loaded_transactions(read_table(spark, data_dir, "stock_txn"))
    return analytics.abc_classification(txn)


def approx_distinct_skus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SKUs per location and month."""
    return analytics.approx_distinct_skus(read_table(spark, data_dir, "stock_header"),
                                          read_table(spark, data_dir, "stock_txn"))


def approx_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate line-value percentiles per month."""
    return analytics.approx_value_quantiles(read_table(spark, data_dir, "stock_txn"))


def approx_top_skus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs in at least one percent of feed transactions."""
    return analytics.approx_top_skus(read_table(spark, data_dir, "txn_feed"), 0.01)


def audit_sample_job(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                     seed: int = 17) -> DataFrame:
    """Stratified random sample of transaction-header pairs per location."""
    pairs = joins.txn_with_header(read_table(spark, data_dir, "stock_txn"),
                                  read_table(spark, data_dir, "stock_header"))
    pairs = pairs.select("location_id", "transaction_id", "inventory_id", "transaction_date",
                         "total_value")
    return analytics.audit_sample(pairs, "location_id", fraction, seed)


def price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions priced far from their SKU's median price."""
    return analytics.price_outliers(read_table(spark, data_dir, "stock_txn"))


def header_activity_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of feed activity per inventory id (30-minute gaps)."""
    return analytics.header_activity_sessions(read_table(spark, data_dir, "txn_feed"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's quantity per location and SKU from monthly history."""
    return analytics.demand_forecast(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def closing_stock_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net movement and closing position per location, SKU and 4-4-5 period."""
    return summaries.closing_stock_by_period(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def attribution_value_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-period value against transaction-month value per location and month."""
    return summaries.attribution_value_gap(read_table(spark, data_dir, "stock_header"),
                                           read_table(spark, data_dir, "stock_txn"))


def fifo_stock_valuation_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Receipts still in stock when the oldest leave first, with their value and age on day
    ``as_of`` (by default that of the latest transaction)."""
    txn = read_table(spark, data_dir, "stock_txn")
    as_of = as_of or txn.select(F.max(utc_date("transaction_date"))).first()[0]
    return valuation.fifo_stock_valuation(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(txn), as_of)


def outbound_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin on outbound goods per SKU and month, at the unit cost held at the time."""
    return valuation.outbound_margin(
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")),
        read_table(spark, data_dir, "item_feed"))


def period_close_ledger_job(spark: SparkSession, data_dir: str,
                            grace=ledger.GRACE) -> DataFrame:
    """Totals per posting month and transaction month, from ledger entries that are written
    first; late rows and corrections are posted to the month open when they arrive."""
    entries = qualified(fresh_namespace(spark, "ledger"), "ledger_entries")
    feed = txn_feed(spark, table_path(data_dir, "txn_feed"))
    save_new_table(spark, ledger.ledger_entries(feed, grace), entries, "ledger_entries")
    return ledger.posted_totals(spark.table(entries))


def inventory_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound quantity over average stock per SKU and 4-4-5 period."""
    return movement.inventory_turnover(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def stockout_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and for how long each location was out of a SKU."""
    return movement.stockout_periods(
        first_loaded_headers(read_table(spark, data_dir, "stock_header")),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def fiscal_restatement_job(spark: SparkSession, data_dir: str,
                           grace=ledger.GRACE) -> DataFrame:
    """What changed each fiscal month's value since ``grace`` after its end, when it was
    published: late, moved and corrected transactions."""
    feed = txn_feed(spark, table_path(data_dir, "txn_feed"))
    return restatement.fiscal_restatement(
        cut_lineage(restatement.transaction_versions(feed)),
        restatement.header_months(read_table(spark, data_dir, "header_feed"),
                                  read_table(spark, data_dir, "stock_header"), grace))


def expiring_lots_job(spark: SparkSession, data_dir: str, as_of=None,
                      horizon_days: int = 90) -> DataFrame:
    """Lots that expire up to ``horizon_days`` after day ``as_of`` (by default that of the
    latest arrival), with the quantities that came in and went out at each location."""
    feed = txn_feed_v2(spark, table_path(data_dir, "txn_feed_v2"))
    as_of = as_of or feed.select(F.max(utc_date("received_at"))).first()[0]
    locations = lots.current_locations(read_table(spark, data_dir, "header_feed"),
                                       read_table(spark, data_dir, "stock_header"))
    return lots.expiring_lots(feed, locations, as_of, horizon_days)
