"""Runnable jobs over a folder of input tables: the ledgers and their steps.

Each job takes a ``SparkSession`` and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import weighted_share, weights_at_most_one
from ledgerspark.operators.columns import drop_columns
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.rank import ordinal_rank as rank_rows
from ledgerspark.operators.reshape import unpivot_measures as unpivot
from ledgerspark.operators.setops import distinct_rows as distinct
from ledgerspark.operators.setops import union_all as stack
from ledgerspark.plans import cost, revenue
from ledgerspark.rules import DEFAULT_COST_RULES as COST
from ledgerspark.rules import DEFAULT_REVENUE_RULES as REV
from ledgerspark.session import ensure_ansi
from ledgerspark.sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    ensure_ansi(spark)
    return Tables(spark, folder)


# ---- cost side ----------------------------------------------------------

def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cost sheet without area, subtotal, share and overhead columns."""
    return drop_columns(_tables(spark, folder).cost_matrix, COST.discarded)


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows of the cost sheet, all 51 columns."""
    return cost.detail_rows(_tables(spark, folder).cost_matrix)


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row x measure as (period, position, cost_center, concept, value)."""
    wide = _tables(spark, folder).cost_matrix
    return unpivot(wide, COST.ids, COST.measures, "concept", "value")


def strict_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The cost sheet's measures truncated to 64-bit integers."""
    return cost.truncate_measures(_tables(spark, folder).cost_matrix)


def normalize_cost_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long cost lines of the detail rows."""
    return cost.normalize_cost_matrix(_tables(spark, folder).cost_matrix)


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Cost lines that feed the pharmacy pool."""
    return cost.pooled_lines(normalize_cost_matrix(spark, folder))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy pool total per period."""
    return cost.pool_totals(filter_in(spark, folder))


def pool_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost lines with the pooled concepts moved to the pharmacy line."""
    return cost.pool_costs(normalize_cost_matrix(spark, folder))


def classify_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled cost lines with date, unit and category."""
    t = _tables(spark, folder)
    return cost.classify_costs(pool_costs(spark, folder), t.calendar, t.centers, t.concepts)


def signed_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Classified cost lines with their negated amount."""
    return cost.with_signed_amount(classify_costs(spark, folder), -1)


def cost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The cost ledger in the report schema."""
    t = _tables(spark, folder)
    return cost.cost_ledger(t.cost_matrix, t.calendar, t.centers, t.concepts)


def sheet_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected cost-sheet columns with role and presence."""
    return cost.sheet_schema_check(_tables(spark, folder).cost_matrix)


# ---- revenue side -------------------------------------------------------

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue reduced to the four sheet columns."""
    return revenue.sheet_columns(_tables(spark, folder).revenue)


def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """The capitation revenue rows."""
    return revenue.capitation_rows(_tables(spark, folder).revenue)


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows of other, non-null accounts."""
    return revenue.other_rows(_tables(spark, folder).revenue)


def cross_join(spark: SparkSession, folder: str) -> DataFrame:
    """Capitation rows paired with every allocation weight."""
    cap = filter_equal(spark, folder).select("line_id", "period_id", "account", "carried", "amount")
    return revenue.pair_with_weights(cap, revenue.inline_weights(spark, REV))


def weighted_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each capitation share, truncated to whole pesos."""
    return cross_join(spark, folder).select(
        "line_id", "target_account",
        weighted_share("amount", "weight", weights_at_most_one(REV.weights)).alias("share"))


def ordinal_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Capitation rows numbered 1..n in whole-row order."""
    cap = filter_equal(spark, folder)
    return rank_rows(cap, ["line_id", "period_id", "account", "carried", "amount", "loaded_at"], "rank")


def allocate_by_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lines after the capitation split."""
    return revenue.allocate_by_weights(_tables(spark, folder).revenue, REV)


def lookup_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated lines with chart-of-accounts columns (left join)."""
    t = _tables(spark, folder)
    return revenue.attach_accounts(allocate_by_weights(spark, folder), t.accounts)


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated lines with no functional unit."""
    return revenue.unclassified_lines(lookup_join_keys(spark, folder))


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated lines that found a functional unit."""
    return revenue.classified_lines(lookup_join_keys(spark, folder))


def lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows dated through the calendar (left join)."""
    t = _tables(spark, folder)
    return lookup_join(t.revenue, t.calendar, "period_id", ["period", "period_date"])


def classify_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated lines with description, unit, centre, month and date."""
    t = _tables(spark, folder)
    return revenue.classify_revenue(allocate_by_weights(spark, folder), t.accounts, t.calendar)


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Classified revenue lines tagged with category and signed amount."""
    return revenue.tag_revenue(classify_revenue(spark, folder), REV)


def revenue_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue ledger in the report schema."""
    t = _tables(spark, folder)
    return revenue.revenue_ledger(t.revenue, t.accounts, t.calendar, REV)


def unclassified_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that cannot be classified, after allocation."""
    t = _tables(spark, folder)
    return revenue.unclassified_accounts(allocate_by_weights(spark, folder), t.accounts)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue with exact repeats collapsed."""
    return distinct(_tables(spark, folder).revenue)


# ---- both sides ---------------------------------------------------------

def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Cost ledger and revenue ledger stacked, types checked."""
    return stack(cost_ledger(spark, folder), revenue_ledger(spark, folder))


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the financial report (cost lines then revenue lines)."""
    return union_all(spark, folder)
