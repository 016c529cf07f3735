"""Revenue side of the report: account lines -> allocated, classified ledger.

Capitation rows are split by a broadcast cross join with the fixed weight
table (its size is the number of weights, so the broadcast is bounded) and
stacked with the other rows: no shuffle. Classification is two checked
broadcast lookups; the exception list is one distinct, aggregated on the
map side first so the hot capitation targets never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import weighted_share, weights_at_most_one
from ledgerspark.operators.columns import select_columns
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.setops import union_all
from ledgerspark.plans.cost import to_report_columns
from ledgerspark.rules import DEFAULT_REVENUE_RULES, RevenueRules

SHEET_COLUMNS = ("period_id", "account", "carried", "amount")


def inline_weights(spark: SparkSession, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """The allocation rule as a table of (target_account, weight)."""
    return spark.createDataFrame(list(rules.weights), "target_account string, weight double")


def sheet_columns(revenue: DataFrame) -> DataFrame:
    """The four columns of the source revenue sheet, in sheet order."""
    return select_columns(revenue, SHEET_COLUMNS)


def capitation_rows(revenue: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Rows of the capitation account (exact text; variants are other accounts)."""
    return revenue.filter(F.col("account") == F.lit(rules.source_account))


def other_rows(revenue: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Rows of every other account; null accounts match neither side."""
    return revenue.filter(F.col("account") != F.lit(rules.source_account))


def pair_with_weights(capitation: DataFrame, weights: DataFrame) -> DataFrame:
    """Each capitation row paired with each weight.

    The weight table has one row per target account, so it is broadcast and
    the pairing is a map-side nested loop with no shuffle of the capitation
    rows. Spark can't tell that such a table is small; without the hint it would
    read all revenue again for each partition of the weights."""
    return capitation.crossJoin(F.broadcast(weights.select("target_account", "weight")))


def capitation_shares(capitation: DataFrame, weights: DataFrame, weight_at_most_one: bool = False) -> DataFrame:
    """``pair_with_weights`` plus ``share``, the truncated weighted amount.

    Pass ``weight_at_most_one`` when every weight is known to lie in [-1, 1]."""
    return pair_with_weights(capitation, weights).withColumn(
        "share", weighted_share("amount", "weight", weight_at_most_one))


def allocate_by_weights(revenue: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES,
                        weights: DataFrame | None = None) -> DataFrame:
    """Replace each capitation row by one truncated share per target account
    and keep every other row with a non-null account.

    Allocation runs once: the share kept by the capitation account itself is
    not split again. Remainders of the truncation are lost.
    """
    bounded = False
    if weights is None:
        weights = inline_weights(revenue.sparkSession, rules)
        bounded = weights_at_most_one(rules.weights)
    shares = capitation_shares(capitation_rows(revenue, rules), weights, bounded).select(
        "period_id", F.col("target_account").alias("account"), "carried",
        F.col("share").alias("amount"))
    return union_all(sheet_columns(other_rows(revenue, rules)), shares.select(*SHEET_COLUMNS))


def attach_accounts(allocated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left lookup of description, unit and centre by exact account text."""
    return lookup_join(allocated, accounts, "account",
                       ["concept", "functional_unit", "cost_center"])


def unclassified_lines(with_accounts: DataFrame) -> DataFrame:
    """Lines whose account is missing from the chart or has no unit there."""
    return with_accounts.filter(F.col("functional_unit").isNull())


def classified_lines(with_accounts: DataFrame) -> DataFrame:
    """Lines whose account found a functional unit."""
    return with_accounts.filter(F.col("functional_unit").isNotNull())


def unclassified_accounts(allocated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (account, concept, cost_center) of the unclassified lines."""
    lines = unclassified_lines(attach_accounts(allocated, accounts))
    return lines.select("account", "concept", "cost_center").distinct()


def classify_revenue(allocated: DataFrame, accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classified lines with month label and date from the calendar."""
    lines = classified_lines(attach_accounts(allocated, accounts))
    return lookup_join(lines, calendar, "period_id", ["period", "period_date"])


def tag_revenue(classified: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Add the revenue category literal and the signed amount (= amount)."""
    return classified.withColumns({"category": F.lit(rules.category),
                                   "signed_amount": F.col("amount").cast("long")})


def revenue_ledger(revenue: DataFrame, accounts: DataFrame, calendar: DataFrame,
                   rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Allocated, classified revenue lines in the report schema."""
    allocated = allocate_by_weights(revenue, rules)
    classified = classify_revenue(allocated, accounts, calendar)
    return to_report_columns(tag_revenue(classified, rules))
