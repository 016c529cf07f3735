"""Capitation allocation views: totals, truncation loss, exact allocation.

The 14 weights are few and fixed, so per-row totals are written as one
column expression over the weights (no fan-out, no shuffle); only the
per-target views expand rows, through a broadcast of the weight table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import strict_long, sum_or_zero, weighted_share, weights_at_most_one
from ledgerspark.plans.revenue import capitation_shares, inline_weights
from ledgerspark.rules import DEFAULT_REVENUE_RULES, RevenueRules


def allocated_total(amount: Column, weights: tuple[tuple[str, float], ...]) -> Column:
    """Sum of the truncated shares of ``amount`` (null for a null amount)."""
    total = None
    bounded = weights_at_most_one(weights)
    for _, w in weights:
        share = weighted_share(amount, F.lit(float(w)), bounded)
        total = share if total is None else total + share
    return total


def allocation_loss(capitation: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Per capitation row with an amount: its allocated total and the pesos
    the truncation leaves unallocated."""
    rows = capitation.filter(F.col("amount").isNotNull())
    allocated = allocated_total(F.col("amount"), rules.weights)
    return rows.select("line_id", "period_id", "amount", allocated.alias("allocated")).withColumn(
        "lost", F.col("amount") - F.col("allocated"))


def capitation_by_period(capitation: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Capitation received and distributed per month."""
    allocated = allocated_total(F.col("amount"), rules.weights)
    per_row = capitation.select("period_id", "amount", allocated.alias("allocated"))
    return per_row.groupBy("period_id").agg(
        sum_or_zero("amount").alias("received"),
        sum_or_zero("allocated").alias("allocated"),
        F.count(F.lit(1)).alias("rows"),
    ).select("period_id", "received", "allocated",
             (F.col("received") - F.col("allocated")).alias("lost"), "rows")


def capitation_by_target(capitation: DataFrame, rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Allocated capitation per month and target account."""
    shares = capitation_shares(capitation, inline_weights(capitation.sparkSession, rules),
                               weights_at_most_one(rules.weights))
    return shares.groupBy("period_id", "target_account").agg(
        sum_or_zero("share").alias("allocated"), F.count(F.lit(1)).alias("rows"))


def largest_remainder_allocation(capitation: DataFrame,
                                 rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Allocate each capitation amount so the 14 whole-peso shares add up to it.

    Each share starts as the truncated weighted amount; the rest r is given
    one peso each (with the sign of r) to the |r| targets with the largest
    dropped fractions, ties to the lower account code. Everything happens
    inside one row: the weights become an array that is sorted and exploded,
    so there is no shuffle and no per-row group.
    """
    rows = capitation.filter(F.col("amount").isNotNull())
    amount = F.col("amount").cast("double")
    bounded = weights_at_most_one(rules.weights)
    parts = []
    for account, w in rules.weights:
        exact = amount * F.lit(float(w))
        base = exact.cast("long") if bounded else strict_long(exact, "share")
        parts.append(F.struct(
            (-F.abs(exact - base.cast("double"))).alias("neg_frac"),
            F.lit(account).alias("account"),
            base.alias("base")))
    ordered = F.sort_array(F.array(*parts))
    with_parts = rows.select("line_id", "period_id", "amount", ordered.alias("parts"))
    rest = F.col("amount") - F.aggregate("parts", F.lit(0).cast("long"), lambda acc, p: acc + p["base"])
    exploded = with_parts.select("line_id", "period_id", rest.alias("rest"),
                                 F.posexplode("parts").alias("pos", "part"))
    # The rest is below the number of targets unless the amount is too large
    # for exact double products; then every target takes its part of it.
    targets = len(rules.weights)
    over = F.abs(F.col("rest")) % targets
    each = ((F.abs(F.col("rest")) - over) / targets).cast("long") + (F.col("pos") < over).cast("long")
    bump = F.signum(F.col("rest")).cast("long") * each
    return exploded.select("line_id", "period_id", F.col("part.account").alias("account"),
                           (F.col("part.base") + bump).alias("share"))


def capitation_weight_drift(current_revenue: DataFrame, calendar: DataFrame,
                            rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Per calendar year and target account: the fixed allocation weight
    against the account's actual share of the targets' own revenue.

    The capitation account is one of its own targets but has no revenue of
    its own besides capitation, so it is left out and the other weights are
    rescaled to sum to one. Actual revenue is the amount of the current
    lines of calendar months on each target account; every target appears
    in every calendar year, with 0 revenue when it has no lines, and the
    share is null when the targets took nothing that year. ``drift`` is the
    share minus the weight: positive when the account earns more on its own
    than its weight gives it.
    """
    targets = [(a, float(w)) for a, w in rules.weights if a != rules.source_account]
    scale = sum(w for _, w in targets)
    months = calendar.select("period_id", F.year("period_date").alias("year"))
    # One row per calendar year and target: the weights are a literal array,
    # so the grid grows with the calendar only.
    grid = (months.select("year").distinct()
            .select("year", F.explode(F.array(*[
                F.struct(F.lit(a).alias("account"), F.lit(w / scale).alias("weight")) for a, w in targets
            ])).alias("__t"))
            .select("year", "__t.account", "__t.weight"))
    earned = (current_revenue.filter(F.col("account").isin([a for a, _ in targets]))
              .join(months, "period_id")
              .groupBy("year", "account").agg(sum_or_zero("amount").alias("revenue")))
    joined = grid.join(earned, ["year", "account"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("long")))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return joined.select("year", "account", "weight", "revenue", share.alias("actual_share")).withColumn(
        "drift", F.col("actual_share") - F.col("weight"))
