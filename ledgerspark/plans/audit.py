"""Data-quality checks and reconciliations around the report.

They make visible what the report drops or multiplies silently: rows with
unusable keys, lookup keys listed twice, months the calendar does not know,
repeated and late loads, corrections, and outlying cost cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.medians import lower_medians
from ledgerspark.operators.setops import repeated_rows
from ledgerspark.plans.allocation import allocated_total
from ledgerspark.rules import DEFAULT_COST_RULES, DEFAULT_REVENUE_RULES, CostRules, RevenueRules

COPIES_AT_ONCE = 10_000


def lookup_duplicate_audit(calendar: DataFrame, centers: DataFrame, concepts: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Lookup keys listed in two or more rows of their table.

    A calendar row has two keys, and counts once if they read the same."""
    both = F.array_distinct(F.array("period", F.col("period_id").cast("string")))
    keys = [
        calendar.select(F.lit("calendar").alias("lookup"), F.explode(both).alias("key")),
        centers.select(F.lit("centers").alias("lookup"), F.col("cost_center").alias("key")),
        concepts.select(F.lit("concepts").alias("lookup"), F.col("concept").alias("key")),
        accounts.select(F.lit("accounts").alias("lookup"), F.col("account").alias("key")),
    ]
    stacked = reduce(DataFrame.unionByName, keys).filter(F.col("key").isNotNull())
    return stacked.groupBy("lookup", "key").agg(F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") >= 2)


def unmatched_periods(cost_lines: DataFrame, revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Month keys of the facts that are null or unknown to the calendar."""
    known_periods = calendar.select("period").distinct()
    known_ids = calendar.select("period_id").distinct()
    cost = cost_lines.join(known_periods, "period", "left_anti").select(
        F.lit("cost").alias("source"), F.col("period").alias("key"), "amount")
    rev = revenue.select("period_id", "amount").join(known_ids, "period_id", "left_anti").select(
        F.lit("revenue").alias("source"), F.col("period_id").cast("string").alias("key"), "amount")
    return cost.unionByName(rev).groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))


def _first_reason(checks: list[tuple[str, F.Column]]) -> F.Column:
    out = None
    for reason, cond in reversed(checks):
        out = F.when(cond, F.lit(reason)) if out is None else F.when(cond, F.lit(reason)).otherwise(out)
    return out


def checked_cost_rows(wide: DataFrame, calendar: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """The cost sheet with ``reason``, the first check that a row fails; null
    for usable rows. Repeats are not looked for."""
    known = calendar.select(F.col("period").alias("__p")).distinct()
    flagged = wide.join(known, wide["period"] == known["__p"], "left").withColumn(
        "__known", F.col("__p").isNotNull()).drop("__p")
    center = F.col("cost_center")
    subtotals = [c for c in rules.excluded_centers if c != ""]
    reason = _first_reason([
        ("null_center", center.isNull()),
        ("empty_center", center == ""),
        ("subtotal", center.isin(*subtotals)),
        ("null_period", F.col("period").isNull()),
        ("unknown_period", ~F.col("__known")),
        ("null_position", F.col("position").isNull()),
    ])
    return flagged.withColumn("reason", reason).drop("__known")


def cost_matrix_validation(wide: DataFrame, calendar: DataFrame,
                           rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Cost-sheet rows the ledger cannot use, each with its first failing check.

    Of k identical rows that pass the other checks, k - 1 are reported as
    repeated. Repeats are found through a row hash first (see
    ``repeated_rows``), so full sheet rows are shuffled only when they may
    be repeats, and a row repeated a million times is combined on the map
    side instead of being gathered in one task.
    """
    checked = checked_cost_rows(wide, calendar, rules)
    failed = checked.filter(F.col("reason").isNotNull()).select("period", "position", "cost_center", "reason")
    repeats = repeated_rows(checked.filter(F.col("reason").isNull()).drop("reason"), "__n")
    # One row per extra copy, dealt in blocks so that no array grows with their number.
    blocks = repeats.select("period", "position", "cost_center", "__n",
                            F.explode(F.sequence(F.lit(2), F.col("__n"), F.lit(COPIES_AT_ONCE))).alias("__from"))
    last = F.least(F.col("__n"), F.col("__from") + (COPIES_AT_ONCE - 1))
    repeated = blocks.select("period", "position", "cost_center", F.lit("repeated").alias("reason"),
                             F.explode(F.sequence("__from", last)).alias("__i")).drop("__i")
    return failed.unionByName(repeated)


def checked_revenue(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue rows with ``reason``, the first check of account, month and
    amount that a row fails; null for usable rows."""
    known = calendar.select(F.col("period_id").alias("__pid")).distinct()
    flagged = revenue.join(known, revenue["period_id"] == known["__pid"], "left")
    account = F.col("account")
    reason = _first_reason([
        ("null_account", account.isNull()),
        ("malformed_account", ~account.rlike(r"^[0-9]{10}\z")),
        ("null_period", F.col("period_id").isNull()),
        ("unknown_period", F.col("__pid").isNull()),
        ("null_amount", F.col("amount").isNull()),
    ])
    return flagged.withColumn("reason", reason).drop("__pid")


def revenue_validation(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue rows with an unusable account, month or amount, with the first
    failing check."""
    return checked_revenue(revenue, calendar).filter(F.col("reason").isNotNull()).select(
        "line_id", "loaded_at", "account", "period_id", "reason")


def duplicate_revenue_lines(revenue: DataFrame) -> DataFrame:
    """Revenue rows loaded two or more times unchanged, with their count."""
    return repeated_rows(revenue, "copies")


def late_revenue_lines(revenue: DataFrame, close_days: int = 45,
                       first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Rows loaded after their month was due to close.

    A month is due ``close_days`` days after the first instant of the next
    month (UTC). Times are compared as absolute instants, so the session
    time zone plays no part.
    """
    pid = F.col("period_id")
    year, month = F.floor(pid / 100), pid % 100
    valid = pid.isNotNull() & (year >= first_year) & (year <= last_year) & (month >= 1) & (month <= 12)
    rows = revenue.filter(valid)
    start = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    # Only valid months reach the date constructor, whatever order the
    # optimizer gives the filters.
    due_days = F.when(valid, F.unix_date(F.date_add(F.add_months(start, 1), close_days)).cast("long"))
    day_us = 86_400_000_000
    late_us = F.unix_micros(F.col("loaded_at")) - due_days * F.lit(day_us)
    return rows.withColumn("__late_us", late_us).filter(F.col("__late_us") > 0).select(
        "line_id", "period_id", "account", "amount", "loaded_at",
        F.floor(F.col("__late_us") / F.lit(day_us)).cast("long").alias("days_late"))


def restated_periods(revenue: DataFrame) -> DataFrame:
    """Per month of the current version: lines corrected after their first
    load, and the first, current and changed amounts."""
    # Structs led by loaded_at pick the first and the current version; rows
    # equal in (line_id, loaded_at) are copies, so ties do not matter.
    per_line = revenue.groupBy("line_id").agg(
        F.min(F.struct("loaded_at", "amount")).alias("__first"),
        F.max(F.struct("loaded_at", "amount", "period_id")).alias("__last"))
    restated = per_line.filter(F.col("__first.loaded_at") < F.col("__last.loaded_at")).select(
        F.col("__first.amount").alias("first_amount"), F.col("__last.amount").alias("current_amount"),
        F.col("__last.period_id").alias("period_id"))
    return restated.groupBy("period_id").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("first_amount").alias("first_amount"),
        sum_or_zero("current_amount").alias("current_amount"),
    ).withColumn("change", F.col("current_amount") - F.col("first_amount"))


def revenue_reconciliation(revenue: DataFrame, with_accounts: DataFrame,
                           rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Per month: input revenue and where it went (null account, truncation,
    reported, unclassified) and any unexplained difference."""
    is_cap = F.col("account") == F.lit(rules.source_account)
    lost = F.when(is_cap, F.col("amount") - allocated_total(F.col("amount"), rules.weights))
    inputs = revenue.groupBy("period_id").agg(
        sum_or_zero("amount").alias("input"),
        sum_or_zero(F.when(F.col("account").isNull(), F.col("amount"))).alias("null_account"),
        sum_or_zero(lost).alias("truncation"),
    )
    unit = F.col("functional_unit")
    outputs = with_accounts.groupBy(F.col("period_id").alias("__pid")).agg(
        sum_or_zero(F.when(unit.isNotNull(), F.col("amount"))).alias("reported"),
        sum_or_zero(F.when(unit.isNull(), F.col("amount"))).alias("unclassified"),
    )
    joined = inputs.join(outputs, inputs["period_id"].eqNullSafe(outputs["__pid"]), "left")
    allocated = F.col("input") - F.col("null_account") - F.col("truncation")
    reported = F.coalesce(F.col("reported"), F.lit(0).cast("long"))
    unclassified = F.coalesce(F.col("unclassified"), F.lit(0).cast("long"))
    return joined.select(
        "period_id", "input", "null_account", "truncation", allocated.alias("allocated"),
        reported.alias("reported"), unclassified.alias("unclassified"),
        (allocated - reported - unclassified).alias("diff"))


def cost_outlier_lines(lines: DataFrame, min_lines: int = 6, threshold: float = 5.0) -> DataFrame:
    """Cost lines far from their centre and concept's median (robust z-test).

    A line is flagged when |amount - median| > threshold x MAD in groups of
    at least ``min_lines`` lines with a non-zero MAD (lower medians).

    Lines with equal amounts are counted before they move, and no task needs
    to hold all amounts of a group (see ``lower_medians``).
    """
    groups = ["cost_center", "concept"]
    counted = lines.groupBy(*groups, "amount").agg(F.count(F.lit(1)).alias("copies"))
    middles = lower_medians(counted, groups, "amount", "copies")
    distance = F.abs(F.col("amount") - F.col("median"))
    distances = counted.join(middles, groups).withColumn("distance", distance)
    spread = lower_medians(distances, [*groups, "median", "n"], "distance", "copies", "mad", "lines")
    judged = spread.where((F.col("n") >= min_lines) & (F.col("mad") > 0)).drop("lines")
    return lines.join(judged, groups).where(distance > F.lit(threshold) * F.col("mad")).select(
        "period", "position", "cost_center", "concept", "amount", "median", "mad", "n")
