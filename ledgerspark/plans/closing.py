"""Views for closing a month and steering the rest of the year: sources that
stopped posting, where yearly costs will end, and how costs follow services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero

REGULAR_MONTHS = 3  # with postings in a row, before a month without any is worth a question


def missing_postings(current_revenue: DataFrame, cost_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accounts and cost items without postings in a month, although they had
    some in each of the ``REGULAR_MONTHS`` months before.

    ``current_revenue`` has one row per revenue line, ``cost_lines`` one per
    cost cell. Every month with postings counts for itself and as one of the
    months before the next ones, so one grouping finds the gaps.
    """
    months = calendar.select("period_id", "period", "period_date")
    revenue = (current_revenue.where(F.col("account").isNotNull()).join(months, "period_id")
               .select(F.lit("revenue").alias("kind"), F.col("account").alias("source"), F.lit(None).cast("string").alias("concept"),
                       "period_date", "amount"))
    costs = cost_lines.join(months, "period").select(
        F.lit("cost").alias("kind"), F.col("cost_center").alias("source"), "concept", "period_date", "amount")
    source = ["kind", "source", "concept"]
    monthly = revenue.unionByName(costs).groupBy(*source, "period_date").agg(sum_or_zero("amount").alias("amount"))
    later = F.explode(F.sequence(F.lit(0), F.lit(REGULAR_MONTHS))).alias("later")
    reached = monthly.select(*source, "period_date", "amount", later).withColumn("period_date", F.add_months("period_date", F.col("later")))
    gaps = (reached.groupBy(*source, "period_date")
            .agg(F.count_if(F.col("later") == 0).alias("own"), F.count_if(F.col("later") > 0).alias("before"), F.sum("amount").alias("prior_amount"))
            .where((F.col("own") == 0) & (F.col("before") == REGULAR_MONTHS)))
    return gaps.join(months, "period_date").select("kind", "period", "source", "concept", "prior_amount")


def year_end_outlook(cost_ledger: DataFrame, budget: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each month, unit and category the cost so far, the budget of the
    months left, and how far both together exceed the year's budget.

    Costs and budget are summed per month first; each of these few sums then
    meets the calendar months of its year.
    """
    key, nothing = ["year", "month", "functional_unit", "category"], F.lit(None).cast("long")
    named_month = F.when(F.col("period").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), F.to_date(F.concat("period", F.lit("-01"))))

    def monthly(rows: DataFrame, date, actual, planned) -> DataFrame:
        return rows.select(F.year(date).alias("year"), F.month(date).alias("month"), "functional_unit", "category",
                           actual.alias("actual"), planned.alias("budget")).where(F.col("year").isNotNull())

    both = monthly(cost_ledger, F.col("period_date"), F.col("amount"), nothing).unionByName(
        monthly(budget, named_month, nothing, F.col("amount")))
    sums = both.groupBy(*key).agg(sum_or_zero("actual").alias("actual"), sum_or_zero("budget").alias("budget"))
    months = calendar.select("period", F.year("period_date").alias("year"), F.month("period_date").alias("until"))
    past = F.col("month") <= F.col("until")
    out = sums.join(months, "year").groupBy("period", "functional_unit", "category").agg(
        sum_or_zero(F.when(past, F.col("actual"))).alias("actual_to_date"),
        sum_or_zero(F.when(~past, F.col("budget"))).alias("remaining_budget"), sum_or_zero("budget").alias("year_budget"))
    outlook = F.col("actual_to_date") + F.col("remaining_budget")
    return out.select("period", "functional_unit", "category", "actual_to_date", "remaining_budget", outlook.alias("outlook"),
                      "year_budget", (outlook - F.col("year_budget")).alias("overrun"))


def cost_behavior_by_unit(current_revenue: DataFrame, cost_ledger: DataFrame, accounts: DataFrame, calendar: DataFrame,
                          source_account: str) -> DataFrame:
    """Each unit's fixed monthly cost and its cost per service rendered, from a
    least-squares line over the months that have both.

    ``carried`` counts services, except on ``source_account``. The line is
    null for a unit whose number of services never changes.
    """
    per_account = (current_revenue.where(F.col("account") != source_account).groupBy("period_id", "account")
                   .agg(sum_or_zero("carried").alias("carried")))
    units = accounts.where(F.col("functional_unit").isNotNull()).select("account", "functional_unit")
    services = (per_account.join(units, "account").join(calendar.select("period_id", "period_date"), "period_id")
                .groupBy("functional_unit", "period_date").agg(F.sum("carried").cast("double").alias("services")))
    costs = (cost_ledger.where(F.col("functional_unit").isNotNull() & F.col("period_date").isNotNull())
             .groupBy("functional_unit", "period_date").agg(sum_or_zero("amount").cast("double").alias("cost")))
    varies = F.min("services") < F.max("services")
    return services.join(costs, ["functional_unit", "period_date"]).groupBy("functional_unit").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(varies, F.regr_intercept("cost", "services")).alias("fixed_cost"),
        F.when(varies, F.regr_slope("cost", "services")).alias("cost_per_service"),
        F.when(varies & (F.min("cost") < F.max("cost")), F.regr_r2("cost", "services")).alias("r_squared"))
