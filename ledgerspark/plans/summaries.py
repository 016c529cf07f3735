"""Management views over the ledgers: results, breakdowns, rankings, trends.

Every view aggregates first (partial aggregation on the map side, so skewed
keys are combined before the shuffle) and only then applies windows, whose
partitions are then small: one row per month of a unit, or one row per
centre of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.rules import REVENUE_CATEGORY


def _is_revenue(category: str = REVENUE_CATEGORY):
    return F.col("category").eqNullSafe(F.lit(category))


def monthly_result_by_unit(report: DataFrame, category: str = REVENUE_CATEGORY) -> DataFrame:
    """Revenue, cost, net result and line count per month and unit."""
    rev = _is_revenue(category)
    return report.groupBy("period", "functional_unit").agg(
        sum_or_zero(F.when(rev, F.col("amount"))).alias("revenue"),
        sum_or_zero(F.when(~rev, F.col("amount"))).alias("cost"),
        sum_or_zero("signed_amount").alias("result"),
        F.count(F.lit(1)).alias("lines"),
    )


def cost_by_category(cost_ledger: DataFrame) -> DataFrame:
    """Cost per month, unit and category."""
    return cost_ledger.groupBy("period", "functional_unit", "category").agg(
        F.sum("amount").cast("long").alias("amount"), F.count(F.lit(1)).alias("lines"))


def revenue_by_account_month(allocated: DataFrame) -> DataFrame:
    """Allocated revenue per month and account, before classification."""
    return allocated.groupBy("period_id", "account").agg(
        sum_or_zero("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))


def top_cost_centers(cost_ledger: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` centres by cost in each month (ties to the lower label)."""
    per_center = cost_ledger.groupBy("period", "cost_center").agg(
        F.sum("amount").cast("long").alias("amount"))
    order = Window.partitionBy("period").orderBy(F.col("amount").desc(), F.col("cost_center").asc_nulls_first())
    ranked = per_center.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("period", "rank", "cost_center", "amount")


def year_to_date_result(report: DataFrame) -> DataFrame:
    """Monthly net result per unit and its running total within the year."""
    month = report.filter(F.col("period_date").isNotNull()).groupBy("period_date", "functional_unit").agg(
        sum_or_zero("signed_amount").alias("month"))
    ytd = (Window.partitionBy("functional_unit", F.year("period_date")).orderBy("period_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return month.withColumn("ytd", F.sum("month").over(ytd).cast("long"))


def month_over_month_change(cost_ledger: DataFrame) -> DataFrame:
    """Monthly cost per unit against the unit's previous calendar month."""
    monthly = cost_ledger.filter(F.col("period_date").isNotNull()).groupBy(
        "period_date", "functional_unit").agg(F.sum("amount").cast("long").alias("amount"))
    by_unit = Window.partitionBy("functional_unit").orderBy("period_date")
    prev_date = F.lag("period_date").over(by_unit)
    prev_amount = F.lag("amount").over(by_unit)
    with_prev = monthly.withColumns({"__prev_date": prev_date, "__prev_amount": prev_amount})
    previous = F.when(F.col("__prev_date") == F.add_months(F.col("period_date"), -1),
                      F.col("__prev_amount"))
    return with_prev.select("period_date", "functional_unit", "amount", previous.alias("previous")).withColumn(
        "change", F.col("amount") - F.col("previous"))


def cost_share_by_center(cost_ledger: DataFrame) -> DataFrame:
    """Each centre's share of its unit's monthly cost."""
    per_center = cost_ledger.groupBy("period", "functional_unit", "cost_center").agg(
        F.sum("amount").cast("long").alias("amount"))
    unit_total = F.sum("amount").over(Window.partitionBy("period", "functional_unit"))
    return per_center.withColumn("__unit", unit_total).select(
        "period", "functional_unit", "cost_center", "amount",
        F.when(F.col("__unit") != 0, F.col("amount").cast("double") / F.col("__unit").cast("double")
               ).alias("share"))


def unit_margin_by_year(report: DataFrame, category: str = REVENUE_CATEGORY) -> DataFrame:
    """Yearly revenue, cost, margin and margin ratio per unit, ranked by margin."""
    rev = _is_revenue(category)
    yearly = report.filter(F.col("period_date").isNotNull()).groupBy(
        F.year("period_date").cast("int").alias("year"), "functional_unit").agg(
        sum_or_zero(F.when(rev, F.col("amount"))).alias("revenue"),
        sum_or_zero(F.when(~rev, F.col("amount"))).alias("cost"))
    margin = F.col("revenue") - F.col("cost")
    ratio = F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double"))
    order = Window.partitionBy("year").orderBy(F.col("margin").desc(), F.col("functional_unit").asc_nulls_last())
    return (yearly.withColumn("margin", margin).withColumn("margin_ratio", ratio)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("year", "functional_unit", "revenue", "cost", "margin", "margin_ratio", "rank"))


def pooled_cost_sources(pool_input: DataFrame) -> DataFrame:
    """Per month, centre and concept: the lines and amount moved into the pool."""
    return pool_input.groupBy("period", "cost_center", "concept").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount"))


def unknown_centers(classified_costs: DataFrame) -> DataFrame:
    """Centres whose cost lines have no functional unit."""
    return classified_costs.filter(F.col("functional_unit").isNull()).groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount"))


def approx_distinct_accounts(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per month (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact line count."""
    return revenue.groupBy("period_id").agg(
        F.approx_count_distinct("account", rsd).cast("double").alias("distinct_accounts"),
        F.count(F.lit(1)).alias("lines"))


def amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts per unit.

    Spark's percentile sketch keeps the rank error within n / ``accuracy``
    and merges partial sketches across tasks, so a large unit never needs
    its amounts in one place.
    """
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = ledger.filter(F.col("amount").isNotNull()).groupBy("functional_unit").agg(
        F.count("amount").alias("n"), qs.alias("__q"))
    return agg.select("functional_unit", "n", F.col("__q")[0].cast("long").alias("p50"),
                      F.col("__q")[1].cast("long").alias("p90"), F.col("__q")[2].cast("long").alias("p99"))


def heavy_accounts(revenue: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of a month's lines.

    The counts are exact: the (month, account) count table is partially
    aggregated on the map side, so each task ships at most one row per
    (month, account) whatever the skew, and the chart of accounts bounds it.
    """
    counted = revenue.filter(F.col("account").isNotNull()).groupBy("period_id", "account").agg(
        F.count(F.lit(1)).alias("__n"))
    total = F.sum("__n").over(Window.partitionBy("period_id"))
    share = (F.col("__n").cast("double") / total.cast("double"))
    return counted.select("period_id", "account", share.alias("share")).filter(F.col("share") >= min_share)


def capitation_cost_per_enrolee(current_revenue: DataFrame, cost_ledger: DataFrame, calendar: DataFrame,
                                source_account: str) -> DataFrame:
    """Per month: enrolled patients, capitation received, total cost, and
    both per enrolee.

    ``current_revenue`` should hold one current version per revenue line;
    on capitation lines ``carried`` counts enrolees. Months come from the
    calendar (capitation by ``period_id``, costs by ``period_date``); both
    sides are aggregated per month before they meet.
    """
    cap = current_revenue.filter(F.col("account") == F.lit(source_account)).groupBy("period_id").agg(
        sum_or_zero("carried").alias("enrolees"), sum_or_zero("amount").alias("capitation"))
    dated = cap.join(calendar.select("period_id", "period_date"), "period_id")
    costs = cost_ledger.filter(F.col("period_date").isNotNull()).groupBy("period_date").agg(
        F.sum("amount").cast("long").alias("cost"))
    joined = dated.join(costs, "period_date", "left")
    per = F.col("enrolees").cast("double")
    cost = F.coalesce(F.col("cost"), F.lit(0).cast("long"))
    return joined.select(
        "period_date", "enrolees", "capitation", cost.alias("cost"),
        F.when(F.col("enrolees") != 0, cost.cast("double") / per).alias("cost_per_enrolee"),
        F.when(F.col("enrolees") != 0, F.col("capitation").cast("double") / per).alias("capitation_per_enrolee"))


def unit_cost_per_service(current_revenue: DataFrame, cost_ledger: DataFrame, accounts: DataFrame,
                          calendar: DataFrame, source_account: str) -> DataFrame:
    """Per month and cost centre: services rendered, total cost, and cost
    per service.

    ``current_revenue`` should hold one current version per revenue line;
    ``carried`` counts the services of a line, except on the capitation
    account, where it counts enrolees, so that account is left out. A line
    reaches the centre the chart of accounts gives it (only entries with a
    unit and a centre, as in the revenue ledger); an account listed twice
    under the same centre counts once. Both sides are reduced to one row
    per (month, centre) before the outer join, so a centre with cost and no
    services keeps its cost and has no unit cost.
    """
    per_account = (current_revenue
                   .filter(F.col("account").isNotNull() & (F.col("account") != F.lit(source_account)))
                   .groupBy("period_id", "account").agg(sum_or_zero("carried").alias("__services")))
    chart = (accounts.filter(F.col("functional_unit").isNotNull() & F.col("cost_center").isNotNull())
             .select("account", "cost_center").distinct())
    dated = (per_account.join(chart, "account")
             .join(calendar.select("period_id", "period_date"), "period_id"))
    services = dated.groupBy("period_date", "cost_center").agg(F.sum("__services").alias("services"))
    costs = (cost_ledger.filter(F.col("period_date").isNotNull() & F.col("cost_center").isNotNull())
             .groupBy("period_date", "cost_center").agg(F.sum("amount").cast("long").alias("cost")))
    joined = services.join(costs, ["period_date", "cost_center"], "full")
    n = F.coalesce(F.col("services"), F.lit(0).cast("long"))
    cost = F.coalesce(F.col("cost"), F.lit(0).cast("long"))
    return joined.select(
        "period_date", "cost_center", n.alias("services"), cost.alias("cost"),
        F.when(n != 0, cost.cast("double") / n.cast("double")).alias("cost_per_service"))


def budget_variance(cost_ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Actual cost against budget per month, unit and category.

    Both sides are stacked and summed in one grouping, so that null keys meet
    and a group found on one side only still appears.
    """
    key, nothing = ["period", "functional_unit", "category"], F.lit(None).cast("long")
    actual = cost_ledger.select(*key, F.col("amount").alias("actual"), nothing.alias("budget"))
    planned = budget.select(*key, nothing.alias("actual"), F.col("amount").alias("budget"))
    sums = actual.unionByName(planned).groupBy(*key).agg(
        sum_or_zero("actual").alias("actual"), sum_or_zero("budget").alias("budget"))
    variance = F.col("actual") - F.col("budget")
    return sums.select(*key, "actual", "budget", variance.alias("variance"),
                       (variance.cast("double") / F.nullif(F.col("budget"), F.lit(0)).cast("double")).alias("variance_ratio"))


def income_statement(report: DataFrame) -> DataFrame:
    """Signed amounts per year with the months side by side, at four levels:
    concept, category, functional unit and year.

    The report is summed once per concept; the subtotals are rolled up from
    those few rows. Undated lines have a null year and count in ``total`` only.
    """
    key = ["year", "functional_unit", "category", "concept"]
    months = {f"m{m:02}": F.when(F.month("period_date") == m, F.col("signed_amount")) for m in range(1, 13)}
    per_concept = report.withColumn("year", F.year("period_date")).groupBy(*key).agg(
        *[sum_or_zero(amount).alias(m) for m, amount in months.items()], sum_or_zero("signed_amount").alias("total"))
    rolled = per_concept.rollup(*key).agg(F.grouping_id().alias("__finer"),
                                          *[sum_or_zero(c).alias(c) for c in [*months, "total"]])
    # One bit for each key column that a subtotal leaves out; all four make the grand total.
    level = (F.when(F.col("__finer") == 0, "concept").when(F.col("__finer") == 1, "category")
             .when(F.col("__finer") == 3, "unit").when(F.col("__finer") == 7, "year"))
    return rolled.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "year", "level", *key[1:], *months, "total")


def revenue_price_volume(current_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each account's revenue change against the same month a year earlier, as
    a volume effect (more or fewer services at last year's price) and a price
    effect (the rest).

    ``current_lines`` has one row per revenue line. Lines are summed per month
    and account first; each sum then counts for its own month and as the prior
    value of the month a year later, if the calendar knows both.
    """
    months = calendar.select("period_id").where(F.col("period_id").isNotNull()).distinct()
    compared = months.join(months.select((F.col("period_id") + 100).alias("period_id")), "period_id")
    uses = compared.select("period_id", F.explode(F.array(
        F.struct(F.col("period_id").alias("source"), F.lit(False).alias("prior")),
        F.struct((F.col("period_id") - 100).alias("source"), F.lit(True).alias("prior")))).alias("use"))
    uses = uses.select("period_id", "use.*")
    monthly = (current_lines.where(F.col("account").isNotNull()).groupBy(F.col("period_id").alias("source"), "account")
               .agg(sum_or_zero("carried").alias("quantity"), sum_or_zero("amount").alias("revenue")))

    def total(of: str, prior: bool):
        return sum_or_zero(F.when(F.col("prior") == prior, F.col(of)))

    both = monthly.join(uses, "source").groupBy("period_id", "account").agg(
        total("quantity", False).alias("quantity"), total("quantity", True).alias("prior_quantity"),
        total("revenue", False).alias("revenue"), total("revenue", True).alias("prior_revenue"))
    changed = both.withColumn("change", F.col("revenue") - F.col("prior_revenue"))
    # Decimals keep the product exact; "div" truncates toward zero.
    volume = F.expr("CAST(quantity - prior_quantity AS DECIMAL(19, 0)) * CAST(prior_revenue AS DECIMAL(19, 0)) "
                    "div CAST(nullif(prior_quantity, 0) AS DECIMAL(19, 0))")
    return (changed.withColumn("volume_effect", F.coalesce(volume, F.col("change")))
            .withColumn("price_effect", F.col("change") - F.col("volume_effect")))
