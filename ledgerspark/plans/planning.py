"""Budgeting views: revenue forecast and overhead allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_revenue_forecast(revenue_ledger: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast monthly revenue per functional unit for the ``horizon``
    months after the unit's last month in the ledger.

    The model is a least-squares linear trend over the month index plus a
    month-of-year seasonal term (the mean residual of that calendar month).
    Both are fitted from grouped sums, so the fit is one aggregation per unit
    and never gathers a unit's history in one place. Units with fewer than
    two months of history are not forecast.
    """
    monthly = (revenue_ledger.filter(F.col("period_date").isNotNull())
               .groupBy("functional_unit", "period_date")
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("y"))
               .withColumn("t", F.months_between("period_date", F.lit("2000-01-01").cast("date")).cast("double"))
               .withColumn("moy", F.month("period_date")))
    fit = monthly.groupBy("functional_unit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("period_date").alias("last_date"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.filter(F.col("n") >= 2).withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    resid = monthly.join(fit.select("functional_unit", "slope", "intercept"), "functional_unit").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    seasonal = resid.groupBy("functional_unit", "moy").agg(F.avg("r").alias("seasonal"))
    future = fit.select(
        "functional_unit", "slope", "intercept", "n",
        F.explode(F.sequence(F.add_months("last_date", 1), F.add_months("last_date", horizon),
                             F.expr("INTERVAL 1 MONTH"))).alias("period_date"))
    future = future.withColumn("t", F.months_between("period_date", F.lit("2000-01-01").cast("date"))
                               ).withColumn("moy", F.month("period_date"))
    out = future.join(seasonal, ["functional_unit", "moy"], "left")
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    season = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return out.select(
        "functional_unit", "period_date",
        F.round(trend + season).cast("long").alias("forecast"),
        trend.alias("trend"), season.alias("seasonal"), F.col("n").cast("long").alias("months"))


def overhead_allocation(lines: DataFrame, centers: DataFrame,
                        support_units: tuple[str, ...] = ("APOYO",)) -> DataFrame:
    """Distribute each month's support-centre costs to its care centres.

    ``lines`` holds cost lines (period, cost_center, amount); ``centers``
    maps centres to functional units. A centre is a support centre when a
    centers row gives it a unit in ``support_units``. Support centres pass
    their cost to all other centres, each other included, in proportion to
    the centres' positive direct cost, again and again until nothing is left
    with them. What reaches care centre k in the end has a closed form: the
    month's support cost times k's share of the care centres' weight.

    Returns the care centres with direct cost, overhead received and total.
    Support cost of a month without any positive care cost cannot be placed:
    it is a row of its own with a null ``cost_center``. So the totals of a
    month always add up to its direct cost.
    """
    support = centers.groupBy("cost_center").agg(
        F.max(F.coalesce(F.col("functional_unit").isin(*support_units), F.lit(False))).alias("is_support"))
    direct = lines.groupBy("period", "cost_center").agg(F.sum("amount").cast("long").alias("direct"))
    costs = direct.join(support, "cost_center", "left").select(
        "period", "cost_center", "direct", F.coalesce("is_support", F.lit(False)).alias("is_support"),
        F.greatest(F.col("direct").cast("double"), F.lit(0.0)).alias("weight"))
    months = costs.groupBy(F.col("period").alias("__period")).agg(
        F.coalesce(F.sum(F.when(F.col("is_support"), F.col("direct"))), F.lit(0)).cast("double").alias("support_cost"),
        F.sum(F.when(F.col("is_support"), 0.0).otherwise(F.col("weight"))).alias("care_weight"))
    care = costs.where(~F.col("is_support"))
    overhead = F.when(F.col("care_weight") > 0, F.col("support_cost") * F.col("weight") / F.col("care_weight"))
    placed = care.join(months, care["period"].eqNullSafe(months["__period"])).select(
        "period", "cost_center", "direct", F.coalesce(overhead, F.lit(0.0)).alias("overhead"))
    unplaced = months.where((F.col("care_weight") == 0) & (F.col("support_cost") != 0)).select(
        F.col("__period").alias("period"), F.lit(None).cast("string").alias("cost_center"),
        F.lit(0).cast("long").alias("direct"), F.col("support_cost").alias("overhead"))
    return placed.unionByName(unplaced).withColumn("total", F.col("direct") + F.col("overhead"))
