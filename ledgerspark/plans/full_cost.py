"""Full cost of every centre, after support centres have passed on theirs.

Support centres serve one another as well, so what one of them costs depends
on the others: a system of equations for each month. Only the use between the
support centres of a month meets in one task for it; what care centres use
is added up before, and their part of the cost is an ordinary join.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.setops import union_all


def counted_use(support_usage: DataFrame) -> DataFrame:
    """Quantity per period, provider and receiver, where it is above zero.

    Use without one of the three names, or of a centre by itself, is left out."""
    named = F.col("period").isNotNull() & (F.col("provider") != F.col("receiver"))
    return (support_usage.where(named).groupBy("period", "provider", "receiver")
            .agg(F.sum("quantity").alias("quantity")).where(F.col("quantity") > 0))


def _passing_providers(use: dict[str, dict[str, float]], outside: dict[str, float]) -> set[str]:
    """Providers from which a chain of use leads to a centre that provides nothing."""
    served_by = defaultdict(set)
    for provider, receivers in use.items():
        for receiver in receivers:
            served_by[receiver].add(provider)
    passing: set[str] = set()
    found = list(outside)
    while found:
        provider = found.pop()
        if provider not in passing:
            passing.add(provider)
            found.extend(served_by[provider])
    return passing


def _cost_passed_on(use: dict[str, dict[str, float]], outside: dict[str, float],
                    cost: dict[str, float]) -> dict[str, float]:
    """What each provider passes on in the end: its own cost and all it received.

    Providers are taken out one by one, those with few partners first; the
    others then use each other as they did through it. Nothing is subtracted
    on the way, so providers that serve almost only each other lose no digits.
    """
    passing = _passing_providers(use, outside)
    share: dict[str, dict[str, float]] = {}
    leaves, users = {}, defaultdict(set)
    for provider in passing:
        receivers = use.get(provider, {})
        total = outside.get(provider, 0) + sum(receivers.values())
        share[provider] = {r: q / total for r, q in receivers.items() if r in passing}
        kept = sum(q for r, q in receivers.items() if r not in passing)
        leaves[provider] = (outside.get(provider, 0) + kept) / total
        for receiver in share[provider]:
            users[receiver].add(provider)
    cost = {p: float(cost[p]) for p in passing}
    steps = []
    for p in sorted(passing, key=lambda p: (len(share[p]) + len(users[p]), p)):
        to = share.pop(p)
        to.pop(p, None)
        rest = leaves[p] + sum(to.values())
        sources = {q: share[q].pop(p) for q in sorted(users[p]) if q in share}
        for receiver, part in to.items():
            cost[receiver] += cost[p] * part / rest
        for q, through in sources.items():
            leaves[q] += through * leaves[p] / rest
            for receiver, part in to.items():
                share[q][receiver] = share[q].get(receiver, 0.0) + through * part / rest
                users[receiver].add(q)
        steps.append((p, rest, sources))
    passed: dict[str, float] = {}
    for p, rest, sources in reversed(steps):
        passed[p] = (cost[p] + sum(part * passed[q] for q, part in sources.items())) / rest
    return passed


def _unit_costs_of_month(month: pd.DataFrame) -> pd.DataFrame:
    use: dict[str, dict[str, float]] = defaultdict(dict)
    outside: dict[str, float] = {}
    for row in month.itertuples():
        if row.between_providers:
            use[row.provider][row.receiver] = row.quantity
        else:
            outside[row.provider] = row.quantity
    cost = dict(zip(month["provider"], month["own_cost"]))
    totals = month.groupby("provider")["quantity"].sum()
    passed = _cost_passed_on(use, outside, cost)
    return pd.DataFrame({"period": month["period"].iloc[0], "provider": list(passed),
                         "unit_cost": [amount / totals[p] for p, amount in passed.items()]})


def unit_costs(use: DataFrame, own_costs: DataFrame) -> DataFrame:
    """What one unit of a provider's service costs in a period.

    ``own_costs`` has (period, cost_center, own_cost). Providers pass on their
    own cost and what they receive, in proportion to ``use``. One whose
    services only ever reach other providers of that kind keeps its cost and
    is not in the result.
    """
    providers = use.select("period", F.col("provider").alias("receiver"), F.lit(True).alias("provides")).distinct()
    between = F.coalesce("provides", F.lit(False))
    pairs = (use.join(providers, ["period", "receiver"], "left")
             .groupBy("period", "provider", between.alias("between_providers"),
                      F.when(between, F.col("receiver")).alias("receiver"))
             .agg(F.sum("quantity").alias("quantity")))
    costs = own_costs.withColumnRenamed("cost_center", "provider")
    return (pairs.join(costs, ["period", "provider"], "left").fillna(0, ["own_cost"])
            .groupBy("period").applyInPandas(_unit_costs_of_month, "period string, provider string, unit_cost double"))


def full_cost_result(cost_ledger: DataFrame, revenue_ledger: DataFrame, support_usage: DataFrame) -> DataFrame:
    """Revenue, own cost, cost of support and result per period and centre.

    ``support_cost`` is what a centre receives from support centres minus what
    it passes on, so that of all centres of a period adds up to zero.
    """
    keys = ["period", "cost_center"]
    own = cost_ledger.groupBy(*keys).agg(sum_or_zero("amount").alias("own_cost"))
    earned = revenue_ledger.groupBy(*keys).agg(sum_or_zero("amount").alias("revenue"))
    use = counted_use(support_usage)
    prices = unit_costs(use, own)
    received = use.join(prices, ["period", "provider"], "left").groupBy("period", "receiver").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0.0)).alias("received"))

    def part(rows: DataFrame, center: str, **values: F.Column) -> DataFrame:
        empty = {"revenue": "long", "own_cost": "long", "received": "double", "passes": "boolean"}
        return rows.select("period", F.col(center).alias("cost_center"),
                           *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in empty.items()])

    # Stacked and grouped instead of joined: null periods and centres stay groups.
    parts = union_all(
        part(earned, "cost_center", revenue=F.col("revenue")),
        part(own, "cost_center", own_cost=F.col("own_cost")),
        part(received, "receiver", received=F.col("received")),
        part(use.select("period", "provider").distinct(), "provider"),
        part(prices, "provider", passes=F.lit(True)))
    # Who passes on everything is left with nothing, its own cost included.
    support = F.when(F.col("passes"), F.lit(0.0) - F.col("own_cost")).otherwise(F.col("received"))
    whole = parts.groupBy(*keys).agg(
        sum_or_zero("revenue").alias("revenue"), sum_or_zero("own_cost").alias("own_cost"),
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"), F.max("passes").alias("passes"))
    return whole.withColumn("support_cost", support).select(
        *keys, "revenue", "own_cost", F.round("support_cost", 2).alias("support_cost"),
        F.round(F.col("revenue") - F.col("own_cost") - F.col("support_cost"), 2).alias("result"))
