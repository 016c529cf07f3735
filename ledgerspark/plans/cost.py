"""Cost side of the report: wide monthly cost sheet -> signed cost ledger.

The chain is lazy and shuffle-free up to the pharmacy pool: the scan, the
detail-row filter, the unpivot, the zero filter and the truncating cast all
fuse into one code-generated stage. The pool is one grouped sum (partial
aggregation on the map side, so a month with many drug lines sends one row
per task over the network). Small lookups are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import negate, strict_long
from ledgerspark.operators.columns import quoted, require_columns
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.reshape import unpivot_measures
from ledgerspark.operators.setops import union_all
from ledgerspark.rules import DEFAULT_COST_RULES, REPORT_COLUMNS, CostRules

LINE_COLUMNS = ("period", "position", "cost_center", "concept", "amount")
REPORT_TYPES = ("date", "string", "string", "string", "string", "long", "string", "long")


def check_sheet_columns(wide: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> None:
    """Stop with an error naming every absent id or measure column."""
    require_columns(wide, list(rules.ids) + list(rules.measures), "cost sheet column")


def sheet_schema_check(wide: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """One row per expected cost-sheet column with its role and presence.

    Only the schema is inspected; no data is read.
    """
    present = set(wide.columns)
    rows = ([(c, "id", c in present) for c in rules.ids]
            + [(c, "measure", c in present) for c in rules.measures]
            + [(c, "discard", c in present) for c in rules.discarded])
    return wide.sparkSession.createDataFrame(rows, "column string, role string, present boolean")


def detail_rows(wide: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Rows whose centre is a real cost centre: not null, not blank and not a
    subtotal or service-group label (exact match)."""
    center = quoted("cost_center")
    return wide.filter(center.isNotNull() & ~center.isin(*rules.excluded_centers))


def truncate_measures(wide: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Id columns and each measure truncated toward zero to a 64-bit integer.

    A NaN, infinite or out-of-range cell fails the job."""
    check_sheet_columns(wide, rules)
    return wide.select(*[quoted(c) for c in rules.ids],
                       *[strict_long(quoted(m), f"cost cell {m}").alias(m) for m in rules.measures])


def normalize_cost_matrix(wide: DataFrame, rules: CostRules = DEFAULT_COST_RULES,
                          measures: tuple[str, ...] | None = None) -> DataFrame:
    """One line per non-null, non-zero measure cell of a detail row.

    The zero test runs on the raw value, so a cell of 0.4 gives a line with
    amount 0; the amount is then truncated toward zero. ``measures`` limits
    the lines to some measure columns, so the scan reads only those.
    """
    check_sheet_columns(wide, rules)
    chosen = tuple(measures) if measures is not None else rules.measures
    long = unpivot_measures(detail_rows(wide, rules).select(
        *[quoted(c) for c in rules.ids], *[quoted(m) for m in chosen]),
        rules.ids, chosen, "concept", "value")
    return long.filter(F.col("value") != 0).select(
        F.col("period").cast("string").alias("period"),
        F.col("position").cast("long").alias("position"),
        F.col("cost_center").cast("string").alias("cost_center"),
        "concept",
        strict_long("value", "cost cell").alias("amount"),
    )


def pooled_lines(lines: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """The drug and formulated-device lines that feed the pharmacy pool."""
    return lines.filter(F.col("concept").isin(*rules.pooled_concepts))


def pool_totals(lines: DataFrame, by: tuple[str, ...] = ("period",)) -> DataFrame:
    """Sum of amounts per ``by`` group (null keys form one group)."""
    return lines.groupBy(*by).agg(F.sum("amount").cast("long").alias("amount"))


def pool_costs(lines: DataFrame, rules: CostRules = DEFAULT_COST_RULES,
               by: tuple[str, ...] = ("period",)) -> DataFrame:
    """Replace the pooled concepts by one pharmacy line per period.

    One list of concepts drives both sides, so a line is either moved or
    kept, never both. Per period the amount total is unchanged; a pool that
    nets to 0 still gives a line.
    """
    kept = lines.filter(~F.col("concept").isin(*rules.pooled_concepts) | F.col("concept").isNull())
    pool = pool_totals(pooled_lines(lines, rules), by).select(
        *[F.col(b) for b in by],
        F.lit(rules.pool_position).cast("long").alias("position"),
        F.lit(rules.pool_center).alias("cost_center"),
        F.lit(rules.pool_concept).alias("concept"),
        "amount",
    )
    return union_all(kept.select(*LINE_COLUMNS), pool.select(*LINE_COLUMNS))


def attach_cost_lookups(lines: DataFrame, calendar: DataFrame, centers: DataFrame,
                        concepts: DataFrame) -> DataFrame:
    """Left lookups of month date, functional unit and category (exact keys)."""
    out = lookup_join(lines, calendar, "period", ["period_date"])
    out = lookup_join(out, centers, "cost_center", ["functional_unit"])
    return lookup_join(out, concepts, "concept", ["category"])


def classify_costs(lines: DataFrame, calendar: DataFrame, centers: DataFrame, concepts: DataFrame) -> DataFrame:
    """Pooled lines with date, unit and category; lines without a category are
    dropped, lines with an unknown month or centre stay with nulls."""
    out = attach_cost_lookups(lines, calendar, centers, concepts)
    return out.filter(F.col("category").isNotNull())


def uncategorized_lines(lines: DataFrame, concepts: DataFrame) -> DataFrame:
    """Pooled lines whose concept has no category: no concepts row, or only
    rows with a null category. Each line appears once."""
    categorized = concepts.filter(F.col("category").isNotNull()).select("concept").distinct()
    return lines.join(categorized, "concept", "left_anti").select(*LINE_COLUMNS)


def with_signed_amount(classified: DataFrame, sign: int = -1) -> DataFrame:
    """Add ``signed_amount``: minus the amount for costs."""
    return classified.withColumn("signed_amount", negate("amount") if sign == -1 else F.col("amount"))


def to_report_columns(df: DataFrame) -> DataFrame:
    """The eight report columns, in report order and types."""
    types = dict(zip(REPORT_COLUMNS, REPORT_TYPES))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in REPORT_COLUMNS])


def cost_ledger(wide: DataFrame, calendar: DataFrame, centers: DataFrame, concepts: DataFrame,
                rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Signed, classified cost lines in the report schema.

    Same lines as ``pool_costs(normalize_cost_matrix(wide))``, but the two
    branches unpivot only their own measures: the pooled branch reads just
    the period, the centre and the pooled columns from the sheet.
    """
    pooled = tuple(m for m in rules.measures if m in rules.pooled_concepts)
    others = tuple(m for m in rules.measures if m not in rules.pooled_concepts)
    kept = normalize_cost_matrix(wide, rules, others)
    pool = pool_totals(normalize_cost_matrix(wide, rules, pooled)).select(
        "period", F.lit(rules.pool_position).cast("long").alias("position"),
        F.lit(rules.pool_center).alias("cost_center"), F.lit(rules.pool_concept).alias("concept"), "amount")
    lines = union_all(kept.select(*LINE_COLUMNS), pool.select(*LINE_COLUMNS))
    classified = classify_costs(lines, calendar, centers, concepts)
    return to_report_columns(with_signed_amount(classified, -1))
