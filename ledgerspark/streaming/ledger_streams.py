"""Structured Streaming versions of the ledgers and their monitors.

Facts arrive as files in a folder; lookups are static tables joined to each
micro-batch (stream-static joins; small lookups are broadcast). Progress
and aggregation state live in each query's checkpoint folder, so a restarted
query resumes after the last committed micro-batch: file sinks skip batches
they already committed, and the keyed tables below are replaced per key, so
replaying a batch writes the same rows again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.plans import cost, revenue
from ledgerspark.rules import DEFAULT_COST_RULES, DEFAULT_REVENUE_RULES, CostRules, RevenueRules
from ledgerspark.sources.store import PublishedTable
from ledgerspark.sources.tables import COST_MATRIX_SCHEMA, REVENUE_SCHEMA


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: ``<name>.parquet`` and
    ``<name>-*.parquet``, each a file or a folder of part files."""
    schema = {"revenue": REVENUE_SCHEMA, "cost_matrix": COST_MATRIX_SCHEMA}[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(folder, f"{name}{{,-*}}.parquet"))


# ---- transformations of a revenue or cost stream ------------------------

def revenue_ledger_lines(stream: DataFrame, accounts: DataFrame, calendar: DataFrame,
                         rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Ledger lines of each arriving revenue row (the batch rules, row by row)."""
    return revenue.revenue_ledger(stream, accounts, calendar, rules)


def unclassified_triples(stream: DataFrame, accounts: DataFrame,
                         rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Each unclassified (account, concept, cost_center) the first time a line
    produces it; the set of emitted triples is kept in the query's state."""
    allocated = revenue.allocate_by_weights(stream, rules)
    lines = revenue.unclassified_lines(revenue.attach_accounts(allocated, accounts))
    return lines.select("account", "concept", "cost_center").dropDuplicates(
        ["account", "concept", "cost_center"])


def monthly_revenue_totals(stream: DataFrame, accounts: DataFrame, calendar: DataFrame,
                           rules: RevenueRules = DEFAULT_REVENUE_RULES) -> DataFrame:
    """Running amount and line count per (period, functional_unit)."""
    lines = revenue_ledger_lines(stream, accounts, calendar, rules)
    return lines.groupBy("period", "functional_unit").agg(
        sum_or_zero("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))


def weekly_load_totals(stream: DataFrame, lateness: str = "14 days", week: str = "7 days") -> DataFrame:
    """Amount and line count per account and load week. Rows older than the
    watermark (latest load time seen minus ``lateness``) are dropped, and a
    week is emitted once the watermark passes its end."""
    return (stream.withWatermark("loaded_at", lateness)
            .groupBy(F.window("loaded_at", week).alias("week"), "account")
            .agg(sum_or_zero("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
            .select(F.col("week.start").alias("week_start"), F.col("week.end").alias("week_end"),
                    "account", "amount", "lines"))


def cost_lines_unpooled(stream: DataFrame, calendar: DataFrame, centers: DataFrame, concepts: DataFrame,
                        rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Classified, signed cost lines of arriving sheet rows, pooled concepts
    left out (they are totalled separately)."""
    lines = cost.normalize_cost_matrix(stream, rules)
    kept = lines.filter(~F.col("concept").isin(*rules.pooled_concepts))
    classified = cost.classify_costs(kept, calendar, centers, concepts)
    return cost.to_report_columns(cost.with_signed_amount(classified, -1))


def pool_running_totals(stream: DataFrame, rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Running pharmacy-pool amount per period."""
    return cost.pool_totals(cost.pooled_lines(cost.normalize_cost_matrix(stream, rules), rules))


# ---- sinks --------------------------------------------------------------

def run_to_files(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 output_mode: str = "append") -> StreamingQuery:
    """Append the stream to Parquet files at ``out``; exactly once through the
    checkpoint and the file sink's own commit log."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def upsert_by_key(table: PublishedTable, keys: Sequence[str]):
    """A ``foreachBatch`` function that replaces the rows of ``table`` whose
    key (nulls equal) appears in the batch by the batch's rows.

    Each batch's updates are small (one row per changed key), and replaying
    a batch writes the same rows, so the table is exactly-once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        current = table.current()
        if current is None:
            table.publish(batch, note=str(batch_id))
            return
        batch.persist()
        try:
            old = table.read()
            cond = [old[k].eqNullSafe(batch[k]) for k in keys]
            kept = old.join(batch.select(*keys), cond, "left_anti")
            table.publish(kept.unionByName(batch.select(*old.columns)), note=str(batch_id))
        finally:
            batch.unpersist()
    return apply


def run_upserts(df: DataFrame, table: PublishedTable, keys: Sequence[str], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into a keyed table."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_by_key(table, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def classify_pool(pool: DataFrame, calendar: DataFrame, centers: DataFrame, concepts: DataFrame,
                  rules: CostRules = DEFAULT_COST_RULES) -> DataFrame:
    """Pool totals as classified, signed pharmacy lines in report columns."""
    lines = pool.select("period", F.lit(rules.pool_position).cast("long").alias("position"),
                        F.lit(rules.pool_center).alias("cost_center"),
                        F.lit(rules.pool_concept).alias("concept"), "amount")
    classified = cost.classify_costs(lines, calendar, centers, concepts)
    return cost.to_report_columns(cost.with_signed_amount(classified, -1))
