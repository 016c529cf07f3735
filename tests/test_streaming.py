"""Streaming jobs over files that arrive in several batches, with restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerspark.jobs import ledger, streams
from ledgerspark.plans import revenue
from ledgerspark.sources.store import PublishedTable
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming import ledger_streams as ls
from tests.conftest import data_root
from tests.oracle import spark_rows


@pytest.fixture()
def arriving(spark):
    """A folder that receives the revenue table in three load-time slices."""
    source = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(source, "revenue.parquet"))
    at = table.column("loaded_at")
    cut1, cut2 = pc.quantile(pc.cast(at, "int64"), q=[0.33, 0.66]).to_pylist()
    stamp = pc.cast(at, "int64")
    parts = [table.filter(pc.less(stamp, int(cut1))),
             table.filter(pc.and_(pc.greater_equal(stamp, int(cut1)), pc.less(stamp, int(cut2)))),
             table.filter(pc.greater_equal(stamp, int(cut2)))]
    folder = tempfile.mkdtemp(prefix="arriving-")

    def deliver(i):
        pq.write_table(parts[i], os.path.join(folder, f"revenue-{i}.parquet"))

    return source, folder, deliver


def test_revenue_stream_resumes_exactly_once(spark, arriving):
    source, folder, deliver = arriving
    t = Tables(spark, source)
    work = tempfile.mkdtemp(prefix="stream-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")

    def run():
        lines = ls.revenue_ledger_lines(ls.read_table_stream(spark, folder, "revenue", max_files_per_trigger=1),
                                        t.accounts, t.calendar)
        ls.run_to_files(lines, out, ck).awaitTermination()
        return lines.schema

    deliver(0)
    deliver(1)
    run()
    deliver(2)
    schema = run()
    run()
    got = spark.read.schema(schema).parquet(out)
    assert spark_rows(got) == spark_rows(ledger.revenue_ledger(spark, source))


def test_exception_stream_emits_each_triple_once(spark, arriving):
    source, folder, deliver = arriving
    t = Tables(spark, source)
    work = tempfile.mkdtemp(prefix="stream-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i in range(3):
        deliver(i)
        triples = ls.unclassified_triples(ls.read_table_stream(spark, folder, "revenue"), t.accounts)
        ls.run_to_files(triples, out, ck).awaitTermination()
    got = spark.read.schema(triples.schema).parquet(out)
    want = revenue.unclassified_accounts(revenue.allocate_by_weights(t.revenue), t.accounts)
    assert spark_rows(got) == spark_rows(want)


def test_monthly_totals_stream_matches_batch(spark, arriving):
    source, folder, deliver = arriving
    t = Tables(spark, source)
    work = tempfile.mkdtemp(prefix="stream-")
    table = PublishedTable(spark, os.path.join(work, "totals"))
    for i in range(3):
        deliver(i)
        totals = ls.monthly_revenue_totals(ls.read_table_stream(spark, folder, "revenue"), t.accounts, t.calendar)
        ls.run_upserts(totals, table, ["period", "functional_unit"], os.path.join(work, "ck")).awaitTermination()
    batch = ls.monthly_revenue_totals(t.revenue, t.accounts, t.calendar)
    assert spark_rows(table.read()) == spark_rows(batch)


@pytest.mark.parametrize("job, batch, table", [
    (streams.revenue_ledger_stream, ledger.revenue_ledger, "revenue"), (streams.cost_ledger_stream, ledger.cost_ledger, "cost_matrix"),
    (streams.exception_stream, ledger.unclassified_accounts, "revenue")])
def test_stream_jobs_read_part_files_and_go_on_where_they_ended(spark, tmp_path, job, batch, table):
    source, folder = os.path.join(data_root(), "sf0.001"), str(tmp_path)
    for name in ("calendar", "centers", "concepts", "accounts"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = getattr(Tables(spark, source), table)
    early, late = rows.where("hash(period_id) % 2 = 0" if table == "revenue" else "position % 2 = 0"), None
    late = rows.exceptAll(early)
    target = os.path.join(folder, f"{table}.parquet")
    for part in (early, late):
        part.repartition(2).write.mode("append").parquet(target)
        assert spark_rows(job(spark, folder)) == spark_rows(batch(spark, folder))


def test_weekly_totals_drop_rows_behind_the_watermark(spark, tmp_path):
    """Deliveries made up for the test. The second one moves the watermark past
    January, the third closes that week, and the last brings a row for it."""

    def deliver(i, *days):
        at = [dt.datetime(2025, month, day, tzinfo=dt.timezone.utc) for month, day in days]
        n = len(at)
        table = pa.table({"line_id": pa.array(range(n), pa.int64()), "period_id": pa.array([202501] * n, pa.int64()),
                          "account": ["a"] * n, "carried": pa.array([1] * n, pa.int64()),
                          "amount": pa.array([10 ** i] * n, pa.int64()), "loaded_at": pa.array(at, pa.timestamp("us", "UTC"))})
        path = tmp_path / f"revenue-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are taken oldest first

    deliver(0, (1, 3), (1, 4))
    deliver(1, (3, 1))
    deliver(2, (3, 2))
    deliver(3, (1, 4), (4, 20))
    weekly = ls.weekly_load_totals(ls.read_table_stream(spark, str(tmp_path), "revenue", max_files_per_trigger=1))
    ls.run_to_files(weekly, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got = spark.read.schema(weekly.schema).parquet(str(tmp_path / "out"))
    assert sorted((r.amount, r.lines) for r in got.collect()) == [(2, 2), (110, 2)]
