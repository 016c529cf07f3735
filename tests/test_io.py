"""Workbook source and sink, stored tables and the period refresh."""

import datetime as dt
import io
import os
import re
import tempfile
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.jobs import ledger
from ledgerspark.jobs.exports import export_report
from ledgerspark.plans import report as report_plan
from ledgerspark.sources import xlsx
from ledgerspark.sources.runs import RunTables
from ledgerspark.sources.store import PublishedTable
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workbook import read_workbooks, write_workbooks
from tests.builders import GOLDEN_REPORT, golden_tables
from tests.conftest import data_root
from tests.oracle import spark_rows

SCHEMA = "book string, label string, code string, n long, x double, day date, at timestamp"


def _rows():
    # Made-up rows with the awkward cases: padded, accented and empty text,
    # codes as text, large integers, fractions, dates and instants.
    utc = dt.timezone.utc
    return [
        ("a", "URGENCIAS ", "0123456789", 2**62 + 1, 1000.9, dt.date(2025, 1, 1),
         dt.datetime(2025, 1, 27, 5, 1, 26, tzinfo=utc)),
        ("a", "SERVICIO FARMACÉUTICO", " 4110102702", -5, -0.4, None, None),
        ("b", "", "4110102702.0", None, None, dt.date(2019, 12, 31), dt.datetime(2026, 4, 1, tzinfo=utc)),
        ("b", None, None, 0, 1e-300, dt.date(1999, 2, 28), dt.datetime(2020, 2, 29, 23, 59, 59, tzinfo=utc)),
        (None, "  doble  espacio", "x", 7, 3.5, None, None),
    ]


def test_workbook_round_trip(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    df = spark.createDataFrame(_rows(), SCHEMA)
    summary = write_workbooks(df, out, ["book"], sheet="Hoja1").collect()
    assert sorted(r.rows for r in summary) == [1, 2, 2]
    back = read_workbooks(spark, out, "Hoja1", df.schema)
    want = df.withColumn("label", F.when(F.col("label") == "", None).otherwise(F.col("label")))
    assert spark_rows(back) == spark_rows(want)
    assert spark_rows(read_workbooks(spark, out, "Hoja1", df.schema, keep_empty_text=True)) == spark_rows(df)


def test_exported_workbooks_have_report_headers_groups_and_dates(spark, tmp_path):
    report = spark.createDataFrame(GOLDEN_REPORT, "period_date date, period string, functional_unit string, "
                                   "cost_center string, concept string, amount long, category string, signed_amount long")
    table, index = export_report(report, str(tmp_path))
    assert spark_rows(table) == spark_rows(report)
    assert index.read().count() == len({row[1:3] for row in GOLDEN_REPORT})  # one for each month and unit
    back = read_workbooks(spark, str(tmp_path / "workbooks"), "Informe", T.StructType.fromDDL(
        "FECHA date, MES string, `UNIDAD FUNCIONAL` string, `CENTRO DE COSTOS` string, ATRIBUTO string, VALOR long, "
        "CLASIFICACION string, `VALOR PERSONALIZADO` long"))
    assert spark_rows(back)[1] == spark_rows(report)[1]


def test_workbook_rolls_over_to_new_sheets(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    df = spark.range(7).select(F.lit("k").alias("book"), F.col("id"))
    summary = write_workbooks(df, out, ["book"], sheet="Informe", max_rows=3).collect()
    assert [(r.rows, r.sheets) for r in summary] == [(7, 4)]
    path = summary[0].path
    with zipfile.ZipFile(path) as zf:
        sheets = xlsx.sheet_names(zf)
        assert list(sheets) == ["Informe", "Informe_2", "Informe_3", "Informe_4"]
        data = [row for s in sheets for row in list(xlsx.read_sheet(zf, s))[1:]]
    assert sorted(int(r[1].text) for r in data) == list(range(7))


def test_rows_on_further_sheets_are_read(spark, tmp_path):
    df = spark.range(7).select(F.lit("k").alias("book"), F.col("id"))
    write_workbooks(df, str(tmp_path), ["book"], max_rows=3).collect()
    assert spark_rows(read_workbooks(spark, str(tmp_path), "Hoja1", df.schema, max_rows=3)) == spark_rows(df)


def test_writer_takes_whole_batches():
    out = io.BytesIO()
    writer = xlsx.WorkbookWriter(out, ["n", "text"], max_rows=4)
    writer.write(pa.RecordBatch.from_pydict({"n": [1, None, 3, 4], "text": ["a & b", "_x0041_\x01", None, ""]}))
    writer.write(pa.RecordBatch.from_pydict({"n": [5], "text": ["c"]}))
    assert (writer.close(), writer.rows) == (2, 5)
    with zipfile.ZipFile(out) as zf:
        rows = list(xlsx.rows_of_workbook(zf, "Hoja1", ["text", "n"], max_rows=4))
    assert [(sheet, line, *[c and c.text for c in cells]) for sheet, line, cells in rows] == [
        ("Hoja1", 2, "a & b", "1"), ("Hoja1", 3, "_x0041_\x01", None), ("Hoja1", 4, None, "3"),
        ("Hoja1_2", 2, "", "4"), ("Hoja1_2", 3, "c", "5")]


@pytest.mark.parametrize("p", ["", "x:"])
@pytest.mark.parametrize("read_bytes", [7, 1 << 18])
def test_sheets_of_other_programs_are_read(monkeypatch, p, read_bytes):
    # A made-up sheet with a formula, an empty cell with a style, rich text, a comment and rows without cells.
    monkeypatch.setattr(xlsx, "_READ_BYTES", read_bytes)
    out = io.BytesIO()
    writer = xlsx.WorkbookWriter(out, ["a"])
    writer.close()
    cells = ('<row r="1"><c r="A1" t="str"><v>a</v></c></row><row r="2"><c r="A2"><f>1+1</f><v>2</v></c><c r="C2" s="1"/>'
             '<c t="inlineStr"><is><r><t>b</t></r><r><t> &lt;c</t></r></is></c></row><!-- no row --><row r="3"></row>'
             '<row r="4"><c r="B4" s="1"><v>7</v></c></row><row r="5"/>')
    xml = f'<worksheet xmlns{":x" if p else ""}="{xlsx._NS[1:-1]}"><sheetData>{cells}</sheetData></worksheet>'
    for name in ("worksheet", "sheetData", "row", "c", "v", "f", "is", "r", "t") if p else ():
        xml = re.sub(f"<(/?){name}(?=[ />])", rf"<\1{p}{name}", xml)
    sheet = io.BytesIO()
    with zipfile.ZipFile(out) as old, zipfile.ZipFile(sheet, "w") as zf:
        for part in old.namelist():
            zf.writestr(part, xml if "sheet1" in part else old.read(part))
    with zipfile.ZipFile(sheet) as zf:
        assert list(xlsx.read_sheet(zf, "Hoja1")) == [
            [("text", "a")], [("number", "2"), None, None, ("text", "b <c")], [], [None, ("date", "7")], []]


def test_plain_rows_are_read_like_any_others(monkeypatch):
    # Made-up rows; shared text, a value without text and references without order are added by hand.
    out = io.BytesIO()
    writer = xlsx.WorkbookWriter(out, ["n", "text", "at"])
    writer.write(pa.RecordBatch.from_pydict({
        "n": [1.5, None, -3.0], "text": ["a ñ\n", "", None], "at": [NOON, None, dt.datetime(1950, 1, 1)]}))
    writer.close()
    more = ('<row r="5"><c r="AB5" t="s"><v>1</v></c><c r="B5" t="b"><v>1</v></c><c r="A5"><v></v></c></row>'
            '<row r="6"></row></sheetData>')
    book = io.BytesIO()
    with zipfile.ZipFile(out) as old, zipfile.ZipFile(book, "w") as zf:
        for part in old.namelist():
            zf.writestr(part, old.read(part).decode().replace("</sheetData>", more))
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{xlsx._NS[1:-1]}"><si><t>x</t></si><si><t>y</t></si></sst>')
    with zipfile.ZipFile(book) as zf:
        with monkeypatch.context() as m:
            m.setattr(xlsx, "_parsed_cells", None)
            plain = list(xlsx.read_sheet(zf, "Hoja1"))
        monkeypatch.setattr(xlsx, "_plain_cells", lambda rows: None)
        assert plain == list(xlsx.read_sheet(zf, "Hoja1"))
    assert plain[1][:2] == [("number", "1.5"), ("text", "a ñ\n")] and plain[2] == [None, ("text", "")]
    assert plain[4] == [None, ("boolean", "1"), *[None] * 25, ("text", "y")] and plain[5] == []


@pytest.mark.parametrize("width", [1, 6, 12])
def test_typing_of_cells_is_compiled_by_the_jvm(spark, tmp_path, capsys, width):
    df = spark.range(1).select(F.lit("k").alias("book"), *[F.col("id").alias(f"n{i}") for i in range(width)])
    write_workbooks(df, str(tmp_path), ["book"]).collect()
    read_workbooks(spark, str(tmp_path), "Hoja1", df.schema).explain("codegen")
    # The JVM leaves methods of more than 8000 bytes to its interpreter.
    assert all(int(size) <= 8000 for size in re.findall("maxMethodCodeSize:([0-9]+)", capsys.readouterr().out))


def test_cell_of_wrong_type_fails(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    df = spark.createDataFrame([("a", "12"), ("a", "doce")], "book string, n string")
    write_workbooks(df, out, ["book"]).collect()
    with pytest.raises(Exception, match="not an integer"):
        read_workbooks(spark, out, "Hoja1", spark.createDataFrame([], "book string, n long").schema).collect()


def test_published_table_shows_only_committed_versions(spark):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="pub-"))
    assert table.current() is None
    table.publish(spark.createDataFrame([(1,)], "x long"))
    table.write_version(spark.createDataFrame([(2,)], "x long"))
    assert [r.x for r in table.read().collect()] == [1]
    table.publish(spark.createDataFrame([(3,)], "x long"))
    assert [r.x for r in table.read().collect()] == [3]
    table.publish(spark.createDataFrame([], "x long, p string"))
    assert table.read().count() == 0 and table.read().columns == ["x", "p"]


def test_readers_take_the_last_finished_run_of_each_period(spark, tmp_path):
    store = RunTables(spark, str(tmp_path))
    schema = "x long, period string"

    def run(name, rows, finished=True):
        written = store.write_by_period(name, "rows", spark.createDataFrame(rows, schema))
        if finished:
            store.finish(name, written)

    run("1", [(1, "a"), (2, ""), (3, None), (4, "b")])
    assert spark_rows(store.newest_periods("rows", schema)) == spark_rows(  # empty text and null stay apart
        spark.createDataFrame([(1, "a"), (2, ""), (3, None), (4, "b")], schema))
    run("2", [(9, "b")], finished=False)
    run("3", [(5, "a"), (6, None)])
    assert {r.x for r in store.newest_periods("rows", schema).collect()} == {4, 5, 6}
    store.finish("4", ["b"])  # found the period empty
    assert {r.x for r in store.newest_periods("rows", schema).collect()} == {5, 6}


def test_replaced_files_are_not_opened(spark, tmp_path):
    store, schema = RunTables(spark, str(tmp_path)), "x long, period string"
    for run, rows in (("1", [(1, "a"), (2, "b"), (3, None)]), ("2", [(4, "a"), (5, None)]), ("3", [(6, "b")])):
        written = store.write_by_period(run, "rows", spark.createDataFrame(rows, schema))
        if run != "3":  # the last run stopped before its end
            store.finish(run, written)
    for path in ("run=1/in_period=a", "run=1/in_period=__HIVE_DEFAULT_PARTITION__", "run=3/in_period=b"):
        for file in (tmp_path / "rows" / path).glob("part-*"):
            file.write_text("unreadable, made up for this test")
    assert sorted(r.x for r in store.newest_periods("rows", schema).collect()) == [2, 4, 5]


def test_runs_at_the_same_time_lose_nothing(spark, tmp_path):
    one, other = RunTables(spark, str(tmp_path)), RunTables(spark, str(tmp_path))
    one.write("1", "loads", spark.range(3))
    other.write("2", "loads", spark.range(3, 5))
    other.finish("2")
    one.finish("1")
    assert sorted(r.id for r in one.all_rows("loads").collect()) == [0, 1, 2, 3, 4]


def test_lost_files_of_a_committed_version_are_an_error(spark):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="pub-"))
    rows = spark.createDataFrame([(1,)], "x long")
    table.commit("1", os.path.join(table.root, "never-written"), rows.schema, None)
    with pytest.raises(AnalysisException):
        table.read().collect()


def test_absent_sheet_columns_are_noticed_in_files(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    wide = Tables(spark, os.path.join(data_root(), "sf0.001")).cost_matrix
    wide.drop("honorarios", "pct").write.parquet(os.path.join(folder, "cost_matrix.parquet"))
    absent = {r.column for r in ledger.sheet_schema_check(spark, folder).collect() if not r.present}
    assert absent == {"honorarios", "pct"}
    with pytest.raises(Exception, match="honorarios"):
        ledger.normalize_cost_matrix(spark, folder)
    with pytest.raises(Exception, match="pct"):
        ledger.drop_columns_job(spark, folder)


@pytest.fixture(scope="module")
def cells(spark):
    """Reads one value, written to a workbook as type ``stored``, back as another type."""
    def read(value, stored, wanted):
        out = tempfile.mkdtemp(prefix="wb-")
        df = spark.createDataFrame([("k", value)], f"book string, v {stored}")
        write_workbooks(df, out, ["book"]).collect()
        return read_workbooks(spark, out, "Hoja1", T.StructType.fromDDL(f"v {wanted}")).first()[0]
    return read


NOON = dt.datetime(2025, 3, 1, 12, 0, 5)


@pytest.mark.parametrize("value, stored, wanted, expected", [
    (" -12 ", "string", "long", -12), (3.0, "double", "long", 3), (1e3, "double", "int", 1000), (7, "long", "double", 7.0),
    ("2.5", "string", "double", 2.5), (12, "long", "string", "12"), (12.0, "double", "string", "12"),
    (0.5, "double", "string", "0.5"), (True, "boolean", "string", "TRUE"), (False, "boolean", "boolean", False),
    (NOON, "timestamp_ntz", "string", "2025-03-01 12:00:05"), (NOON, "timestamp_ntz", "timestamp_ntz", NOON),
    (NOON, "timestamp_ntz", "date", NOON.date()), ("2025-03-01T12:00:05", "string", "timestamp_ntz", NOON),
    ("2025-03-01", "string", "date", NOON.date()), (dt.date(1950, 1, 2), "date", "date", dt.date(1950, 1, 2))])
def test_cells_take_the_declared_type(cells, value, stored, wanted, expected):
    assert cells(value, stored, wanted) == expected


def test_whole_seconds_stay_whole(spark):
    out = tempfile.mkdtemp(prefix="wb-")
    df = spark.range(20_000).selectExpr("'k' AS book", "timestamp_seconds(1500000000 + id * 12347) AS at")
    write_workbooks(df, out, ["book"]).collect()
    assert read_workbooks(spark, out, "Hoja1", df.schema).exceptAll(df).count() == 0


@pytest.mark.parametrize("value, stored, wanted", [
    ("1_000", "string", "long"), ("12a", "string", "long"), ("1.5", "string", "long"), (1.5, "double", "long"),
    (True, "boolean", "long"), (2**40, "long", "int"), (1e19, "double", "long"), ("x", "string", "double"),
    (float("nan"), "double", "double"), ("12:30", "string", "timestamp"), (1, "long", "boolean")])
def test_cells_of_another_type_fail(cells, value, stored, wanted):
    with pytest.raises(Exception, match="column v: .* is not a"):
        cells(value, stored, wanted)


def test_refresh_rewrites_only_touched_periods(spark):
    folder = os.path.join(data_root(), "sf0.001")
    tables = Tables(spark, folder)
    root = tempfile.mkdtemp(prefix="refresh-")
    cutoff = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    out = report_plan.publish_financial_report(tables, root, loaded_before=cutoff)
    files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}
    new_rows = tables.revenue.filter(F.col("loaded_at") >= F.lit(cutoff))
    months = {r.period_id: r.period for r in tables.calendar.collect()}
    touched = {months.get(r.period_id) for r in new_rows.select("period_id").distinct().collect()}
    assert report_plan.refresh_report_periods(tables, root) == new_rows.count()
    assert all(os.stat(f).st_mtime_ns == changed for f, changed in files.items())
    last = out.finished().agg(F.max("run")).first()[0]
    rewritten = spark.read.schema("in_period string").parquet(f"{root}/report/run={last}").distinct().collect()
    assert rewritten and {r.in_period for r in rewritten} <= touched
    assert report_plan.refresh_report_periods(tables, root) == 0
    assert spark_rows(report_plan.stored_report(out)) == spark_rows(ledger.report_rows(spark, folder))
    assert spark_rows(out.newest_rows("exceptions")) == spark_rows(ledger.unclassified_accounts(spark, folder))


def test_refreshed_exceptions_follow_new_loads_and_the_chart(spark, tmp_path):
    # Made-up loads: an account unknown from the start, one that the chart gains later,
    # one that it loses, and one that only the second load brings.
    def load(hour, rows):
        at = dt.datetime(2025, 2, 1, hour, tzinfo=dt.timezone.utc)
        return [(hour * 100 + i, 1, account, None, amount, at) for i, (account, amount) in enumerate(rows)]

    first = load(1, [("1111111111", 5), ("2222222222", 6), ("3333333333", 7), (None, 8)])
    second = load(2, [("4444444444", 9), ("3333333333", 1)])
    tables = SimpleNamespace(spark=spark, **golden_tables(spark))
    schema, chart = tables.revenue.schema, tables.accounts.schema
    tables.revenue = spark.createDataFrame(first, schema)
    tables.accounts = spark.createDataFrame([("3333333333", "C", "U", "X")], chart)
    out = report_plan.publish_financial_report(tables, str(tmp_path))
    assert sorted(r.account for r in out.newest_rows("exceptions").collect()) == ["1111111111", "2222222222"]
    tables.revenue = spark.createDataFrame(first + second, schema)
    tables.accounts = spark.createDataFrame([("2222222222", "C", "U", "X"), ("4444444444", "D", None, "Y")], chart)
    assert report_plan.refresh_report_periods(tables, str(tmp_path)) == 2
    assert sorted(tuple(r) for r in out.newest_rows("exceptions").collect()) == sorted(
        [("1111111111", None, None), ("3333333333", None, None), ("4444444444", "D", "Y")], key=str)


@pytest.mark.parametrize("new", [
    [(1, "4110102702", 1000)],
    [(1, "4110102102", 5), (1, "4110102102", 5), (2, None, 3)],
    [(None, "4110102102", 7)],
    [(99, "4110102702", None), (5, "9999999999", 1)],
])
def test_refresh_equals_a_full_report_whatever_the_keys(spark, tmp_path, new):
    # Made-up revenue: months that are null, unknown, listed twice or without a name, and repeated rows.
    old = [(p, a, 10) for p in (1, 2, 3, 5, 77, None) for a in ("4110102102", "4110102702", None)]
    tables = SimpleNamespace(spark=spark, **golden_tables(spark))
    calendar = [("ENERO", 1), ("FEBRERO", 2), ("MARZO", 3), ("MARZO BIS", 3), ("", 5), ("ABRIL", None)]
    tables.calendar = spark.createDataFrame([(p, i, None) for p, i in calendar], tables.calendar.schema)

    def loaded(rows, day):
        at = dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc)
        return [(i, p, a, None, amount, at) for i, (p, a, amount) in enumerate(rows)]

    schema = tables.revenue.schema
    tables.revenue = spark.createDataFrame(loaded(old, 1), schema)
    out = report_plan.publish_financial_report(tables, str(tmp_path))
    tables.revenue = spark.createDataFrame(loaded(old, 1) + loaded(new, 2), schema)
    assert report_plan.refresh_report_periods(tables, str(tmp_path)) == len(new)
    report, exceptions = report_plan.build_report(tables)
    assert spark_rows(report_plan.stored_report(out)) == spark_rows(report)
    assert spark_rows(out.newest_rows("exceptions")) == spark_rows(exceptions)


def test_reports_read_revenue_once_for_their_lines_and_once_for_the_rest(spark, small, tmp_path, monkeypatch):
    tables, written = Tables(spark, small), {}
    for name in ("write", "write_by_period"):
        def recorded(self, run, table, rows, write=getattr(RunTables, name)):
            written[table] = rows._jdf.queryExecution().optimizedPlan().toString()
            return write(self, run, table, rows)

        monkeypatch.setattr(RunTables, name, recorded)
    cutoff = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    for step in (lambda: report_plan.publish_financial_report(tables, str(tmp_path), loaded_before=cutoff),
                 lambda: report_plan.refresh_report_periods(tables, str(tmp_path))):
        written.clear()
        assert step()
        # The lines have one branch for capitation and one for other accounts.
        assert written["report"].count("Relation [line_id") == 2
        assert "Relation [line_id" not in written["accounts_seen"]
