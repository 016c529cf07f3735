"""Workbooks as a Spark source and sink.

Reading: the files of a folder are listed (paths only) and decoded one file
per task, since a workbook is a zip archive that cannot be split; each task
streams its sheet's cells out as they are stored. Column expressions then turn
them into the declared types and fail the job on a cell that does not fit.

Writing: rows are grouped by the workbook key, and a task streams the rows of
one workbook after another into files, a record batch at a time; a workbook
rolls over to a new sheet at the spreadsheet row limit. Files go through pyarrow's filesystem layer, so
any cluster filesystem pyarrow supports (local, HDFS, S3, GCS) works.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import urllib.parse
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.rules import MAX_SHEET_ROWS
from ledgerspark.sources import xlsx
from ledgerspark.sources.xlsx import DAY, SERIAL_OF_1970

_CELLS = "file string, sheet string, line long, cells array<struct<kind string, text string>>"


def _fs(path: str):
    """(filesystem, path inside it) for a plain path or a URI."""
    parsed = urllib.parse.urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), urllib.parse.unquote(parsed.path) if parsed.scheme else path
    return pafs.FileSystem.from_uri(path)


def list_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> list[str]:
    """Paths of the workbooks below ``folder`` (file contents are not read)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    return sorted(r.path for r in files.collect())


def _micros(cell: Column) -> Column:
    """Microseconds since 1970 (UTC) of a date cell, a serial number or ISO text."""
    text = cell["text"]
    days = F.when(cell["kind"].isin("date", "number"), text.try_cast("double"))
    # A serial number is exact to half a microsecond; ties go to the even one,
    # which whole seconds are.
    serial = (F.rint(days * DAY) - SERIAL_OF_1970 * DAY).try_cast("long")
    # Text without a time zone is taken as UTC, whatever the session's zone is.
    zoned = F.coalesce(F.concat(text, F.lit("Z")).try_cast("timestamp"),
                       F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"), text.try_cast("timestamp"))
    dated = (cell["kind"] == "text") & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.coalesce(serial, F.unix_micros(F.when(dated, zoned)))


def _wall_clock(micros: Column) -> Column:
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def _whole(cell: Column) -> Column:
    """The 64-bit integer that a cell holds: digits, or a number without a fraction."""
    text, number = F.trim(cell["text"]), cell["text"].try_cast("double")
    digits = cell["kind"].isin("number", "text") & text.rlike("^[+-]?[0-9]+$")
    return F.when(digits, text.try_cast("long")).when(
        (cell["kind"] == "number") & (number == F.rint(number)), number.try_cast("long"))


def _as_text(cell: Column) -> Column:
    kind, text = cell["kind"], cell["text"]
    return (F.when(kind == "text", text)
            .when(kind == "number", F.coalesce(_whole(cell).cast("string"), text))
            .when(kind == "date", _wall_clock(_micros(cell)).cast("string"))
            .when(kind == "boolean", F.when(text == "1", "TRUE").otherwise("FALSE")))


def _typed(cell: Column, to: T.DataType) -> tuple[Column, str]:
    """``cell`` as type ``to``, null if it does not fit, and what it should have been."""
    kind, text = cell["kind"], cell["text"]
    if isinstance(to, T.IntegralType):
        return _whole(cell).try_cast(to), "an integer"
    if isinstance(to, T.FractionalType):
        return F.when(kind.isin("number", "text"), text.try_cast(to)), "a number"
    if isinstance(to, T.StringType):
        return _as_text(cell), "text"
    if isinstance(to, T.TimestampType):
        return F.timestamp_micros(_micros(cell)), "a date-time"
    if isinstance(to, T.TimestampNTZType):
        return _wall_clock(_micros(cell)), "a date-time"
    if isinstance(to, T.DateType):
        return F.date_from_unix_date(F.floor(_micros(cell) / DAY).cast("int")), "a date"
    if isinstance(to, T.BooleanType):
        return F.when(kind == "boolean", text == "1"), "a boolean"
    raise TypeError(f"unsupported workbook column type {to.simpleString()}")


def read_cells(spark: SparkSession, folder: str, sheet: str, names: Sequence[str], glob: str = "*.xlsx",
               max_rows: int = MAX_SHEET_ROWS) -> DataFrame:
    """The cells of the columns ``names`` of ``sheet``, of every workbook below
    ``folder``, as stored: one row (file, sheet, line, cells) per row of a sheet."""
    paths = list_workbooks(spark, folder, glob)
    if not paths:
        return spark.createDataFrame([], _CELLS)

    def decode(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                fs, inner = _fs(paths[i])
                with fs.open_input_file(inner) as f, zipfile.ZipFile(f) as zf:
                    for part, line, cells in xlsx.blocks_of_workbook(zf, sheet, names, max_rows):
                        n = len(cells)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(paths[i], n), pa.repeat(part, n), pa.array(range(line, line + n), pa.int64()), cells],
                            ["file", "sheet", "line", "cells"])

    return spark.range(0, len(paths), 1, numPartitions=len(paths)).mapInArrow(decode, _CELLS)


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: T.StructType,
                   glob: str = "*.xlsx", keep_empty_text: bool = False, max_rows: int = MAX_SHEET_ROWS) -> DataFrame:
    """Rows of ``sheet`` of every workbook below ``folder``, typed by ``schema``.

    Header cells name the columns; every schema column must be present.
    Absent cells are null, and so is empty text, unless ``keep_empty_text`` is
    set and the column holds text. A cell that cannot take its declared type
    fails the job with the file, row and column named, if the column is used.
    The sheets in which ``write_workbooks`` goes on after ``max_rows`` rows are
    read too.
    """
    rows = read_cells(spark, folder, sheet, schema.names, glob, max_rows)
    # The message shows the row. Its transform also keeps Spark from compiling all
    # columns into one method, which with these many cases gets too long for the
    # JVM to optimize and then takes several times as long.
    whole_row = F.array_join(F.transform("cells", lambda cell: cell["text"]), ", ", "")
    columns = []
    for i, field in enumerate(schema):
        cell = F.col("cells")[i]
        value, expected = _typed(cell, field.dataType)
        keeps = keep_empty_text and isinstance(field.dataType, T.StringType)
        absent = cell.isNull() if keeps else cell.isNull() | (cell["text"] == "")
        wrong = F.raise_error(F.format_string(
            "%s, sheet %s, row %d, column %s: %s '%s' is not %s (%s)", "file", "sheet", "line", F.lit(field.name),
            cell["kind"], cell["text"], F.lit(expected), whole_row))
        columns.append(F.when(~absent, F.coalesce(value, wrong.cast(field.dataType))).alias(field.name))
    return rows.select(*columns)


def _part(value) -> str:
    if value is None:
        return "__null__"
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    return urllib.parse.quote(text, safe="") or "__empty__"


WRITE_SUMMARY = "path string, rows long, sheets int"


def write_workbooks(df: DataFrame, root: str, by: Sequence[str],
                    sheet: str = "Hoja1", max_rows: int = MAX_SHEET_ROWS,
                    num_tasks: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Write one workbook per distinct value of ``by`` (nulls included) below
    ``root``, with ``columns`` (all columns of ``df`` by default) under their
    names. Returns a lazy summary (one row per workbook: path, rows, sheets);
    the files are written when it is evaluated.
    """
    cols = list(columns) if columns is not None else df.columns
    n = num_tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    root = root.rstrip("/")

    def encode(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "local"
        path = posixpath.join(root, *[f"{b}={_part(v.as_py())}" for b, v in zip(by, key)], "workbook.xlsx")
        fs, inner = _fs(path)
        folder = posixpath.dirname(inner)
        fs.create_dir(folder, recursive=True)
        # Each workbook is written under a name of this task attempt and
        # moved into place only once complete, so a retried or duplicate
        # attempt never leaves a half-written file behind.
        tmp = posixpath.join(folder, f"_workbook.xlsx.{attempt}.tmp")
        with fs.open_output_stream(tmp) as stream:
            writer = xlsx.WorkbookWriter(stream, cols, sheet, max_rows)
            for batch in batches:
                writer.write(batch.select(cols))
            sheets = writer.close()
        fs.move(tmp, inner)
        yield pa.RecordBatch.from_pylist([{"path": path, "rows": writer.rows, "sheets": sheets}], schema=pa.schema(
            [("path", pa.string()), ("rows", pa.int64()), ("sheets", pa.int32())]))

    return df.repartition(n, *by).groupBy(*by).applyInArrow(encode, WRITE_SUMMARY)
