"""Streaming encode and decode of spreadsheet workbooks (Office Open XML).

These are the per-task helpers of the workbook source and sink: a writer
that streams record batches into one workbook, rolling over to a new sheet at
the spreadsheet row limit, and a reader that streams the rows of one sheet,
some thousand rows at a time, as Arrow arrays.
Both hold only a few rows in memory (plus, when reading, the workbook's
shared-string table), so a large workbook does not need a large task.
"""

from __future__ import annotations

import functools
import math
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import fromstring, iterparse
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.rules import MAX_SHEET_ROWS

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
DAY = 86_400_000_000  # microseconds
SERIAL_OF_1970 = 25_569  # in the date system that starts with 1900
_TEXT = pa.large_string()
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_CELL_KINDS = {"str": "text", "inlineStr": "text", "s": "text", "b": "boolean", "e": "error"}
_READ_BYTES = 1 << 20
_FIRST_ROW = re.compile(rb"<([\w.-]+:)?row[\s/>]")
_OTHER_ENCODING = re.compile(rb"""encoding=["'](?!utf-8["'])""", re.I)
# The start tag of a cell, without its row number.
_PLAIN = re.compile(r'<c r="([A-Z]+)"(?: s="([0-9]+)")?(?: t="(b|e|n|s|str|inlineStr)")?>')
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}

_STYLES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>
</styleSheet>"""


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 -> A, 26 -> AA)."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


@functools.cache
def column_index(letters: str) -> int:
    """0-based column index of a spreadsheet column name (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(value: str) -> str:
    # Characters XML cannot hold are written as _xHHHH_; a literal _xHHHH_
    # in the text has its underscore escaped first, as spreadsheets do.
    clean = _ESCAPED.sub(lambda m: "_x005F" + m.group(), value)
    clean = _ILLEGAL.sub(lambda m: f"_x{ord(m.group()):04X}_", clean)
    return escape(clean)


def _untext(value: str) -> str:
    return value if "_x" not in value else _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), value)


def _number(value: float | None) -> str | None:
    if value is None:
        return None
    return f"><v>{value!r}</v></c>" if math.isfinite(value) else ' t="e"><v>#NUM!</v></c>'


def _inline(value) -> str | None:
    if value is None:
        return None
    return f' t="inlineStr"><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


def _stored(column: pa.Array) -> pa.Array:
    """The cells of ``column`` as the file holds them, from behind their reference; null where there is no value."""
    kind = column.type
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        coded = column.dictionary_encode()  # texts mostly repeat
        return pa.array(map(_inline, coded.dictionary.to_pylist()), _TEXT).take(coded.indices)
    if pa.types.is_floating(kind):
        return pa.array(map(_number, column.to_pylist()), _TEXT)
    if pa.types.is_boolean(kind):
        start, value = ' t="b"><v>', column.cast(pa.int8())
    elif pa.types.is_integer(kind):
        start, value = "><v>", column
    elif pa.types.is_date32(kind):
        start, value = ' s="1"><v>', pc.add(column.cast(pa.int32()), SERIAL_OF_1970)
    elif pa.types.is_timestamp(kind):
        micros = pc.add(column.cast(pa.timestamp("us", kind.tz)).cast(pa.int64()), SERIAL_OF_1970 * DAY)
        start, value = ' s="2"><v>', pc.divide(micros.cast(pa.float64(), safe=False), float(DAY))
    else:
        return pa.array(map(_inline, column.to_pylist()), _TEXT)
    return _joined(start, value.cast(_TEXT), "</v></c>")


def _joined(*parts: str | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*[pa.scalar(p, _TEXT) if isinstance(p, str) else p for p in (*parts, "")])


class WorkbookWriter:
    """Write record batches into one workbook, streamed to a binary file object.

    Sheets are named ``sheet``, ``sheet_2``, ``sheet_3``... Each holds the
    header row and at most ``MAX_SHEET_ROWS - 1`` data rows.
    """

    def __init__(self, fileobj, headers: Sequence[str], sheet: str = "Hoja1",
                 max_rows: int = MAX_SHEET_ROWS):
        # The fastest level: cells compress well at any.
        self.zip = zipfile.ZipFile(fileobj, "w", compression=zipfile.ZIP_DEFLATED, compresslevel=1)
        self.headers = list(headers)
        self.sheet = sheet
        self.max_rows = max_rows
        self.refs = [column_letters(i) for i in range(len(self.headers))]
        self.sheets: list[str] = []
        self.rows_in_sheet = 0
        self.rows = 0
        self._out = None

    def _open_sheet(self) -> None:
        self._close_sheet()
        n = len(self.sheets) + 1
        self.sheets.append(self.sheet if n == 1 else f"{self.sheet}_{n}")
        self._out = self.zip.open(f"xl/worksheets/sheet{n}.xml", "w", force_zip64=True)
        self._out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                        b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self.rows_in_sheet = 0
        self._put([pa.array([h]) for h in self.headers], 1)

    def _put(self, columns: Sequence[pa.Array], rows: int) -> None:
        lines = pa.array(range(self.rows_in_sheet + 1, self.rows_in_sheet + rows + 1)).cast(_TEXT)
        cells = [_joined(f'<c r="{ref}', lines, '"', _stored(c)).fill_null("") for ref, c in zip(self.refs, columns)]
        texts = _joined('<row r="', lines, '">', *cells, "</row>")
        self._out.write(pc.binary_join(pa.ListArray.from_arrays([0, rows], texts), pa.scalar("", _TEXT))[0].as_buffer())
        self.rows_in_sheet += rows

    def _close_sheet(self) -> None:
        if self._out is not None:
            self._out.write(b"</sheetData></worksheet>")
            self._out.close()
            self._out = None

    def write(self, batch: pa.RecordBatch) -> None:
        """Add the rows of ``batch``, whose columns are in the order of the headers."""
        while batch.num_rows:
            if self._out is None or self.rows_in_sheet >= self.max_rows:
                self._open_sheet()
            part = batch.slice(0, max(1, self.max_rows - self.rows_in_sheet))
            self._put(part.columns, part.num_rows)
            self.rows += part.num_rows
            batch = batch.slice(part.num_rows)

    def close(self) -> int:
        """Finish the workbook; returns the number of sheets."""
        if self._out is None:
            self._open_sheet()
        self._close_sheet()
        n = len(self.sheets)
        sheets = "".join(f'<sheet name="{_text(s)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, s in enumerate(self.sheets, 1))
        rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/'
                       f'2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, n + 1))
        rels += (f'<Relationship Id="rId{n + 1}" Type="http://schemas.openxmlformats.org/officeDocument/'
                 f'2006/relationships/styles" Target="styles.xml"/>')
        overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
                            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                            for i in range(1, n + 1))
        self.zip.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/styles.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
            f'{overrides}</Types>'))
        self.zip.writestr("_rels/.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>'))
        self.zip.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets>{sheets}</sheets></workbook>'))
        self.zip.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'{rels}</Relationships>'))
        self.zip.writestr("xl/styles.xml", _STYLES)
        self.zip.close()
        return n


# ---- reading ------------------------------------------------------------

def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = (base.rsplit("/", 1)[0] + "/" + target).split("/")
    out: list[str] = []
    for p in parts:
        if p == "..":
            out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


def sheet_names(zf: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the workbook package."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_PKG_REL_NS}Relationship":
                rels[el.get("Id")] = _resolve("xl/workbook.xml", el.get("Target"))
    out = {}
    with zf.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_NS}sheet":
                out[el.get("name")] = rels[el.get(f"{_REL_NS}id")]
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_NS}si":
                out.append(_untext("".join(t.text or "" for t in el.iter(f"{_NS}t"))))
                el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    custom: dict[int, str] = {}
    xfs: list[int] = []
    with zf.open("xl/styles.xml") as f:
        in_cell_xfs = False
        for event, el in iterparse(f, events=("start", "end")):
            if el.tag == f"{_NS}numFmt" and event == "end":
                custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
            elif el.tag == f"{_NS}cellXfs":
                in_cell_xfs = event == "start"
            elif el.tag == f"{_NS}xf" and event == "start" and in_cell_xfs:
                xfs.append(int(el.get("numFmtId", "0")))

    def is_date(fmt_id: int) -> bool:
        if fmt_id in _DATE_FORMAT_IDS:
            return True
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", custom.get(fmt_id, ""))
        return bool(re.search(r"[dmyhs]", code, re.I))

    return {i for i, fmt in enumerate(xfs) if is_date(fmt)}


class Cell(NamedTuple):
    """A cell as the file has it: ``kind`` is text, number, date, boolean or
    error, and ``text`` its stored form (of a date, its serial number)."""

    kind: str
    text: str


class Found(NamedTuple):
    """The cells of a few rows in the order of the file: the row of each (from
    0), its form as a place in ``forms``, which holds (column, style, type of
    the file format), and its text, null without a value."""

    rows: int
    row: np.ndarray
    form: np.ndarray
    forms: list[tuple[int, int, str]]
    text: pa.Array


class Block(NamedTuple):
    """The cells of a few rows: the row and the column of each (from 0), and ``Cell``s or nulls."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    cells: pa.StructArray

    def pick(self, columns: Sequence[int]) -> pa.ListArray:
        """For each row its cells in ``columns``, null where there is none."""
        width = max(columns, default=-1) + 1
        near = np.flatnonzero(self.column < width)
        at = np.full((self.rows, width), -1)
        at[self.row[near], self.column[near]] = near
        index = at[:, list(columns)].ravel()
        ends = np.arange(self.rows + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(ends, self.cells.take(pa.array(index, mask=index < 0)))


def _pieces(f) -> Iterator[tuple[bytes, bytes, bytes]]:
    """A sheet's XML as (start, rows, end), a few rows at a time; the three
    parts of each make a whole document."""
    data, first = b"", None
    while first is None and (more := f.read(_READ_BYTES)):
        data += more
        first = _FIRST_ROW.search(data)
    if first is None:
        return
    prefix, head, data = first[1] or b"", data[:first.start()], data[first.start():]
    row_end, data_end, sheet_end = (b"</%s%s>" % (prefix, name) for name in (b"row", b"sheetData", b"worksheet"))
    more = True
    while more:
        rows, end, rest = data.rpartition(row_end)
        if end:
            yield head, rows + end, data_end + sheet_end
        more = f.read(_READ_BYTES)
        data = rest + more
    last = data.partition(data_end)[0]  # rows without cells may have no end tag
    if last.strip():
        yield head, last, data_end + sheet_end


def _between(rows: bytes, bounds: Sequence[np.ndarray]) -> pa.StringArray:
    """The texts of ``rows`` between consecutive ``bounds``, taken in turn from each array."""
    ends = np.append(np.column_stack(bounds).astype(np.int32), np.int32(len(rows)))
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(rows))


def _plain_cells(rows: bytes) -> Found | None:
    """The cells of ``rows`` if these have nothing but values and plain text,
    which most workbooks do and which is much faster; else None."""
    data = np.frombuffer(rows, np.uint8)
    start, end = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">")) + 1
    if len(start) != len(end) or any(mark in rows for mark in (b"&", b"\r", b"_x")):
        return None
    if (start >= end).any() or (end[:-1] > start[1:]).any():
        return None
    # The first two characters of each tag, 0 if it is empty.
    name = np.append(np.where(data[end - 2] == ord("/"), 0, data[start + 1] * np.int32(256) + data[start + 2]), [0, 0])
    row, cell, value, inline, text, text_with_space = (int.from_bytes(x) for x in (b"ro", b"c ", b"v>", b"is", b"t>", b"t "))
    at = np.flatnonzero(name == cell)
    valued = name[at + 1] == value
    inlined = (name[at + 1] == inline) & np.isin(name[at + 2], (text, text_with_space))
    if 2 * np.count_nonzero(name == row) + 4 * np.count_nonzero(valued) + 6 * np.count_nonzero(inlined) != len(start):
        return None
    letters = start[at] + 7  # behind the first letter of the reference
    for _ in range(2):
        letters += data[letters] > ord("9")
    digits = letters.copy()
    while (more := data[digits] - np.uint8(ord("0")) < 10).any():
        digits += more
    letters, digits = np.minimum(letters, end[at]), np.minimum(digits, end[at])
    tags, n = _between(rows, [start[at], letters, digits, end[at]]), 4 * np.arange(len(at))
    tags = pc.binary_join_element_wise(tags.take(pa.array(n)), tags.take(pa.array(n + 2)), "").dictionary_encode()
    forms = [_PLAIN.fullmatch(tag) for tag in tags.dictionary.to_pylist()]
    if not all(forms):
        return None
    forms = [(column_index(m[1]), int(m[2] or 0), m[3] or "n") for m in forms]
    form = tags.indices.to_numpy()
    if (np.array([kind == "inlineStr" for *_, kind in forms], bool)[form] != inlined).any():
        return None
    first = at + 1 + inlined
    texts = _between(rows, [end[first], start[first + 1]]).take(pa.array(2 * np.arange(len(at))))
    texts.validate(full=True)
    absent = pc.and_(pc.equal(texts, ""), pa.array(~inlined))
    return Found(np.count_nonzero(name == row), np.cumsum(name == row)[at] - 1, form, forms,
                 pc.if_else(absent, None, texts))


def _parsed_cells(sheet: bytes) -> Found:
    """The cells of any rows."""
    forms: dict[tuple[int, int, str], int] = {}
    found, n = [], 0
    for n, row in enumerate(fromstring(sheet).iter(f"{_NS}row"), start=1):
        column = -1
        for el in row.iter(f"{_NS}c"):
            letters, kind = el.get("r", "").rstrip("0123456789"), el.get("t", "n")
            column = column_index(letters) if letters else column + 1
            if kind == "inlineStr":
                text = _untext("".join(t.text or "" for t in el.iter(f"{_NS}t")))
            else:
                text = el.findtext(f"{_NS}v") or None
            found.append((n - 1, forms.setdefault((column, int(el.get("s") or 0), kind), len(forms)), text))
    rows, form, texts = zip(*found) if found else ((), (), ())
    return Found(n, np.array(rows, int), np.array(form, int), list(forms), pa.array(texts, pa.string()))


def read_blocks(zf: zipfile.ZipFile, sheet: str) -> Iterator[Block]:
    """The rows of ``sheet``, header included, some at a time. Cells are placed
    by their reference, so sparse rows keep their columns."""
    parts = sheet_names(zf)
    if sheet not in parts:
        raise ValueError(f"workbook has no sheet {sheet!r}; it has {sorted(parts)}")
    strings = pa.array(_shared_strings(zf), pa.string())
    dates = _date_styles(zf)
    with zf.open(parts[sheet]) as f:
        for head, data, tail in _pieces(f):
            found = None if _OTHER_ENCODING.search(head) else _plain_cells(data)
            rows, row, form, forms, text = found or _parsed_cells(head + data + tail)
            shared = np.array([kind == "s" for *_, kind in forms], bool)[form]
            if shared.any():
                shared = pa.array(shared)
                text = pc.if_else(shared, strings.take(pc.if_else(shared, text, None).cast(pa.int32())), text)
            kinds = [_CELL_KINDS.get(kind, "date" if style in dates else "number") for _, style, kind in forms]
            cells = pa.StructArray.from_arrays([pa.array(kinds, pa.string()).take(pa.array(form)), text],
                                               names=Cell._fields, mask=text.is_null())
            yield Block(rows, row, np.array([column for column, *_ in forms], int)[form], cells)


def read_sheet(zf: zipfile.ZipFile, sheet: str) -> Iterator[list[Cell | None]]:
    """Rows of ``sheet`` as lists of cells, None where there is none; the
    header row comes first."""
    for block in read_blocks(zf, sheet):
        rows: list[dict[int, Cell | None]] = [{} for _ in range(block.rows)]
        for row, column, cell in zip(block.row.tolist(), block.column.tolist(), block.cells.to_pylist()):
            rows[row][column] = cell and Cell(**cell)
        for row in rows:
            yield [row.get(i) for i in range(max(row, default=-1) + 1)]


def blocks_of_workbook(zf: zipfile.ZipFile, sheet: str, names: Sequence[str],
                       max_rows: int = MAX_SHEET_ROWS) -> Iterator[tuple[str, int, pa.ListArray]]:
    """Data rows of ``sheet`` as (sheet, line of the first row, cells of each row),
    with the cells of the columns ``names`` in that order; an asked column missing
    from the header is an error. A sheet that is full (``max_rows``) goes on in
    ``sheet``_2, that one in ``sheet``_3 and so on, as ``WorkbookWriter`` names them."""
    parts, part, n = sheet_names(zf), sheet, 1
    while True:
        line, picks = 0, []
        for block in read_blocks(zf, part):
            if not block.rows:
                continue
            if line == 0:
                top = np.count_nonzero(block.row == 0)
                index = {cell["text"]: column for cell, column in zip(
                    block.cells[:top].to_pylist(), block.column[:top].tolist()) if cell}
                missing = [name for name in names if name not in index]
                if missing:
                    raise ValueError(f"sheet {part!r} lacks columns {missing}")
                picks = [index[name] for name in names]
            first = int(line == 0)
            yield part, line + first + 1, block.pick(picks)[first:]
            line += block.rows
        n += 1
        part = f"{sheet}_{n}"
        if line < max_rows or part not in parts:
            return


def rows_of_workbook(zf: zipfile.ZipFile, sheet: str, names: Sequence[str],
                     max_rows: int = MAX_SHEET_ROWS) -> Iterator[tuple[str, int, list[Cell | None]]]:
    """The rows of ``blocks_of_workbook`` one by one, as (sheet, line, cells)."""
    for part, first, rows in blocks_of_workbook(zf, sheet, names, max_rows):
        for line, cells in enumerate(rows.to_pylist(), start=first):
            yield part, line, [cell and Cell(**cell) for cell in cells]
