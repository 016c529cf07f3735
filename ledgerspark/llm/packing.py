"""Harmonic packing of tokenized documents into training sequences.

A sequence holds ``capacity`` token ids. Documents are cut into pieces whose
lengths belong to reciprocal classes of the capacity (``capacity // k``), and
a sequence of a class holds a fixed number of its pieces. Because that number
depends on nothing but the class, every task packs its own documents without
talking to the others: no shuffle, and a lost task is simply run again.

What is left in half-filled sequences when a task ends is cut once more, into
powers of two, so that those last sequences need no padding either: a
sequence whose length is a power of two is stored as it is, any other is
padded to ``capacity``.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
ID_BYTES = 4
SHORTEST_CLASS = 64  # shorter ends of documents form one class per length
CACHED_WORDS = 1_200_000
ROWS_PER_BATCH = 20_000

# A word with the white space before it. A byte-level tokenizer never joins a
# word with white space after it, so these units can be encoded one by one.
_UNIT = re.compile(r"\s*\S+|\s+")
_DOUBTFUL = r"[\0\x1c-\x1f\x85\u180e]"  # not white space to everyone
_UNUSUAL = re.compile(r"\s\s|" + _DOUBTFUL)
_MARKS = ".,;:!?#$%&*|<>()\"-+=/"


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids (little-endian 32-bit) of a text's units, encoded once each."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, unit: str) -> bytes:
        if unit.removeprefix(" ").isalpha():  # letters alone are never split before merging
            letters = unit.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        elif unit[0:1] == "\n" and unit[1:2].isalpha():
            ids = self["\n"] + self[unit[1:]]
        elif (stem := unit.rstrip(_MARKS)) != unit and stem[-1:].isalnum():
            ids = self[stem] + self[unit[len(stem):]]
        else:
            ids = self.encode(unit)
        self[unit] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if any(name in text for name in self.special):  # each is one token wherever it stands
            return self.encode(text)
        if not _UNUSUAL.search(text):
            units = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        elif not re.search(_DOUBTFUL, text):
            units = _UNIT.findall(text)
        else:
            return self.encode(text)
        return b"".join(map(self.__getitem__, units))


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def piece_lengths(n: int, capacity: int) -> Iterator[int]:
    """Cut ``n`` tokens greedily into the largest classes that fit."""
    while n >= SHORTEST_CLASS:
        size = capacity if n >= capacity else capacity // -(-capacity // n)
        yield size
        n -= size
    if n:
        yield n


class HarmonicBins:
    """Open sequences of one task, one per class; yields each when it is full.

    A piece is ``(doc_id, start, ids, doc_tokens)``. At most one sequence per
    class is open, so the memory is bounded by the classes, not the input.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list] = defaultdict(list)

    def add(self, piece: tuple) -> list | None:
        size = len(piece[2]) // ID_BYTES
        waiting = self.open[size]
        waiting.append(piece)
        if len(waiting) < self.capacity // size:
            return None
        return self.open.pop(size)

    def rest(self) -> Iterator[list]:
        """The half-filled sequences, cut anew so that none needs padding."""
        left, self.open = self.open, defaultdict(list)
        for pieces in left.values():
            for doc_id, start, ids, doc_tokens in pieces:
                done, n = 0, len(ids) // ID_BYTES
                for size in powers_of_two(n):
                    part = ids[done * ID_BYTES:(done + size) * ID_BYTES]
                    if full := self.add((doc_id, start + done, part, doc_tokens)):
                        yield full
                    done += size
        for pieces in self.open.values():
            at = 0
            for count in powers_of_two(len(pieces)):
                yield pieces[at:at + count]
                at += count


def powers_of_two(n: int) -> list[int]:
    """The distinct powers of two that add up to ``n``, largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences.

    Each document is its token ids followed by ``end_id``. One row per piece:
    ``start`` and ``length`` in the document, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, and the place of the piece (``sequence_id``, ``offset``).
    ``capacity`` must be a power of two of at least 64.

    A null text counts as empty and gives one piece with ``end_id`` alone;
    null or repeated ids are carried along; an empty table gives no rows;
    other columns are ignored.
    """
    if capacity < SHORTEST_CLASS or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two of at least {SHORTEST_CLASS}")
    end = end_id.to_bytes(ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = word_ids(tokenizer_path), HarmonicBins(capacity)
        sequence = TaskContext.get().partitionId() << 40
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        rows: list[tuple] = []

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                length = len(ids) // ID_BYTES
                rows.append((doc_id, start, length, ids, doc_tokens, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.of(text.as_py() or "") + end
                start, total = 0, len(ids) // ID_BYTES
                for size in piece_lengths(total, capacity):
                    piece = ids[start * ID_BYTES:(start + size) * ID_BYTES]
                    if full := bins.add((doc_id, start, piece, total)):
                        place(full)
                    start += size
                if len(rows) >= ROWS_PER_BATCH:
                    yield flush()
        for pieces in bins.rest():
            place(pieces)
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECE_SCHEMA)
