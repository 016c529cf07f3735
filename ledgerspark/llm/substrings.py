"""Removal of long word sequences that stand more than once in a corpus.

A sequence of ``window`` words that starts anywhere else too, in another text
or the same, is removed wherever it stands. Comparing all windows of a large
corpus would shuffle several times its size, so the search narrows down:

1. Each window is represented by its *anchor*, the few consecutive words in
   it with the smallest hash. Equal windows have equal anchors, and
   neighbouring windows mostly share one: they form a *run*. Only the runs'
   hashes are shuffled. A run whose anchor stands nowhere else holds no
   repeated window.
2. Of the others, runs that are equal as a whole are repeated as a whole.
   This settles the inside of every repeated passage and all exact copies.
3. What is left are the different runs around one anchor, mostly at the ends
   of a repeated passage. Their windows are compared one by one, each
   distinct run once.

Every step counts before it joins, so a passage that a third of all texts
share costs one row per task and not one group with all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import use_shared_checkpoint_dir

ANCHOR_WORDS = 8
SLICE = 20_000  # rows of one key that a task takes
MARKS = 1 << 27  # bits of the bitmaps that tasks look hashes up in, 16 MB
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
_INVERSE = pow(_BASE, -1, 1 << 64)
_ROW = ["id", "digest"]


class WordHashes:
    """64-bit hashes of any stretch of a text's words, from prefix sums."""

    def __init__(self, words: list[bytes]):
        import xxhash

        each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverse = np.full(len(words) + 1, _INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.back = np.cumprod(inverse)
        self.sums = np.append(np.uint64(0), np.cumsum(each * np.cumprod(powers)[:-1]))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        h = (self.sums[start + length] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(31)
        return h * np.uint64(0xBF58476D1CE4E5B9)


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive hashes the place of the smallest.

    Their lowest bits give way to the place, so one minimum finds both; the
    minimum over a long stretch is that of two overlapping shorter ones.
    """
    bits = np.uint64(len(values).bit_length())
    least, covered = values >> bits << bits | np.arange(len(values), dtype=np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def runs_of(hashes: WordHashes, window: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, run hash, first window, number of windows) of each run."""
    n_words = len(hashes.back) - 1
    if n_words < window:
        return (np.empty(0, np.int64),) * 4
    anchors = hashes.of(np.arange(n_words - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    chosen = first_smallest(anchors, window - ANCHOR_WORDS + 1)
    start = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    count = np.diff(np.append(start, len(chosen)))
    return anchors[chosen[start]].view(np.int64), hashes.of(start, count + window - 1).view(np.int64), start, count


def _marks(keys: DataFrame, key: str) -> Broadcast:
    """A bitmap with the bits of all hashes ``key`` set.

    Its size is fixed, so other hashes may share a bit: it spares most rows
    that a join would drop from being shuffled, and the join decides.
    """
    bit = F.pmod(F.col(key), F.lit(MARKS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        marks[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (MARKS - 1)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text with a key of their content, never null."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64(text).alias("digest"),
                       "doc_id", text.alias("text"))


def _runs(rows: DataFrame, window: int, anchors: Broadcast | None = None) -> DataFrame:
    """All runs of all texts, keyed by row; with ``anchors`` only those whose anchor is marked."""

    def found(text: str) -> tuple[np.ndarray, ...]:
        runs = runs_of(WordHashes(text.encode().split()), window)
        if anchors is None:
            return runs
        kept = _marked(anchors.value, runs[0])
        return tuple(part[kept] for part in runs)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [found(t.as_py()) for t in batch.column(2)]
            sizes = [len(r[0]) for r in runs]
            columns = [pa.array(np.repeat(batch.column(i).to_numpy(zero_copy_only=False), sizes)) for i in (0, 1)]
            columns += [pa.array(np.concatenate(part), t) for part, t in
                        zip(zip(*runs), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "anchor", "run", "start", "windows"])

    return rows.select("id", "digest", "text").mapInArrow(
        split, "id long, digest long, anchor long, run long, start int, windows int")


def _windows(rows: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """(run, hashes): the hash of every window of ``runs``, each run once.

    The texts are read again where they are, which is cheaper than to send
    them to the runs."""
    marks = _marks(runs, "run")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                hashes = WordHashes(text.as_py().encode().split())
                _, run, start, count = runs_of(hashes, window)
                kept = _marked(marks.value, run)
                if kept.any():
                    start, count = start[kept], count[kept]
                    ends = np.cumsum(count)
                    places = np.arange(ends[-1]) + np.repeat(start - ends + count, count)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()), pa.array(hashes.of(places, window).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(run[kept]), lists], ["run", "hashes"])

    # Equal runs hold the same words, so any place of theirs will do.
    return (rows.select("text").mapInArrow(split, "run long, hashes array<long>").dropDuplicates(["run"])
            .join(runs, "run", "left_semi"))


def _rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys`` (key, places), where
    ``places`` says how many rows have it.

    Keys with more than ``SLICE`` rows are dealt over as many tasks as they
    need. There is at most one such key for every ``SLICE`` rows, so their
    list is small enough to send to all tasks.
    """
    slices = keys.select(F.col(key).alias("wanted"), F.ceil(F.col("places") / SLICE).alias("slices"))
    common = F.broadcast(slices.where("slices > 1").select(F.col("wanted").alias("common"), F.col("slices").alias("of")))
    dealt = rows.join(common, F.col(key) == F.col("common"), "left").withColumn(
        "slice", F.pmod(F.xxhash64("id", "digest", "start"), F.coalesce("of", F.lit(1))))
    wanted = slices.select("wanted", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("part"))
    return dealt.join(wanted, (F.col(key) == F.col("wanted")) & (F.col("slice") == F.col("part")), "left_semi").select(*rows.columns)


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """(id, digest, spans): for each text with repeated windows, an array of
    (first window, number of windows)."""
    repeated = _runs(rows, window).groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1").checkpoint()
    runs = _rows_of(_runs(rows, window, _marks(repeated, "anchor")), repeated, "anchor").checkpoint()
    distinct = runs.groupBy("run").agg(F.count(F.lit(1)).alias("copies"), F.first("anchor").alias("anchor"))
    single = distinct.where("copies = 1").select("anchor").distinct()
    unsettled = distinct.join(single, "anchor", "left_semi").select("run").checkpoint()
    windows = _windows(rows, unsettled, window).checkpoint().select("run", F.posexplode("hashes").alias("at", "hash"))
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("hash")
    parts = windows.join(twice, "hash", "left_semi").groupBy("run").agg(F.collect_list("at").alias("parts"))
    whole = distinct.where("copies > 1").select("run", F.lit(True).alias("whole"))
    spans = F.when(F.col("whole"), F.array(F.struct("start", "windows"))).otherwise(
        F.transform("parts", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("windows"))))
    return (runs.join(whole.join(parts, "run", "full"), "run").select(*_ROW, F.explode(spans).alias("span")).distinct()
            .groupBy(*_ROW).agg(F.collect_list("span").alias("spans")))


def kept_words(text: str, spans: list[dict] | None, window: int) -> tuple[int, int, str]:
    """(words, words removed, the others joined by a space)."""
    words = text.encode().split()  # on bytes: ASCII white space only
    if not spans:
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    for s in spans:
        change[s["start"]] += 1
        change[s["start"] + s["windows"] + window - 1] -= 1
    keep = np.cumsum(change)[:-1] == 0
    return len(words), int((~keep).sum()), b" ".join([w for w, k in zip(words, keep) if k]).decode()


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` (doc_id, text) without word sequences of ``window`` words that
    start elsewhere too.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words left, joined by a space. Words are runs of anything but ASCII
    white space. Null and shorter texts lose nothing; rows that repeat as a
    whole lose all their words if they have ``window`` or more.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    use_shared_checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs)

    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [kept_words(t.as_py(), s.as_py(), window) for t, s in zip(texts, spans)]
        columns = [pa.array(c, t) for c, t in zip(zip(*results), (pa.int64(), pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    marked = rows.join(repeated_windows(rows, window), _ROW, "left")
    return marked.select("doc_id", cut("text", "spans").alias("kept")).select("doc_id", "kept.*")
