"""Benchmark passages in training texts, found by the q-gram lemma.

Long passages are cut into overlapping segments, so that a text which copies
only a part of one is found too. A copy of a segment of ``n`` characters with
``k`` edits shares at least ``n + 1 - q (k + 1)`` of its q-grams, and they lie
on nearly the same diagonal (place in the text minus place in the segment).
So shared q-grams are counted in overlapping bands of diagonals; only bands
that reach the bound are aligned, and only within the band. The bound allows
for scattered edits. Edits next to each other, as in a replaced word, cost
fewer q-grams, so more of them are accepted. The
shorter a passage, the shorter the q-grams that the bound needs: under
``SHORT`` characters it is cut into one part more than it may have edits, one
of which a copy must hold unchanged. Such a passage must stand between word
borders.

The benchmark is searched in blocks of bounded size. Each block has a pass of
its own over the texts, so no task holds more than one of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.ngrams import code_points, ngram_codes
from ledgerspark.session import use_shared_checkpoint_dir

Q = 12
TABLE_BITS = 22
SHORT_TABLE_BITS = 16
SEGMENT = 80  # characters; longer passages are searched by segments of this length
STEP = 40  # from one segment to the next
MAX_EDITS = 0.05  # of the characters; so many are found wherever they stand
MAX_REPLACED = 0.15  # of the characters; so many are accepted, as in replaced words
SHORT = 40  # characters; below it segments share too few q-grams of length Q
BLOCK_CHARACTERS = 5_000_000
FOUND = "array<struct<item_id:long,edits:int>>"
# A letter or digit of a script that puts spaces between words (not Thai, Lao,
# Burmese, Khmer, Chinese or Japanese).
_LETTER = r"[^\W\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]"


def plain(text: str | None) -> str:
    """Lower case, with single spaces for all white space."""
    return " ".join((text or "").lower().split())


def has_words(text: str, passage: str) -> bool:
    """Whether ``text`` holds ``passage`` without cutting a word at its ends."""
    if passage not in text:
        return False
    before = f"(?<!{_LETTER})" if re.match(_LETTER, passage) else ""
    after = f"(?!{_LETTER})" if re.match(_LETTER, passage[-1]) else ""
    return re.search(before + re.escape(passage) + after, text) is not None


def _cuts_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and bool(re.match(_LETTER * 2, text[at - 1:at + 1]))


def unchanged_parts(passage: str, max_edits: float) -> list[tuple[int, str]]:
    """(start, part): a copy with the edits allowed holds one of them unchanged."""
    count = int(max_edits * len(passage)) + 1
    cuts = [len(passage) * i // count for i in range(count + 1)]
    return [(a, passage[a:b]) for a, b in zip(cuts, cuts[1:])]


def edits_between(a: str, b: str) -> int:
    """The edits that turn one short text into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def edits_of_short(text: str, passage: str, start: int, part: str, budget: int) -> int | None:
    """The fewest edits of ``passage`` wherever its ``part`` stands in the
    text, None if none of these places holds it as whole words."""
    if has_words(text, passage):
        return 0
    best, at = None, text.find(part) if budget else -1
    while at >= 0:
        for first in range(max(0, at - start - budget), at - start + budget + 1):
            for end in range(first + len(passage) - budget, min(len(text), first + len(passage) + budget) + 1):
                if not (_cuts_word(text, first) or _cuts_word(text, end)):
                    edits = edits_between(passage, text[first:end])
                    if edits <= budget and (best is None or edits < best):
                        best = edits
        at = text.find(part, at + 1)
    return best


def edits_within_band(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> int:
    """The fewest edits that turn ``passage`` into some part of ``text``,
    using diagonals ``low`` to ``low + width - 1`` only."""
    far = len(passage) + 1
    offsets = np.arange(width)
    padded = np.concatenate([np.zeros(max(0, -low), np.uint32), text[max(0, low):low + width + len(passage)]])
    padded = np.append(padded, np.zeros(max(0, width + len(passage) - len(padded)), np.uint32))
    row = np.zeros(width, np.int64)  # free start: column j of row i is text place low + i + j
    for i, letter in enumerate(passage):
        replaced = row + (padded[i:i + width] != letter)
        skipped = np.append(row[1:], far) + 1
        best = np.minimum(replaced, skipped)
        row = np.minimum.accumulate(best - offsets) + offsets
    return int(row.min())


def segment_starts(length: int) -> list[int]:
    """Where the segments of a passage start; the last one ends with it."""
    last = max(0, length - SEGMENT)
    return [*range(0, last, STEP), last]


class PassageIndex:
    """The q-grams of the segments of a block of passages (item_id, text), by code."""

    def __init__(self, passages: list[tuple[int | None, str]], max_edits: float):
        self.passages = passages
        segments = [(i, start, text[start:start + SEGMENT]) for i, (_, text) in enumerate(passages)
                    if len(text) >= SHORT for start in segment_starts(len(text))]
        self.owner = np.array([i for i, _, _ in segments], np.int32)
        self.start = np.array([start for _, start, _ in segments], np.int32)
        lengths = np.array([len(text) for _, _, text in segments], np.int32)
        self.bounds = np.maximum(1, lengths + 1 - Q * ((max_edits * lengths).astype(int) + 1))
        self.half = int(MAX_REPLACED * SEGMENT) + 1  # bands are two halves wide and overlap by one
        counts = lengths - Q + 1
        segment = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        place = np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in counts]])
        every = np.concatenate([np.zeros(0, np.uint32),
                                *[c for _, _, text in segments for _, _, c in ngram_codes(text, (Q,), 32)]])
        order = np.argsort(every, kind="stable")
        self.codes, self.segment, self.place = every[order], segment[order], place[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.codes >> np.uint32(32 - TABLE_BITS)] = True
        self.max_edits = max_edits
        self.short: dict[int, dict[int, list[tuple[int, int, str]]]] = defaultdict(lambda: defaultdict(list))
        for i, (_, text) in enumerate(passages):
            for start, part in unchanged_parts(text, max_edits) if len(text) < SHORT else ():
                n = min(len(part), Q)
                self.short[n][next(int(c[0]) for _, _, c in ngram_codes(part[:n], (n,), 32))].append((i, start, part))
        self.short = {n: dict(by_code) for n, by_code in self.short.items()}
        self.short_known = {n: np.zeros(1 << SHORT_TABLE_BITS, bool) for n in self.short}
        for n, by_code in self.short.items():
            self.short_known[n][np.array(list(by_code), np.uint32) >> np.uint32(32 - SHORT_TABLE_BITS)] = True

    def short_passages(self, text: str) -> dict[int, int]:
        """The edits of the short passages that the text holds, by passage number."""
        begun = set()
        for n, _, codes in ngram_codes(text, tuple(sorted(self.short)), 32) if self.short else ():
            likely = codes[self.short_known[n][codes >> np.uint32(32 - SHORT_TABLE_BITS)]]
            begun.update(i for code in np.unique(likely).tolist() for i in self.short[n].get(code, ()))
        found: dict[int, int] = {}
        for i, start, part in begun:
            passage = self.passages[i][1]
            edits = edits_of_short(text, passage, start, part, int(self.max_edits * len(passage)))
            if edits is not None:
                found[i] = min(edits, found.get(i, edits))
        return found

    def shared(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(segment number, diagonal) of every q-gram that text and segments share."""
        segments, diagonals = [], []
        for _, start, codes in ngram_codes(text, (Q,), 32):
            at = np.flatnonzero(self.known[codes >> np.uint32(32 - TABLE_BITS)])
            first = np.searchsorted(self.codes, codes[at], "left")
            counts = np.searchsorted(self.codes, codes[at], "right") - first
            entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            segments.append(self.segment[entry])
            diagonals.append(np.repeat(at + start, counts) - self.place[entry])
        return np.concatenate(segments), np.concatenate(diagonals)

    def edits_at(self, segment: int, low: int, text: str, letters: np.ndarray) -> int | None:
        """The edits of the passage whose segment lies in the band from
        diagonal ``low``: of the whole passage if the text holds it all,
        otherwise of the segment; None if the text holds neither."""
        passage, start = self.passages[self.owner[segment]][1], int(self.start[segment])
        if passage in text:
            return 0
        part = passage[start:start + SEGMENT]
        edits = edits_within_band(code_points(part), letters, low, 2 * self.half)
        if edits > int(MAX_REPLACED * len(part)):
            return None
        if len(part) < len(passage):
            budget = int(MAX_REPLACED * len(passage))
            whole = edits_within_band(code_points(passage), letters, low - start - budget, 2 * (self.half + budget))
            return whole if whole <= budget else edits
        return edits

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """(item_id, edits) of every passage that the text holds in full or in part."""
        found = self.short_passages(text) | self.long_passages(text)
        return sorted(((self.passages[i][0], e) for i, e in found.items()), key=lambda f: (f[0] is None, f[0] or 0, f[1]))

    def long_passages(self, text: str) -> dict[int, int]:
        """The edits of the passages found by their segments, by passage number."""
        if len(text) < Q:
            return {}
        segments, diagonals = self.shared(text)
        if not len(segments):
            return {}
        band = diagonals // self.half + (1 << 31)  # not negative, so that both numbers fit in one
        region = (segments.astype(np.int64) << 32) + band
        regions, counts = np.unique(np.concatenate([region, region - 1]), return_counts=True)
        likely = np.flatnonzero(counts >= self.bounds[regions >> 32])
        found: dict[int, int] = {}
        letters = code_points(text) if len(likely) else None
        for r in likely[np.argsort(-counts[likely], kind="stable")]:
            segment, low = int(regions[r] >> 32), (int(regions[r] & 0xFFFFFFFF) - (1 << 31)) * self.half
            owner = int(self.owner[segment])
            if owner not in found and (edits := self.edits_at(segment, low, text, letters)) is not None:
                found[owner] = edits
        return found


def passage_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct passages (item_id, text), read in blocks of bounded size.

    Texts that share an id, or have none, are passages of their own. Only
    empty ones are left out.
    """
    usable = benchmark.where(F.length("text") > 0).select("item_id", "text")
    characters = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // block_characters)
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        if kept := [(i, p) for i, p in dict.fromkeys((r["item_id"], plain(r["text"])) for r in rows) if p]:
            yield kept


def _search(passages: list[tuple[int | None, str]], max_edits: float) -> Callable[[Column], Column]:
    index = SparkContext.getOrCreate().broadcast(PassageIndex(passages, max_edits))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": i, "edits": e} for i, e in index.value.find(plain(t.as_py()))] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return find


def _searches(benchmark: DataFrame, max_edits: float, block_characters: int) -> Iterator[Callable[[Column], Column]]:
    """For each block of the benchmark, the search for its passages in a text column."""
    for passages in passage_blocks(benchmark, block_characters):
        yield _search(passages, max_edits)


def passages_found(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
                   block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """A row (doc_id, item_id, edits) for each ``benchmark`` passage (item_id,
    text) in each text of ``docs`` (doc_id, text).

    A passage counts if the text has all of it or a segment of it. Where only
    a part was copied, ``edits`` are those within the segment that agrees most.
    Passages under ``SHORT`` characters must be there in full, as whole words;
    so a benchmark item of one common word is found in many texts. Case and
    the kind of white space do not count as edits. Texts are read in full,
    however long. Null and empty texts hold nothing, and an empty table on
    either side gives an empty result.
    """
    finds = [docs.select("doc_id", F.explode(search(F.col("text"))).alias("f")).select("doc_id", "f.*")
             for search in _searches(benchmark, max_edits, block_characters)]
    nothing = docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("edits")).limit(0)
    return reduce(DataFrame.unionByName, finds) if finds else nothing


def without_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
                     block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of ``benchmark``.

    What is left after one block is stored before the next one is searched.
    """
    use_shared_checkpoint_dir(docs.sparkSession)
    for n, search in enumerate(_searches(benchmark, max_edits, block_characters)):
        docs = (docs.checkpoint() if n else docs).where(F.size(search(F.col("text"))) == 0)
    return docs
