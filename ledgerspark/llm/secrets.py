"""Secret scan: known credential shapes, and strings that tokenize badly.

Three patterns find assigned passwords, access keys and long hexadecimal
runs. Beyond them, a string is taken for random when a tokenizer vocabulary
made from natural text needs many tokens for it: such vocabularies hold
common letter runs, so ordinary words give several characters per token and
random strings hardly more than one. Digests of known lengths, UUIDs and
numbers are left out of that test; identifiers and paths are judged by the
letters between their separators.
"""

from __future__ import annotations

import base64
import functools
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_STRING = 20
_LONG_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST_STRING},}}")
# Strings with a known, harmless meaning: digests (MD5 to SHA-512), UUIDs and numbers.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|"
                    r"[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")
# The shape of identifiers and paths: parts of letters only or digits only.
_PARTED = re.compile(r"[/_=-]*(?:[A-Za-z]+|[0-9]+)(?:[/_=-]+(?:[A-Za-z]+|[0-9]+))+[/_=-]*")
_LETTERS = re.compile(r"[A-Za-z]{2,}")
# How a byte-level vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CHARS_PER_TOKEN = 1.7  # random strings stay below, words above


@functools.cache
def vocabulary(path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, vocabulary_path: str) -> bool:
    """Whether a string takes too many tokens to consist of words."""
    if _KNOWN.fullmatch(string):
        return False
    parts = _LETTERS.findall(string) if _PARTED.fullmatch(string) else [string]
    # Vocabularies hold few words in capitals: those are judged in lower case.
    parts = [p.lower() if p.isupper() and p.isalpha() else p for p in parts]
    tokens = sum(len(vocabulary(vocabulary_path).encode_ordinary(p)) for p in parts)
    return sum(map(len, parts)) < MAX_CHARS_PER_TOKEN * tokens


def spans_of(text: str, vocabulary_path: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every secret, in order."""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    covered: list[list[int]] = []  # ascending and apart, so that one pass over the text is enough
    for start, _, end in sorted(known):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])
    found, at = [], 0
    for m in _LONG_STRING.finditer(text):
        start = m.start()
        while start < m.end():  # judge what the patterns leave of the string
            while at < len(covered) and covered[at][1] <= start:
                at += 1
            cut, resume = covered[at] if at < len(covered) and covered[at][0] < m.end() else (m.end(), m.end())
            if cut - start >= SHORTEST_STRING and is_random(text[start:cut], vocabulary_path):
                found.append((start, 3, cut))
            start = resume
    return sorted(known + found)


def secret_spans(text: Column, vocabulary_path: str) -> Column:
    """All secrets of a text as an array of (kind, start, end).

    Positions are code points, ``end`` exclusive; the order is by start, then
    by kind as in ``KINDS``. Spans of different kinds may overlap, except that
    a random string is reported only where no pattern matched. Null and empty
    texts give an empty array.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans_of(t.as_py() or "", vocabulary_path)]
                for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def redacted(text: Column, vocabulary_path: str, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark`` (overlaps once); null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without(t, spans_of(t, vocabulary_path), mark)
                         for t in (t.as_py() for t in texts)], pa.string())

    return clean(text)


def without(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]
