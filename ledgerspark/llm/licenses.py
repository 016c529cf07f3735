"""License scan with a positional index of rare words.

Notices of known licenses are indexed by the word of their key phrase that is
rarest among all files (highest inverse document frequency), with its place in
the notice. A file is walked once: each of its words with postings says where
notices would start. There the key phrase must stand in full; then the other
words are compared position by position, and the license is reported if enough
of the notice's weight agrees.

Everything here is DataFrame expressions, evaluated inside the scan.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # all ASCII but letters and digits

# Phrases that name a license wherever they stand.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_GNU_HEADER = "you can redistribute it and or modify it under the terms of the "
_LATER = " of the license or at your option any later version"


def _gnu(name: str, version: str, date: str) -> list[tuple[str, str]]:
    """The file headers and the title of a GNU license."""
    published = f"{name} as published by the free software foundation"
    return [(f"licensed under the {name} version {version}", f"{name} version {version}"),
            (f"{_GNU_HEADER}{published} either version {version}{_LATER}", f"{published} either version {version} of"),
            (f"{_GNU_HEADER}{published} version {version} of the license", f"{published} version {version} of"),
            (f"{_GNU_HEADER}{name} version {version} as published by the free software foundation", f"{name} version {version} as published"),
            (f"{name} version {version} {date}", f"{name} version {version} {date}")]


def _creative_commons(terms: str, name: str) -> list[tuple[str, str]]:
    return [(f"licensed under cc {terms} 4 0", f"cc {terms} 4 0"),
            (f"licensed under a creative commons {name} 4 0 international license", f"creative commons {name} 4 0 international")]


# License: its usual notices, headers and opening words, each with the phrase
# that must be there in full.
NOTICES = {
    "0bsd": [("distribute this software for any purpose with or without fee is hereby granted the software is provided as is",
              "with or without fee is hereby granted the software is provided")],
    "agpl-3.0": _gnu("gnu affero general public license", "3", "19 november 2007"),
    "apache-2.0": [("licensed under the apache license version 2 0", "apache license version 2 0"),
                   ("licenses this file to you under the apache license version 2 0", "apache license version 2 0"),
                   ("apache license version 2 0 january 2004", "apache license version 2 0 january 2004")],
    "bsd": [("redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
            ("governed by a bsd style license that can be found in the license file", "bsd style license")],
    "bsl-1.0": [("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
                 "to any person or organization obtaining a copy of the software"),
                ("distributed under the boost software license version 1 0", "boost software license version 1 0")],
    "cc-by-4.0": _creative_commons("by", "attribution"),
    "cc-by-nc-4.0": _creative_commons("by nc", "attribution noncommercial"),
    "cc-by-nc-nd-4.0": _creative_commons("by nc nd", "attribution noncommercial noderivatives"),
    "cc-by-nc-sa-4.0": _creative_commons("by nc sa", "attribution noncommercial sharealike"),
    "cc-by-nd-4.0": _creative_commons("by nd", "attribution noderivatives"),
    "cc-by-sa-4.0": _creative_commons("by sa", "attribution sharealike"),
    "cc0-1.0": [("cc0 1 0 universal", "cc0 1 0 universal")],
    "epl-1.0": [("made available under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
                ("eclipse public license v 1 0", "eclipse public license v 1 0")],
    "epl-2.0": [("made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
                ("made available under the terms of the eclipse public license v2 0", "eclipse public license v2 0"),
                ("eclipse public license v 2 0", "eclipse public license v 2 0")],
    "gpl-2.0": _gnu("gnu general public license", "2", "june 1991"),
    "gpl-3.0": _gnu("gnu general public license", "3", "29 june 2007"),
    "isc": [("distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice "
             "and this permission notice appear in all copies", "with or without fee is hereby granted provided that the above copyright notice")],
    "lgpl-2.0": _gnu("gnu library general public license", "2", "june 1991"),
    "lgpl-2.1": _gnu("gnu lesser general public license", "2 1", "february 1999"),
    "lgpl-3.0": _gnu("gnu lesser general public license", "3", "29 june 2007"),
    "mit": [("permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge")],
    "mpl-2.0": [("subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
                ("mozilla public license version 2 0", "mozilla public license version 2 0")],
    "unlicense": [("this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain")],
    "zlib": [("in no event will the authors be held liable for any damages arising from the use of this software",
              "will the authors be held liable for any damages arising from the use of this software")],
}
for _label, _notices in NOTICES.items():  # the machine-readable header of source files
    _identifier = "spdx license identifier " + " ".join(_label.replace(".", "-").split("-"))
    _notices.append((_identifier, _identifier))
MIN_SCORE = 0.7


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters; only A-Z change case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_lower = F.when(text.rlike("[A-Z]"), F.translate(text, capitals, capitals.lower())).otherwise(text)
    return F.array_remove(F.split(ascii_lower, _SEPARATORS), "")


def _places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other (from 0)."""
    first, *rest = phrase.split()
    at = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    return F.filter(at, lambda i: F.slice(words, i + 2, len(rest)) == F.lit(rest))


def word_weights(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every notice word over all files, given
    as arrays ``words``. The result has one entry for each notice word."""
    vocabulary = sorted({w for notices in NOTICES.values() for notice, _ in notices for w in notice.split()})
    counted = (words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
               .groupBy("word").count())
    files = {row["word"]: row["count"] for row in counted.collect()}
    total = words.count()
    return {w: math.log((total + 1) / (files.get(w, 0) + 0.5)) for w in vocabulary}


class _Notice(NamedTuple):
    """A notice as a row of the index: its words with their share of its
    weight, and the key phrase with its place among them."""

    label: str
    words: list[str]
    shares: list[float]
    phrase: list[str]
    phrase_at: int


_NOTICE_TYPE = "struct<label:string,words:array<string>,shares:array<double>,phrase:array<string>,phrase_at:int>"
_POSTING_TYPE = "struct<word:string,notice:int,place:int>"


def posting_index(weights: dict[str, float]) -> tuple[list[_Notice], list[tuple[str, int, int]]]:
    """All notices, and the postings (word, notice, place) of their rare words.

    A notice is posted under the rarest word of its key phrase. A find must
    have the whole phrase, so none can be missed by that word.
    """
    notices, postings = [], []
    for label, of_label in NOTICES.items():
        for notice, phrase in of_label:
            words, key = notice.split(), phrase.split()
            total = sum(weights[w] for w in words)
            at = len(notice[:notice.index(phrase)].split())
            rarest = max(key, key=lambda w: (weights[w], w))
            postings.append((rarest, len(notices), at + key.index(rarest)))
            notices.append(_Notice(label, words, [weights[w] / total for w in words], key, at))
    return notices, postings


def _constant(rows: list, kind: str) -> Column:
    """``rows`` as one literal array, so that the plan does not grow with them."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<{kind}>")


def _finds(words: Column, weights: dict[str, float]) -> Column:
    """(label, score) of every place where a notice's key phrase stands in
    full: the share of the notice's weight found in line with it."""
    notices, postings = posting_index(weights)
    index = _constant([n._asdict() for n in notices], _NOTICE_TYPE)
    posted = _constant([dict(zip(("word", "notice", "place"), p)) for p in postings], _POSTING_TYPE)
    rare = F.lit(sorted({word for word, _, _ in postings}))

    def starts(word: Column, at: Column) -> Column:
        """Where the notices posted under ``word`` would start."""
        return F.transform(F.filter(posted, lambda p: p.word == word),
                           lambda p: F.struct(F.get(index, p.notice).alias("notice"), (at - p.place).alias("start")))

    def complete(find: Column) -> Column:
        at = find.start + find.notice.phrase_at
        return (at >= 0) & (F.slice(words, F.greatest(at + 1, F.lit(1)), F.size(find.notice.phrase)) == find.notice.phrase)

    def score(find: Column) -> Column:
        agreed = F.transform(find.notice.words, lambda w, i: F.when(F.get(words, find.start + i) == w, F.get(find.notice.shares, i)).otherwise(0.0))
        return F.least(F.aggregate(agreed, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))

    places = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("at")))),
                      lambda place: place.isNotNull())
    found = F.filter(F.flatten(F.transform(places, lambda place: starts(place.word, place.at))), complete)
    scored = F.transform(found, lambda find: F.struct(find.notice.label.alias("label"), score(find).alias("score")))
    return F.when(F.arrays_overlap(words, rare), scored).otherwise(F.array().cast("array<struct<label:string,score:double>>"))


def scan(docs: DataFrame) -> DataFrame:
    """Licenses named in every text of ``docs`` (doc_id, text).

    One row per document: ``n_words``, ``places`` (label, word number) of the
    known phrases, ``notices`` (label, score) found by the index. Texts that
    are null or empty have no words and no finds; long ones are read in full.
    An empty table gives an empty result.
    """
    worded = docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    weights = word_weights(worded)
    words = F.col("words")
    placed = F.flatten(F.array(*[_labelled(words, label, phrase) for label, phrase in PHRASES.items()]))
    names_one = F.arrays_overlap(words, F.lit(sorted({p.split()[0] for p in PHRASES.values()})))
    found = worded.select("doc_id", F.size(words).cast("long").alias("n_words"),
                          F.when(names_one, placed).otherwise(F.array().cast("array<struct<label:string,at:int>>")).alias("places"),
                          F.filter(_finds(words, weights), lambda n: n.score >= MIN_SCORE).alias("finds"))

    def best(label: Column) -> Column:
        return F.array_max(F.transform(F.filter("finds", lambda n: n.label == label), lambda n: n.score))

    labels = F.array_sort(F.array_distinct(F.col("finds.label")))
    return found.select("doc_id", "n_words", "places", F.transform(labels, lambda l: F.struct(l.alias("label"), best(l).alias("score"))).alias("notices"))


def _labelled(words: Column, label: str, phrase: str) -> Column:
    return F.transform(_places(words, phrase), lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))
