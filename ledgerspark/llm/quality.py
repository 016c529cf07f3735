"""Quality rules whose cutoffs come with a guarantee on good texts.

A rule rejects a text when a measure (say, the share of symbols) exceeds a
cutoff. How many good texts a cutoff rejects is counted on labelled texts, in
each stratum (a language) by itself. The exact binomial test then says
whether the true rate can be above the allowed risk; the strictest cutoff
that passes is used. The risk is divided among the measures and the error
probability among all tests, so that with the stated confidence no stratum
loses more than ``max_rejected`` of its good texts.

Everything here is DataFrame expressions, evaluated inside the scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import use_shared_checkpoint_dir

WINDOW_WORDS = 8
_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"

# Cutoffs tried for each measure, from the loosest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
    "capital_share": (0.9, 0.7, 0.5, 0.3, 0.2),
    "repeat_share": (0.25, 0.2, 0.15, 0.1, 0.05),
    "dup_line_share": (0.8, 0.6, 0.4, 0.3, 0.2),
    "word_length": (30.0, 20.0, 15.0, 12.0, 10.0),
}


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice: ``windows`` holds (hash,
    place) sorted by hash, so equal ones are neighbours."""
    twins = F.zip_with(windows, F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))),
                       lambda a, b: F.when(a.hash == b.hash, F.array(a.place, b.place)).otherwise(F.array().cast("array<int>")))
    places = F.array_sort(F.array_distinct(F.flatten(twins)))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (at + WINDOW_WORDS).alias("end"),
        (done.words + WINDOW_WORDS - F.greatest(done.end - at, F.lit(0))).alias("words")), lambda done: done.words)


def measured(docs: DataFrame) -> DataFrame:
    """Counts for every text of ``docs`` (doc_id, text, lang); null counts as empty.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals`` (A-Z), ``n_lines`` (with a word), ``n_dup_lines`` (equal to
    an earlier one) and ``n_repeat_words`` (in eight-word windows that occur
    twice or more). Repeats are found by 64-bit hashes of the windows.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", "lang", F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long").alias("n_capitals"))
    n_words = F.size("words")
    hashes = F.transform(F.sequence(F.lit(1), n_words - (WINDOW_WORDS - 1)),
                         lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)))
    windowed = counted.select(
        "doc_id", "lang", n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n_words > WINDOW_WORDS, hashes).alias("hashes"))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    return (windowed.withColumn("windows", F.when(repeats, F.array_sort(placed))).drop("hashes")
            .withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("windows")), F.lit(0).cast("long")))
            .drop("windows"))


def measures() -> dict[str, Column]:
    """The rule measures as expressions over the columns of ``measured``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term; 1 where k >= n p."""
    odds = p / (1 - p)
    first = n * math.log1p(-p)
    start = F.struct(first.cast("double").alias("log_term"), F.exp(first).alias("total"))

    def add(done: Column, i: Column) -> Column:
        log_term = done.log_term + F.log((n - i + 1) / i * odds)
        return F.struct(log_term.alias("log_term"), (done.total + F.exp(log_term)).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(terms, start, add, lambda done: done.total))


def safe_cutoffs(good: DataFrame, max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per ``lang``, a column for each measure with its cutoff; null where even
    the loosest one cannot be shown to be safe (too few labelled texts).

    ``good`` holds measured texts known to be good. Cutoffs of a measure are
    tested from the loosest on, which needs no further correction.
    """
    found = measures()
    rejected = [F.count_if(found[m] > c).alias(f"{m}_{i}") for m, cuts in CUTOFFS.items() for i, c in enumerate(cuts)]
    counts = good.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *rejected)
    counts = counts.crossJoin(F.broadcast(counts.agg(F.count(F.lit(1)).alias("strata"))))
    allowed = error / (F.col("strata") * len(CUTOFFS))

    def strictest(measure: str) -> Column:
        passed = [F.when(binomial_tail(F.col(f"{measure}_{i}"), F.col("n"), max_rejected / len(CUTOFFS)) <= allowed, F.lit(c))
                  for i, c in enumerate(CUTOFFS[measure])]
        return F.least(*passed).alias(measure)

    return counts.select(F.col("lang").alias("stratum"), *[strictest(m) for m in CUTOFFS])


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``measured`` with ``base_failed`` and ``kept`` per document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in
    repeated windows. ``kept``: not failed, and no measure above its cutoff.
    ``labels`` has (doc_id, quality); good texts have quality 1. Languages
    without enough good labelled texts are judged by the base rules alone, a
    null language is a stratum of its own.
    """
    use_shared_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measured(docs).withColumn("base_failed", failed).checkpoint()
    good_ids = labels.where("quality = 1").select("doc_id")
    cutoffs = safe_cutoffs(rows.where(~F.col("base_failed")).join(good_ids, "doc_id", "left_semi"))
    broken = reduce(lambda a, b: a | b, [F.coalesce(value > cutoffs[m], F.lit(False)) for m, value in measures().items()])
    return (rows.join(cutoffs, rows["lang"].eqNullSafe(cutoffs["stratum"]), "left")
            .withColumn("kept", ~F.col("base_failed") & ~broken).drop("stratum", *CUTOFFS))
