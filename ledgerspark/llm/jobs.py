"""Corpus jobs: each reads the tables of a folder and returns its result.

``folder`` holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding) as Parquet. Tokenizer files are
found through the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from secrets import token_hex

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (clusters, decontamination, licenses, merkle, minhash, packing, pseudonyms, quality, secrets,
                             shards, simhash, substrings, toxicity)
from ledgerspark.sources.tables import table_path

N_SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every document."""
    groups = simhash.near_copies(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = _table(spark, folder, "documents").select(
        "doc_id", secrets.secret_spans(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("found"))
    by_pattern = F.filter("found", lambda s: s.kind != "random")
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_span_list(by_pattern), 256).alias("base_sha256"),
                        _span_list(F.col("found")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and the verdict at the usual threshold."""
    model = toxicity_model(spark, folder)
    scored = _table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shards.assign_shards(rows, ["doc_id", "text_crc32", "size"], N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its number of edits."""
    return decontamination.passages_found(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every document and whether it passes the quality rules."""
    judged = quality.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key is the session setting ``spark.ledgerspark.pseudonym.key``. Without
    it each call draws a new one and forgets it: pseudonyms then link the
    documents of this result only, and nobody can reverse them.
    """
    key = spark.conf.get("spark.ledgerspark.pseudonym.key", None) or token_hex(32)
    return pseudonyms.pseudonymized(_table(spark, folder, "documents"), key)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan(_table(spark, folder, "documents"))
    at, named = F.transform("places", lambda p: p.at.cast("long")), F.transform("places", lambda p: p.label)
    labels = F.concat(named, F.transform("notices", lambda n: n.label))
    score = F.array_max(F.transform("notices", lambda n: n.score))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
                        joined(named).alias("base_labels"), joined(labels).alias("labels"),
                        F.coalesce(score, F.lit(0.0)).alias("score"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and a digest of what is left once
    sequences of 35 words that stand elsewhere too are removed."""
    left = substrings.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents by language, and whether each document
    still leads to its root. One in seven has been tampered with on purpose:
    its ``n_chars`` is one too high."""
    docs = _table(spark, folder, "documents")
    n_chars = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digests = [merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")]) for n in (F.col("n_chars"), n_chars)]
    manifest = merkle.build(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"),
                                        digests[0].alias("digest"), digests[1].alias("current")))

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    root = F.lit(manifest.root.hex() if manifest.root else None)
    proof = F.sha2(F.array_join(F.transform("siblings", text), ""), 256)
    return merkle.climbed(manifest).select(
        F.col("key").alias("doc_id"), text(F.col("digest")).alias("leaf"), text(F.col("subroot")).alias("subroot"), root.alias("root"),
        proof.alias("proof_sha256"), text(F.col("folded")).alias("folded_root"), (text(F.col("folded")) == root).alias("verified"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by shared word shingles."""
    groups = minhash.near_copies(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and how
    tight the clusters are."""
    vectors = clusters.integer_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    start = clusters.starting_vectors(vectors, "vec_id")
    if not len(start):
        start = np.zeros((1, 64), np.int64)  # no vectors: the result is empty whatever the centroid
    centroids = clusters.centroids_of(vectors, start)
    placed = vectors.select("vec_id", clusters.assigned(F.col("components"), centroids).alias("place")).select("vec_id", "place.*")
    # One row for each centroid.
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.lit([inertia.get(k, 0) for k in range(len(centroids))]).cast("array<long>")
    return placed.select("vec_id", "cluster", "distance", F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"))
