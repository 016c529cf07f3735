"""A training corpus from raw documents, in five stages.

Toxic texts, near copies and texts with benchmark passages are dropped,
secrets are masked, and what remains is packed into training sequences. Each
stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
stores and reads again before the next stage, so no stage computes its
predecessors twice. A run with a folder of its own can be stopped and started
again: it goes on after its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, jobs, packing, secrets, simhash, toxicity
from ledgerspark.session import new_run_path
from ledgerspark.sources.store import PublishedTable
from ledgerspark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the classifier, trained on the folder's labels, takes for toxic."""
    model = jobs.toxicity_model(spark, folder)
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; no document is dropped."""
    masked = secrets.redacted(F.col("text"), jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and place their pieces in training sequences."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mask_secrets", mask_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; returns the pieces of the last one.

    ``out`` is the shared folder that keeps the result of each stage. Stages
    that it holds already are not run again; without it, all are.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = out or new_run_path(spark, "corpus")
    for name, stage in STAGES:
        stored = PublishedTable(spark, f"{out}/{name}")
        if stored.current() is None:
            stored.publish(stage(spark, docs, folder))
        docs = stored.read()
    return docs
