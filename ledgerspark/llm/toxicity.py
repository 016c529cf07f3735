"""Toxicity score: a linear classifier over character n-grams.

Every n-gram counts once per text. Its feature value is its naive Bayes
log-count ratio (how much commoner it is in toxic than in clean training
texts), and a logistic regression is fitted on top. Training uses a bounded
sample of labelled texts; scoring reads every text as a whole and runs inside
the scan, without a shuffle.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.ngrams import ngram_codes
from ledgerspark.session import use_shared_checkpoint_dir

LENGTHS = (3, 4, 5, 6)
BITS = 20
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by n-gram code (log-count ratio times fitted weight; 0 for
    n-grams left out) and the intercept."""

    weights: np.ndarray
    intercept: float

    @functools.cached_property
    def weighted(self) -> np.ndarray:
        """Which codes have a weight."""
        return self.weights != 0

    def score(self, text: str | None) -> float:
        found = codes_of(text, self.weighted)
        z = self.intercept + float(self.weights[found].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def codes_of(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-gram codes of a text (lower case, a space at both ends)."""
    parts = []
    for _, _, codes in ngram_codes(f" {(text or '').lower()} ", LENGTHS, BITS):
        parts.append(np.unique(codes if wanted is None else codes[wanted[codes]]))
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint32)


def _fitted(values: np.ndarray, features: np.ndarray, rows: np.ndarray, labels: np.ndarray,
            penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse entries, by accelerated gradient descent."""
    n, width = len(labels), int(features.max()) + 1
    norm = np.bincount(rows, values**2, n).max() + 1
    w, last = np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = last[-1] = np.log((labels.sum() + 1) / (n - labels.sum() + 1))
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - last)
        z = np.bincount(rows, values * ahead[features], n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - labels
        slope = np.append(np.bincount(features, values * error[rows], width) + penalty * ahead[:-1], error.sum())
        last, w = w, ahead - slope / (0.25 * norm * n ** 0.5 + penalty)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000, max_features: int = 4_000,
          min_texts: int = 4, penalty: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_texts`` labels are used, those whose hashed ids come first,
    each with one text: of texts that share an id, the one whose digest comes
    first.
    The ``max_features`` n-grams with the strongest evidence are kept, among
    those in at least ``min_texts`` texts. Labels other than 0 and 1 are
    ignored. With no usable rows, or one class only, every text gets the
    smoothed share of toxic rows as its score.
    """

    @F.arrow_udf("array<int>")
    def ngrams(texts: pa.Array) -> pa.Array:
        return pa.array([codes_of(t).astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

    use_shared_checkpoint_dir(docs.sparkSession)
    sample = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    # The sample is sent to the documents: its size is bounded, theirs is not.
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
             .agg(F.min(F.struct(F.md5("text"), "text")).alias("chosen")))
    found = texts.select("toxic", ngrams("chosen.text").alias("codes")).checkpoint()
    n_toxic, n_clean = found.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    blank = ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((n_toxic + 1) / (n_clean + 1))))
    if not n_toxic or not n_clean:
        return blank
    toxic_texts, clean_texts = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ratio = F.log((toxic_texts + 1) / (n_toxic + 2)) - F.log((clean_texts + 1) / (n_clean + 2))
    strongest = (found.select("toxic", F.explode("codes").alias("code")).groupBy("code")
                 .agg(ratio.alias("ratio"), F.count(F.lit(1)).alias("texts"))
                 .where(F.col("texts") >= min_texts)
                 .orderBy((F.abs("ratio") * F.sqrt("texts")).desc(), "code").limit(max_features).toPandas())
    if strongest.empty:
        return blank
    codes = np.sort(strongest["code"].to_numpy())
    ratios = strongest.set_index("code")["ratio"].loc[codes].to_numpy()
    kept = found.select("toxic", F.array_intersect("codes", F.lit(codes.tolist())).alias("codes")).toPandas()
    sizes = kept["codes"].map(len).to_numpy()
    if not sizes.sum():
        return blank
    features = np.searchsorted(codes, np.concatenate(kept["codes"].to_list()))
    rows = np.repeat(np.arange(len(kept)), sizes)
    fitted, intercept = _fitted(ratios[features], features, rows, kept["toxic"].to_numpy(float), penalty, steps)
    weights = np.zeros(1 << BITS, np.float32)
    weights[codes[:len(fitted)]] = fitted * ratios[:len(fitted)]
    return ToxicityModel(weights, intercept)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score (0 to 1, higher: more likely toxic) of a text column.

    Null and empty texts get the score of a text without known n-grams.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
