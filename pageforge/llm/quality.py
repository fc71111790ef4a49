"""Quality scores from learned subword embeddings.

Every word and every run of four bytes of a text is hashed to a learned
vector; the average vector of a document goes through a softmax layer.  The
model is trained by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.textbytes import SpanHasher, text_slices, words

WORD_BUCKETS = 1 << 16
GRAM_BUCKETS = 1 << 17


def _feature_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed words and four-byte runs, with their bounds per text."""
    for _, _, data, offsets in text_slices(texts):
        starts, ends, counts = words(data, offsets)
        word_ids = (SpanHasher(data).hash(starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int32)
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
        n = len(data)
        grams = padded[:n] | padded[1 : n + 1] << np.uint32(8) | padded[2 : n + 2] << np.uint32(16) | padded[3:] << np.uint32(24)
        gram_ids = (grams * np.uint32(2654435761) >> np.uint32(32 - 17)).astype(np.int32) + WORD_BUCKETS
        yield word_ids, np.append(0, np.cumsum(counts)), gram_ids, offsets


@dataclass(frozen=True)
class QualityModel:
    """Evidence per feature for a good document, and the evidence without any text."""

    evidence: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.empty(0)]
        for word_ids, word_bounds, gram_ids, gram_bounds in _feature_runs(texts):
            total = np.zeros(len(gram_bounds) - 1)
            for ids, bounds in ((word_ids, word_bounds), (gram_ids, gram_bounds)):
                sums = np.append(0.0, np.cumsum(self.evidence[ids], dtype=np.float64))
                total += sums[bounds[1:]] - sums[bounds[:-1]]
            features = np.maximum(np.diff(word_bounds) + np.diff(gram_bounds), 1)
            out.append(1 / (1 + np.exp(-(total / features + self.bias))))
        return np.concatenate(out)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts = [], []
        for word_ids, word_bounds, gram_ids, gram_bounds in _feature_runs(batch.column(1)):
            for i in range(len(gram_bounds) - 1):
                own = [word_ids[word_bounds[i] : word_bounds[i + 1]], gram_ids[gram_bounds[i] : gram_bounds[i + 1]]]
                found, times = np.unique(np.concatenate(own), return_counts=True)
                ids.append(found)
                counts.append(times.astype(np.int32))
        columns = [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["good", "ids", "counts"])


def fit_vectors(samples: pd.DataFrame, width: int = 8, epochs: int = 8, rate: float = 1.0, seed: int = 0) -> QualityModel:
    """Train the vectors and the softmax layer on rows of ``good``, ``ids``, ``counts``."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (WORD_BUCKETS + GRAM_BUCKETS, width))
    output, bias = np.zeros((2, width)), np.zeros(2)
    good = samples["good"].to_numpy().astype(int)
    bags = [(np.asarray(i), np.asarray(c) / max(1, np.sum(c))) for i, c in zip(samples["ids"], samples["counts"])]
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            ids, share = bags[k]
            now = rate * (1 - step / steps)
            hidden = share @ vectors[ids]
            chance = np.exp(logits := output @ hidden + bias - np.max(output @ hidden + bias))
            error = chance / chance.sum() - np.eye(2)[good[k]]
            # Features share one document's error, so a step moves each by its share of the average.
            vectors[ids] -= now * 20 * np.outer(share, error @ output)
            output -= now * np.outer(error, hidden)
            bias -= now * 0.1 * error
            step += 1
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> QualityModel:
    """Fit the classifier on at most ``most_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; rows without
    either are left out, repeated ones count once).  The sample is the same on
    every run and is fitted in one task; only the model reaches the driver.
    Without any labelled text every document scores 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
        .select(F.col("doc_id").alias("labelled_id"), F.col("good").cast("int"))
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # The sample has at most ``most_rows`` ids, which bounds the broadcast.
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("good", "text", "doc_id")
    counted = sample.select("good", "text").mapInArrow(_count_features, "good int, ids array<int>, counts array<int>")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        order = rows["ids"].map(lambda x: (len(x), int(np.sum(x)))).argsort(kind="stable")
        model = fit_vectors(rows.iloc[order].reset_index(drop=True))
        return pd.DataFrame({"evidence": [model.evidence.tobytes()], "bias": [model.bias]})

    fitted = counted.groupBy().applyInPandas(fit, "evidence binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(WORD_BUCKETS + GRAM_BUCKETS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["evidence"], np.float32), fitted["bias"])


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """All columns of ``docs`` and the chance that a document is good, from its whole text.

    Nulls and empty texts get the score of a document without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn(score, chance(F.col("text").cast("string")))
