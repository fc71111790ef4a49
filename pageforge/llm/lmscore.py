"""Score documents by the cross-entropy difference of two n-gram models.

A target and a background model of word pairs share one vocabulary (words are
hashed to 65,536 classes), the same smoothing and the same size (background
counts are scaled to the target's).  A document's score is the mean difference
of its per-word losses: above zero, the target model predicts it better.

Pairs are hashed into a table of fixed size, which is counted over the whole
corpus and then sent to every task, so each text is scored where it is read.
Pairs that share a slot share their counts, in both models alike; a larger
table keeps more of them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.textbytes import SpanHasher, mix, text_slices, words

CLASSES = 1 << 16
SLOTS = 1 << 21


def _pairs(data: np.ndarray, offsets: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the class of the one before it (0 at the start of a text) and the slot of both; words per text."""
    starts, ends, counts = words(data, offsets)
    word = (SpanHasher(data, fold_case=True).hash(starts, ends) % np.uint64(CLASSES - 1)).astype(np.uint32) + np.uint32(1)
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    slot = mix((before.astype(np.uint64) << np.uint64(16)) | word) % np.uint64(slots)
    return before, slot.astype(np.int64), counts


def _counts(texts: DataFrame, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each class comes before a word, and how often each slot is hit, per model (row 1: target)."""
    size = CLASSES + slots

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            wanted = np.asarray(batch.column(1).cast(pa.int8())).astype(bool)
            for first, last, data, offsets in text_slices(batch.column(0)):
                before, slot, counts = _pairs(data, offsets, slots)
                of_target = np.repeat(wanted[first:last], counts)
                for model in (0, 1):
                    own = of_target == model
                    total[model, :CLASSES] += np.bincount(before[own], minlength=CLASSES)
                    np.add.at(total[model], CLASSES + slot[own], 1)
        used = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "times"])

    # Two numbers per class and slot reach the driver at most.
    sums = texts.mapInArrow(count, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(2 * size)
    out[sums["place"].to_numpy()] = sums["times"].to_numpy()
    return out.reshape(2, size)[:, :CLASSES], out.reshape(2, size)[:, CLASSES:]


def score_like_target(docs: DataFrame, target: DataFrame, smoothing: float = 0.01, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` of every row of ``docs``.

    ``target`` has the ``text`` of the wanted kind; the background is all of
    ``docs``.  Texts without words score 0, as all do without a target.
    """
    text = F.col("text").cast("string").alias("text")
    texts = docs.select(text, F.lit(False).alias("wanted")).union(target.select(text, F.lit(True)))
    contexts, pairs = _counts(texts, slots)
    scale = contexts[1].sum() / max(1.0, contexts[0].sum())

    def losses(counts: np.ndarray, classes: int, model: int) -> np.ndarray:
        return -np.log(counts[model] * (1.0 if model else scale) + smoothing * classes).astype(np.float32)

    # The loss of a word is the difference of two logarithms: one of its pair, one of the word before.
    of_pair = losses(pairs, 1, 0) - losses(pairs, 1, 1)
    of_context = losses(contexts, CLASSES, 1) - losses(contexts, CLASSES, 0)
    if not contexts[1].any():
        of_pair, of_context = np.zeros_like(of_pair), np.zeros_like(of_context)
    shared = docs.sparkSession.sparkContext.broadcast((of_pair, of_context))

    def score(texts: pd.Series) -> pd.DataFrame:
        of_pair, of_context = shared.value
        sizes, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for _, _, data, offsets in text_slices(pa.array(texts, pa.string(), from_pandas=True)):
            before, slot, counts = _pairs(data, offsets, slots)
            sums = np.append(0.0, np.cumsum(of_pair[slot] + of_context[before], dtype=np.float64))
            ends = np.cumsum(counts)
            sizes.append(counts)
            scores.append((sums[ends] - sums[ends - counts]) / np.maximum(counts, 1))
        return pd.DataFrame({"n_words": np.concatenate(sizes), "score": np.concatenate(scores)})

    scored = docs.select("doc_id", F.pandas_udf(score, "n_words long, score double")(text).alias("found"))
    return scored.select("doc_id", "found.n_words", "found.score")
