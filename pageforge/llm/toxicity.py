"""Score the toxicity of texts with a subsequence string kernel.

Two words are alike if they share letters in the same order, even with other
letters between them: the kernel sums over all shared runs of four letters
within six, and every skipped letter lowers the weight.  So ``idiot`` still
matches ``idxiot``, and what else stands inside a word (``id.iot``) or between
single letters (``i d i o t``) is no letter at all.

A support vector machine is trained in the space spanned by a few landmark
words (the Nystrom approximation).  As the kernel is a sum over subsequences,
the trained machine folds into one weight per subsequence, so the cost of
scoring does not depend on the number of landmarks.

Labels belong to documents, but few sentences of a toxic document are toxic.
A sentence is judged by its worst word; a toxic document passes its label to
its worst sentences, and every sentence of a clean one is clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.textbytes import ragged, text_slices

RUN, REACH, GAP = 4, 6, 0.7
CODES = 1 << (5 * RUN)
_PATTERNS = [((0, *rest), GAP ** (rest[-1] + 1 - RUN)) for rest in combinations(range(1, REACH), RUN - 1)]

# Symbols of bytes: 0 begins a word, 1 to 26 are letters in any case, 27 to 31 stand for characters beyond ASCII.
_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[0x80:0xC0] = 27 + np.arange(64) % 5
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class Words:
    """Words of many texts as symbols, each led by a 0; with the text and the sentence each is from."""

    symbols: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.symbols))

    def take(self, chosen: np.ndarray) -> Words:
        sizes = self.sizes[chosen]
        symbols = self.symbols[ragged(self.starts[chosen], sizes)]
        return Words(symbols, np.cumsum(sizes) - sizes, self.text[chosen], self.sentence[chosen])

    def codes(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Where a subsequence begins, its code and its weight, one pattern of gaps at a time."""
        symbols = np.append(self.symbols, np.zeros(REACH, np.uint8)).astype(np.uint32)
        room = np.repeat(self.starts + self.sizes, self.sizes) - np.arange(len(self.symbols))
        for pattern, weight in _PATTERNS:
            begins = np.flatnonzero(room > pattern[-1])
            code = symbols[begins]
            for step in pattern[1:]:
                code = code << np.uint32(5) | symbols[begins + step]
            yield begins, code, weight

    def norms(self) -> np.ndarray:
        """Length of every word's vector, if no subsequence repeats."""
        sizes = self.sizes
        squares = sum(np.maximum(0, sizes - pattern[-1]) * weight**2 for pattern, weight in _PATTERNS)
        return np.sqrt(np.maximum(1.0, squares))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum over the subsequences of every word."""
        total = np.zeros(len(self.symbols))
        for begins, code, weight in self.codes():
            total[begins] += weights[code] * weight
        return np.add.reduceat(total, self.starts) if len(self.starts) else np.empty(0)


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts: only letters count, a letter at most twice in a row, and neighbouring single letters are one word."""
    letters = _SYMBOLS[data]
    at = np.flatnonzero(letters)
    at = at[np.append([True, True], (letters[at[2:]] != letters[at[1:-1]]) | (letters[at[2:]] != letters[at[:-2]]))[: len(at)]]
    text = np.searchsorted(offsets, at, side="right") - 1
    chunk = np.cumsum(_SPACES[data])[at] + text
    begins = np.flatnonzero(np.diff(chunk, prepend=-1))
    single = np.diff(begins, append=len(at)) == 1
    apart = np.ones(len(begins), bool)
    apart[1:] = ~(single[1:] & single[:-1]) | (text[begins[1:]] != text[begins[:-1]])
    begins = begins[apart]
    starts = begins + np.arange(len(begins))
    symbols = np.zeros(len(at) + len(begins), np.uint8)
    inside = np.ones(len(symbols), bool)
    inside[starts] = False
    symbols[inside] = letters[at]
    return Words(symbols, starts, text[begins], (np.cumsum(_ENDS[data])[at] + text)[begins])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, and the bias; a word above zero is toxic."""

    weights: np.ndarray
    bias: float

    def margins(self, words: Words) -> np.ndarray:
        return words.sums(self.weights) / words.norms() + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic, by its worst word."""
        out = [np.empty(0)]
        for _, _, data, offsets in text_slices(texts):
            words = read_words(data, offsets)
            worst = np.full(len(offsets) - 1, min(self.bias, 0.0))
            np.maximum.at(worst, words.text, self.margins(words))
            out.append(1 / (1 + np.exp(-4 * np.clip(worst, -9, 9))))
        return np.concatenate(out)


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """An example of every distinct word, and which one each word equals."""
    place = np.arange(len(words.symbols)) - np.repeat(words.starts, words.sizes)
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.add.reduceat((words.symbols + np.uint64(1)) * powers[place], words.starts)
    _, first, equal = np.unique(hashes, return_index=True, return_inverse=True)
    return first, equal


def _machine(kernel: np.ndarray, among: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 3e-6) -> tuple[np.ndarray, float]:
    """Train a linear machine with squared hinge loss by Newton steps; gives a factor per landmark and the bias."""
    values, vectors = np.linalg.eigh(among)
    used = values > 1e-4 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    rows = np.column_stack([kernel @ root, np.ones(len(kernel))])
    ridge = penalty * weight.sum() * np.diag(np.append(np.ones(rows.shape[1] - 1), 1e-3))
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        near = sign * (rows @ found) < 1
        pulled = rows[near] * weight[near, None]
        step = np.linalg.solve(pulled.T @ rows[near] + ridge, pulled.T @ sign[near])
        if np.allclose(step, found, atol=1e-6):
            break
        found = step
    return root @ found[:-1], float(found[-1])


def _threshold(worst: np.ndarray, toxic: np.ndarray, clean_weight: float) -> float:
    """The middle of the margins that misjudge the fewest training documents, but within the reach of the trained words."""
    order = np.argsort(worst)
    missed = np.append(0, np.cumsum(toxic[order]))
    false = np.append(0, np.cumsum(~toxic[order]))
    wrong = missed + clean_weight * (false[-1] - false)
    cuts = np.concatenate([[worst[order[0]] - 1], (worst[order][1:] + worst[order][:-1]) / 2, [worst[order[-1]] + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float(np.clip(cuts[best[len(best) // 2]], -0.8, 0.8))


def fit_machine(texts: pa.Array, toxic: np.ndarray, clean_weight: float = 1.0, landmarks: int = 256, rounds: int = 4) -> ToxicityModel:
    """Train on texts and their labels; ``clean_weight`` is how many documents each clean text stands for."""
    nothing = ToxicityModel(np.zeros(CODES, np.float32), -1.0)
    parts = [(first, read_words(data, offsets)) for first, _, data, offsets in text_slices(texts)]
    parts = [(first, w) for first, w in parts if len(w.starts)]
    if toxic.all() or not toxic.any() or not parts:
        return nothing
    bounds = np.cumsum([0] + [len(w.symbols) for _, w in parts])
    spoken = np.cumsum([0] + [int(w.sentence.max()) + 1 for _, w in parts])
    every = Words(*(np.concatenate(x) for x in zip(*((w.symbols, w.starts + b, w.text + f, w.sentence + s) for (f, w), b, s in zip(parts, bounds, spoken)))))
    first, equal = _distinct(every)
    words, count = every.take(first), len(first)
    norms = words.norms()

    def once(group: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.unique(group[chosen] * count + equal[chosen])
        return pairs // count, pairs % count

    of_toxic = toxic[every.text]
    text, in_toxic = once(every.text, of_toxic)
    sentence, in_clean = once(every.sentence, ~of_toxic)
    seen = np.bincount(in_toxic, minlength=count), np.bincount(in_clean, minlength=count)

    # To begin with, a word is as suspicious as its subsequences are typical of toxic documents.
    prior = toxic.mean()
    share = [np.full(CODES, 4 * p) for p in (prior, 1 - prior)]
    of_word = np.repeat(np.arange(count), words.sizes)
    for begins, code, _ in words.codes():
        for k in (0, 1):
            share[k] += np.bincount(code, seen[k][of_word[begins]], minlength=CODES)
    evidence = np.log(share[0] / share[1]) - np.log(prior / (1 - prior))
    margins = words.sums(evidence) / np.maximum(words.sums(np.ones(CODES)), 1) - 1.0

    def worst(group: np.ndarray, word: np.ndarray, most: int) -> np.ndarray:
        order = np.lexsort((word, -margins[word], group))
        group, word = group[order], word[order]
        return np.unique(word[np.arange(len(group)) - np.searchsorted(group, group) < most])

    model, clean = nothing, np.empty(0, np.int64)
    for _ in range(rounds):
        bad = worst(text, in_toxic, 4)
        bad = bad[(margins[bad] > 0) & (seen[0][bad] * (1 - prior) > 4 * seen[1][bad] * prior)]
        # Words that were ever the worst of a clean sentence stay, or they would rise again.
        clean = np.union1d(clean, worst(sentence, in_clean, 1))
        good = np.setdiff1d(clean, bad)
        if not len(bad) or not len(good):
            return model
        # The landmarks: the most frequent toxic words, the most suspicious clean ones, and others of all degrees.
        common = bad[np.argsort(-seen[0][bad], kind="stable")]
        close = good[np.argsort(-margins[good], kind="stable")]
        quarter = landmarks // 4
        marks = words.take(np.concatenate([common[: 2 * quarter], close[:quarter], close[quarter :: len(close) // quarter + 1]]))
        rows = np.append(bad, good)
        known, vectors = _vectors(marks)
        kernel = _products(words.take(rows), known, vectors)
        weight = np.sqrt(np.append(seen[0][bad], seen[1][good]))
        weight[: len(bad)] *= weight[len(bad) :].sum() / weight[: len(bad)].sum()
        factors, bias = _machine(kernel, vectors.T @ vectors, np.repeat([1.0, -1.0], [len(bad), len(good)]), weight)
        weights = np.zeros(CODES, np.float32)
        weights[known] = vectors @ factors
        model = ToxicityModel(weights, bias)
        margins = words.sums(weights) / norms + bias
    highest = np.full(len(toxic), float(margins.min()))
    np.maximum.at(highest, every.text, margins[equal])
    return ToxicityModel(model.weights, model.bias - _threshold(highest, toxic, clean_weight))


def _vectors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes that occur in the words, and a column of unit length per word with their weights."""
    of_word, norms = np.repeat(np.arange(len(words.starts)), words.sizes), words.norms()
    found = [(code, of_word[begins], np.full(len(code), weight)) for begins, code, weight in words.codes()]
    code, word, weight = (np.concatenate(x) for x in zip(*found))
    known, row = np.unique(code, return_inverse=True)
    out = np.zeros((len(known), len(norms)))
    np.add.at(out, (row, word), weight / norms[word])
    return known, out


def _products(words: Words, known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Kernel of every word with every landmark."""
    place = np.full(CODES, -1, np.int32)
    place[known] = np.arange(len(known))
    of_word, norms = np.repeat(np.arange(len(words.starts)), words.sizes), words.norms()
    out = np.zeros((len(norms), vectors.shape[1]))
    for begins, code, weight in words.codes():
        row = place[code]
        shared = np.flatnonzero(row >= 0)
        for some in np.array_split(shared, len(shared) // 50_000 + 1):
            np.add.at(out, of_word[begins[some]], vectors[row[some]] * weight)
    return out / norms[:, None]


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> ToxicityModel:
    """Train on at most ``most_rows`` labelled documents, up to half of them toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows without either are
    left out, and a document with both labels is toxic).  The sample is the
    same on every run and is fitted in one task; only the model reaches the
    driver.  Without labels of both kinds no text is toxic.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").cast("boolean").alias("is_toxic"))
    sizes = {r.is_toxic: r["count"] for r in marked.groupBy("is_toxic").count().collect()}
    halves = [marked.where(F.col("is_toxic") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows // 2) for kind in (True, False)]
    # At most ``most_rows`` ids, which bounds the broadcast.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(halves[0].union(halves[1])), F.col("doc_id") == F.col("labelled_id"))
    taken = [max(1, min(most_rows // 2, sizes.get(kind, 0))) for kind in (True, False)]
    clean_weight = (sizes.get(False, 0) / taken[1]) / max(1.0, sizes.get(True, 0) / taken[0])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        model = fit_machine(pa.array(rows["text"], pa.string(), from_pandas=True), rows["is_toxic"].to_numpy(bool), clean_weight)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = sample.select("doc_id", "text", "is_toxic").groupBy().applyInPandas(fit, "weights binary, bias double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(CODES, np.float32), -1.0)
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the chance that a document is toxic, from its whole text.

    The new column is called ``score`` and replaces one of that name.  Null
    texts and texts without words get the lowest score of the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn(score, F.pandas_udf(chance, "double")(F.col("text").cast("string")))
