"""Toxicity scores on made-up sentences: held-out words, gapped spellings and odd rows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pageforge.llm import toxicity

PLAIN = "the river runs past an old mill where people trade bread apples and woollen coats in early morning light".split()
INSULTS = ["idiot", "moron", "scumbag", "worthless"]


def texts(rng, count, toxic):
    out = []
    for _ in range(count):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ing"]) for _ in range(rng.randint(5, 60))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        out.append(". ".join(" ".join(words[i : i + 6]) for i in range(0, len(words), 6)) + ".")
    return out


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [(t, 0) for t in texts(rng, 150, False)] + [(t, 1) for t in texts(rng, 90, True)]


def read(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return toxicity.read_words(raw, np.array([0, len(raw)]))


def spelled(words):
    return ["".join(chr(96 + s) for s in words.symbols[a + 1 : a + n]) for a, n in zip(words.starts, words.sizes)]


def test_words_ignore_what_is_no_letter():
    assert spelled(read("An id.iot, a b c! No Stoooop")) == ["an", "idiot", "abc", "no", "stoop"]
    assert spelled(read("")) == spelled(read(" 12 ?! ")) == []


def test_kernel_sums_over_gapped_subsequences():
    def plain(a, b):
        def vector(word):
            out, word = {}, "`" + word
            for at in combinations(range(len(word)), toxicity.RUN):
                if at[-1] - at[0] < toxicity.REACH:
                    key = "".join(word[i] for i in at)
                    out[key] = out.get(key, 0) + toxicity.GAP ** (at[-1] - at[0] + 1 - toxicity.RUN)
            return out

        a, b = vector(a), vector(b)
        return sum(w * b.get(k, 0) for k, w in a.items())

    words = read("idiot idxiot editor patio idiotic")
    known, vectors = toxicity._vectors(words)
    products = toxicity._products(words, known, vectors) * words.norms()[:, None] * words.norms()
    own = spelled(words)
    assert np.allclose(products, [[plain(a, b) for b in own] for a in own])


def test_held_out_texts_and_gapped_insults(spark, labelled):
    rng = random.Random(8)
    fresh = [(t, 0) for t in texts(rng, 60, False)] + [(t, 1) for t in texts(rng, 60, True)]
    odd = [None, "", "?!", "what an id.iot", "such an i d i o t", "Idiioot", "a moron " + "river " * 30000, "river " * 30000]
    rows = [(i, t, y, 0.5) for i, (t, y) in enumerate(labelled + fresh)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(1000 + i, t, 0.5) for i, t in enumerate(odd)] + [(None, "idiot", 0.5)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows[: len(labelled)]] + [(5, None), (None, 1), (77777, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(rows) + len(odd) + 1
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y, _ in rows[len(labelled) :])
    assert [scores[1000 + i] >= 0.5 for i in range(len(odd))] == [False, False, False, True, True, True, True, False]
    assert scores[None] >= 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_without_both_labels_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, "an idiot"), (2, "a mill"), (3, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_texts_without_words():
    model = toxicity.fit_machine(pa.array(["", None, "12"]), np.array([True, False, True]))
    assert (model.scores(pa.array(["", None, "word"])) < 0.5).all()
