import math
import random
from collections import Counter

import numpy as np
import pytest

from pageforge.llm.lmscore import CLASSES, SLOTS, _pairs, score_like_target


def plain_scores(texts, target, smoothing=0.01):
    """Two dictionaries of pair counts and a loop over the words."""

    def pairs(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        before, slot, _ = _pairs(data, np.array([0, len(data)]), SLOTS) if len(data) else ([], [], [])
        return [(int(c), int(s)) for c, s in zip(before, slot)]

    own = [[pairs(t) for t in group] for group in (texts, target)]
    before, slots = ([Counter(p[k] for text in group for p in text) for group in own] for k in (0, 1))
    scale = before[1].total() / before[0].total()

    def gain(context, slot):
        liked = (slots[1][slot] + smoothing) / (before[1][context] + smoothing * CLASSES)
        usual = (slots[0][slot] * scale + smoothing) / (before[0][context] * scale + smoothing * CLASSES)
        return math.log(liked) - math.log(usual)

    return [(len(text), sum(gain(*p) for p in text) / max(1, len(text))) for text in own[0]]


def test_scores_equal_a_plain_loop_and_prefer_the_target(spark, documents):
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=rng.randrange(3, 80))) for i in range(120)] + ["", None, " \n", "One", "b1 " * 3000]
    target = [" ".join(rng.choices(kinds[0], k=60)) for _ in range(20)] + [None]
    found = score_like_target(documents(list(enumerate(texts))), spark.createDataFrame([(t,) for t in target], "text string")).orderBy("doc_id").collect()
    expected = plain_scores(texts, target)
    assert [r.n_words for r in found] == [n for n, _ in expected]
    assert [r.score for r in found] == pytest.approx([s for _, s in expected], abs=1e-5)
    assert min(r.score for r in found[:120:2]) > max(r.score for r in found[1:120:2])


def test_every_row_has_its_own_score(spark, documents):
    rows = [(None, "a b"), (None, "c"), (4, "a b a b"), (4, None), (4, "c d")]
    found = score_like_target(documents(rows), spark.createDataFrame([("a b a b",)], "text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 1), (0, 2), (4, 0), (4, 2), (4, 4)]
    assert [r.score > 0 for r in sorted(found, key=lambda r: -r.n_words)][0]


def test_without_target_or_documents(spark, documents):
    nothing = spark.createDataFrame([], "text string")
    assert [tuple(r) for r in score_like_target(documents([(1, "a b")]), nothing).collect()] == [(1, 2, 0.0)]
    assert score_like_target(documents([]), nothing).count() == 0
