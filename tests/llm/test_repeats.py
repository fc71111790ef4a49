import random
from collections import Counter

import numpy as np
import pytest

from pageforge.llm.repeats import _RUN, _deal, _packed, common_hashes, remove_repeats


def expected(rows, length):
    """Count every string of the length, then cover those that occur twice."""
    data = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(d[k : k + length] for _, d in data for k in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if times[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = bytes(gone).replace(b"\0", b" ").split()
        out.append((i, len(d), sum(gone), len(spans), bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, common", [(40, 10**6), (300, 10**6), (40, 3), (300, 10)])
def test_kept_bytes_equal_brute_force(documents, length, common):
    rng = random.Random(length)
    letters = "abcdé ,"

    def prose(n):
        return "".join(rng.choices(letters, k=n))

    passages = [prose(rng.randrange(length // 2, 4 * length)) for _ in range(12)]
    texts = ["", None, "a" * (length - 1), "b" * length, "c" * (length + 1), "d" * (4 * length), "ab" * length, prose(length)]
    for _ in range(120):
        parts = [prose(rng.randrange(0, 2 * length)) for _ in range(3)]
        parts.insert(1, rng.choice(passages)[rng.randrange(0, 20) :])
        parts.insert(3, rng.choice(passages))
        texts.append("".join(parts))
    texts += texts[20:24] + [t[: len(t) // 2] + "X" + t[len(t) // 2 :] for t in texts[24:30]]
    rows = [*enumerate(texts), (30, texts[30]), (None, texts[31])]
    found = remove_repeats(documents(rows), length, common).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=str) == expected(rows, length)


def test_a_frequent_passage_is_dealt_to_all_shards(spark):
    runs = np.zeros(6000, _RUN)
    runs["core"] = np.where(np.arange(6000) < 4000, 8, np.arange(6000))
    runs["whole"] = np.where(np.arange(6000) < 2000, 9, np.arange(6000) + 10**6)
    keys = np.arange(6000)
    packs = [row for part in np.split(keys, 10) for row in _deal(part, runs[part], 4)]
    common = common_hashes(spark.createDataFrame(_packed(packs).to_pandas(), "shard int, keys binary, runs binary"), 1000)
    assert {k: v.tolist() for k, v in common.items()} == {"core": [8], "whole": [9]}
    sizes = [len(k) // 8 for _, k, _ in _deal(keys, runs, 4, common)]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
