import random
import re
from fractions import Fraction

import numpy as np
import pytest

from pageforge.llm.jaccard import similar_groups, tree_links


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def expected_groups(rows, width, similarity):
    """All pairs compared, then links followed until nothing changes."""
    sets = [shingles(t, width) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return [(i, len(s), g) for (i, _), s, g in zip(rows, sets, group)]


def copies_with_edits(count, length, seed):
    """Made-up word lists, most of them edited copies of an earlier one."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.8:
            own = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                own[rng.randrange(len(own))] = f"w{rng.randrange(300)}"
        else:
            own = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(length // 2, length))]
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("width, similarity", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_groups_equal_brute_force(documents, width, similarity):
    odd = ["", None, " \t\n", "One", "one", "ONE two", "one two", "É", "é", "a b c", "a b c a b c a b c", "a\x0bb\x0cc", "a b c d"]
    texts = odd + copies_with_edits(150, 160, seed=width)
    rows = [(10 * i + 5, t) for i, t in enumerate(texts)]
    random.Random(0).shuffle(rows)
    found = similar_groups(documents(rows), width, similarity).collect()
    assert sorted(map(tuple, found)) == sorted(expected_groups(rows, width, similarity))


def test_repeated_and_null_ids_keep_their_rows(documents):
    rows = [(7, "a b c d"), (7, "a b c d"), (7, "x y z w"), (None, "a b c d"), (None, "p q r s"), (3, "x y z w")]
    found = similar_groups(documents(rows), 3, Fraction(9, 10)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (3, 3), (7, 3), (7, 7), (7, 7)]


def test_empty_table(documents):
    assert similar_groups(documents([])).count() == 0


def test_tree_finds_the_components_of_all_pairs():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 2**63, n, dtype=np.uint64) for n in rng.integers(5, 400, 12)]
    sets = []
    for _ in range(300):
        own = base[rng.integers(len(base))].copy()
        own[rng.integers(0, len(own), rng.integers(0, 1 + len(own) // 12))] = rng.integers(0, 2**63, dtype=np.uint64)
        sets.append(np.unique(own))
    labels = np.arange(len(sets))
    group = labels.copy()
    for i, j in tree_links(sets, labels, Fraction(9, 10)):
        assert 10 * len(np.intersect1d(sets[i], sets[j])) >= 9 * len(np.union1d(sets[i], sets[j]))
        group[group == group[i]] = group[j]
    for i in range(len(sets)):
        for j in range(i):
            if 10 * len(np.intersect1d(sets[i], sets[j])) >= 9 * len(np.union1d(sets[i], sets[j])):
                assert group[i] == group[j]
