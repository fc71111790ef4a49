import math

import numpy as np

from pageforge.llm.vectors import deal_cells, similar_vectors


def expected(rows, least=0.93):
    """All pairs compared, then links followed until nothing changes."""

    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = {i: set() for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i != j and a is not None and a == b and usable(v) and usable(w) and len(v) == len(w):
                x, y = np.float64(v), np.float64(w)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[i].add(j)
    group = {i: i for i in links}
    while True:
        new = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
        if new == group:
            return sorted((i, len(links[i]), group[i], group[i] == i) for i in links)
        group = new


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 8)).astype(np.float32)
    rows = [(1000 - i, (base[i % 30] * rng.uniform(0.5, 2) + rng.normal(size=8) * rng.choice([0, 0.05, 0.25])).astype(np.float32).tolist(), i % 3) for i in range(600)]
    rows += [(i, base[0].tolist(), 0) for i in range(5, 60)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], [1.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, base[0].tolist(), None), (3001, base[0].tolist(), None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_full_cells_are_dealt_in_bounded_blocks(spark):
    rows = [(1, i, 0, b"x" if i < 300 else None) for i in range(2300)] + [(1, 1, 5, None), (2, 1, 0, b"x"), (2, 1, 0, None)]
    placed = spark.createDataFrame(rows, "label_key long, vec_id long, cell long, look binary")
    dealt = deal_cells(placed, lying_rows=50, seeking_rows=200).toPandas()
    met = []
    for (label, cell, _, _), group in dealt.groupby(["label_key", "cell", "block", "seeking_block"]):
        here = group["look"].notna()
        assert here.sum() < 100 and (~here).sum() < 400
        met += [(label, cell, a, b) for a in group["vec_id"][here] for b in group["vec_id"][~here]]
    assert sorted(met) == [(1, 0, a, b) for a in range(300) for b in range(300, 2300)] + [(2, 0, 1, 1)]


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
