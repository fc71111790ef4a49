import pytest
from pyspark.sql import functions as F

from pageforge.llm.mixing import mix, mixture_shares, plan_mixture, source_targets, word_count


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, hold sources at their limit and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100},
    {"a": 1000, "b": 10, "c": 10, "d": 5, None: 3},
    {"Z": 5, "a": 0, "é": 700, "src10": 40, "src9": 2},
    {None: 12},
    {"a": 0},
])
def test_targets_follow_the_repeated_sharing(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(totals).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def mixture_rows(documents):
    rows = [(i, "word " * (i % 17 + i % 3), f"s{i % 3}") for i in range(400)] + [(i, "many words here " * 9, "s0") for i in range(400, 900)]
    rows += [(900, None, None), (901, "", "s1"), (902, "last one", None), (5, "word " * 5, "s2"), (None, "no id", "s1")]
    return documents(rows)


def test_sources_meet_their_budget_and_documents_their_limit(documents):
    docs = mixture_rows(documents)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    shares = mixture_shares(sizes.withColumn("source_name", F.col("source")), plan_mixture(sizes)).toPandas()
    assert len(shares) == docs.count()
    assert (shares["taken"] <= 3 * shares["size"]).all()
    by_source = shares.groupby(["source_size", "target"]).agg(taken=("taken", "sum"), size=("size", "sum")).reset_index()
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 1).all()
    assert sorted(map(tuple, mixture_shares(sizes, plan_mixture(sizes)).toPandas().fillna(-1).to_numpy().tolist())) == sorted(map(tuple, shares.fillna(-1).to_numpy().tolist()))


def test_the_mixture_holds_the_planned_words(documents):
    docs = mixture_rows(documents)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mixture(sizes)
    mixed = mix(docs, plan)
    assert mixed.columns == docs.columns
    found = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words")).collect()}
    expected = {r.source: round(r.target) for r in plan.collect()}
    assert found == {s: pytest.approx(t, abs=1) for s, t in expected.items() if t}


def test_empty_table(documents):
    sizes = documents([]).select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    assert mixture_shares(sizes, plan_mixture(sizes)).count() == 0
