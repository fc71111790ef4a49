import random
import re

import pytest
from pyspark.sql import functions as F

from pageforge.llm.sketches import fingerprint_versions, recover_differences
from pageforge.llm.workspace import Workspace


def paragraphs(text):
    return {p.strip(" ") for p in re.split(r"(?<=[.,;:!?])[ \t\r\f\v\n]+|\s*\n\s*", text or "", flags=re.ASCII)} - {""}


def shared(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_that_of_the_paragraph_sets(spark):
    rng = random.Random(4)
    texts = ["", None, " \n ", "one", "one", "a\nb\nc"]
    for n in (3, 30, 300, 3000, 20000):
        for _ in range(6):
            texts.append("".join(f"w{rng.randrange(9999)}" + rng.choice([" ", " ", ", ", ".\n"]) for _ in range(n)))
    rows = []
    for i, text in enumerate(texts):
        own = text or ""
        cut = len(own) * rng.choice([1, 3, 4]) // 4
        rows.append((i, (i + 1) % len(texts), text, own[:cut] + "\nnew end" if i % 3 else text, i))
    versions = spark.createDataFrame(rows, "place long, next_place long, text string, edited string, doc_id long")
    found = fingerprint_versions(versions, Workspace(spark)).orderBy("place").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for r, (_, n, text, edited, _) in zip(found, rows):
        # Texts with less in common are estimated from 32 paragraphs.
        true = shared(text, edited)
        assert r.near_edited == pytest.approx(true, abs=1e-9 if true > 0.7 else 0.3)
        assert r.near_next == pytest.approx(shared(text, texts[n]), abs=0.1)
    assert found[3].fingerprint == found[4].fingerprint != found[5].fingerprint
    assert all((r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1) for r in found)


@pytest.mark.parametrize("guess", [1, 30, 500])
def test_differences_are_recovered_whatever_was_guessed(spark, guess):
    pairs = spark.sql(f"""
        SELECT id AS pair, transform(sequence(1L, 400L), x -> xxhash64(x) & 281474976710655) AS a,
               transform(sequence(1 + 50 * id, 400 + 20 * id), x -> xxhash64(x) & 281474976710655) AS b, {guess} AS difference FROM range(4)
    """)
    for side in "ab":
        pairs = pairs.withColumn(side, F.transform(side, lambda d: d.bitwiseOR(F.shiftleft(F.xxhash64(d), 48))))
    found = {r.pair: (r.only_a, r.only_b) for r in recover_differences(pairs, Workspace(spark)).collect()}
    assert found == {i: (50 * i, 20 * i) for i in range(4)}


def test_empty_table(spark):
    versions = spark.createDataFrame([], "place long, next_place long, text string, edited string")
    assert fingerprint_versions(versions, Workspace(spark)).count() == 0
