"""Source divergence against a plain count of all terms."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from pageforge.llm.divergence import source_divergence, split_terms

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(term):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


def plain_divergence(rows, least_docs=3, most_terms=200):
    times, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        own = [lowered(t) for t in TERM.findall(text)]
        times[lang, source].update(own)
        docs[lang].update(set(own))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (g, s), c in times.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())

        def share(source, term):
            size = sum(groups[source][t] for t in kept) + len(kept)
            return 1 + 10**9 * (groups[source][term] + 1) // size

        def distance(p, q):
            return (p - q) ** 2 // q

        for source in groups.keys() - {None}:
            parts = {
                "pair": [(sum(distance(share(source, t), share(other, t)) for t in kept), other) for other in groups.keys() - {None, source}],
                "term": [(distance(share(source, t), share(None, t)), t) for t in kept if groups[source][t] and share(source, t) > share(None, t)],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                ranked = [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(items)]
                out += ranked if part == "pair" else ranked[:most_terms]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, times int")
    df = source_divergence(docs, **options)
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()))


def test_terms_are_runs_of_letters():
    text = "Don't ÉTÉ été a1B_c\x00D"
    assert [t.decode() for t in split_terms(text.encode())] == [lowered(t) for t in TERM.findall(text)]


def test_matches_a_plain_count(spark):
    words = ["red", "Blue", "grün", "été", "is", "The", "x9y", "--"]
    rows = [
        (lang, source, " ".join(words[(i * k) % len(words)] for k in range(1, 4 + i % 5)))
        for i, (lang, source) in enumerate(itertools.product(["en", "de", None], ["a", "b", "c", None, ""] * 4))
    ]
    rows += [("en", "silent", None), ("en", "silent", "  "), ("fr", "only", "un deux"), ("fr", "other", "12 34"), (None, None, None)]
    rows += [("en", "a", "red " * 3000)] * 3
    assert found(spark, rows) == plain_divergence(rows)
    assert found(spark, rows, least_docs=1, most_terms=2) == plain_divergence(rows, 1, 2)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [("en", "a", ""), ("en", "b", None)]])
def test_without_terms(spark, rows):
    assert found(spark, rows) == plain_divergence(rows)
