"""Audit how much the sources of a language differ in their vocabulary.

Texts become terms in one pass: a translation table lowers A-Z and blanks all
other ASCII characters, so ``bytes.split`` yields the terms.  Each document's
counter adds to the sums of its (language, source) group, and only such sums
leave a task.  Shares and distances are whole numbers, so every run gives
exactly the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageforge.llm.workspace import Workspace

# Distinct terms a task holds before it passes their sums on.
_HELD = 400_000
_BLANKS_AND_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def split_terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: runs of letters, where every character beyond ASCII counts as one."""
    return text.translate(_BLANKS_AND_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in held.items():
            terms = pa.array(list(times), pa.binary()).cast(pa.string())
            counts = [pa.array(np.fromiter(c.values(), np.int64, len(c))) for c in (times, docs)]
            columns = [pa.repeat(lang, len(terms)), terms, pa.repeat(source, len(terms)), *counts]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "source", "times", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            own = Counter(split_terms(text.as_buffer().to_pybytes()))
            times, docs = held.setdefault((lang, source), (Counter(), Counter()))
            # Both counters meet new terms in the same order, so their values stay side by side.
            times.update(own)
            docs.update(own.keys())
        if sum(len(times) for times, _ in held.values()) > _HELD:
            yield from release()
    yield from release()


def _labelled(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``text``, empty where they are null."""
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def term_counts(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """Terms that at least ``least_docs`` documents of a language hold.

    Columns: ``lang``, ``term``, ``times`` and ``sources``, a list of
    ``source`` and ``times`` for the sources that have the term.
    """
    texts = _labelled(docs).withColumn("text", F.col("text").cast("binary"))
    counted = texts.mapInArrow(_count_terms, "lang string, term string, source string, times long, docs long")
    # Dealt by term once: both sums below stay within their partition.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("times").alias("times"), F.collect_list(F.struct("source", "times")).alias("sources")
    )
    return by_term.where(F.col("docs") >= least_docs).select("lang", "term", "times", "sources")


def _share(times, size, divide):
    """``1 + floor(10^9 * (times + 1) / size)`` by long division, three digits at a time to stay within 64 bits."""
    out, rest = 0 * times, times + 1
    for _ in range(3):
        out, rest = out * 1000 + divide(rest * 1000, size), (rest * 1000) % size
    return out + 1


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _pair_distances(terms: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the distance of every source from each other one of its language."""
    shared = terms.sparkSession.sparkContext.broadcast(sizes)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: list(own) for lang, own in shared.value.items()}
        place = {lang: {s: i for i, s in enumerate(own)} for lang, own in names.items()}
        total = {}
        for batch in batches:
            rows: dict[str, list[dict[str, int]]] = {}
            for lang, sources in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.setdefault(lang, []).append({place[lang][x["source"]]: x["times"] for x in sources})
            for lang, own in rows.items():
                size = np.array(list(shared.value[lang].values()))
                value = total.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
                # A block of terms by all sources holds at most about a million numbers.
                step = max(1, (1 << 20) // len(size))
                for first in range(0, len(own), step):
                    times = np.zeros((len(own[first : first + step]), len(size)), np.int64)
                    for row, found in zip(times, own[first : first + step]):
                        row[list(found)] = list(found.values())
                    p = _share(times, size, np.floor_divide)
                    for i in range(len(size)):
                        value[i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(0)
        for lang, value in total.items():
            i, j = np.nonzero(~np.eye(len(value), dtype=bool))
            own = pa.array(names[lang], pa.string())
            columns = [pa.repeat(lang, len(i)), own.take(pa.array(i)), own.take(pa.array(j)), pa.array(value[i, j])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    parts = terms.select("lang", "sources").mapInArrow(measure, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set them off.

    Every (language, source) group and every language as a whole give each
    term a share of 10^9, smoothed by one occurrence.  The distance of a share
    ``p`` from another ``q`` is ``(p - q)^2 / q``, rounded down.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for each other source of the language, with the
    distance summed over all terms.  Part ``term`` has the ``most_terms``
    terms of the source that lie farthest above their share in the language.
    Ranks start at 1 per group and part; equal values follow the item's bytes.

    Null texts, languages and sources count as empty ones, and groups without
    terms still have their pairs.  The distances are computed for all pairs of
    a language's sources at once, so the list of groups is sent to every task;
    the result has the square of its rows.
    """
    space = Workspace(docs.sparkSession)
    terms = space.write(term_counts(docs, least_docs))
    used = terms.select("lang", F.explode("sources").alias("x")).groupBy("lang", F.col("x.source").alias("source")).agg(F.sum("x.times").alias("words"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("times").alias("all_words"))
    groups = _labelled(docs).select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    # A language without terms has no shares to compute; its sizes only fill their place.
    kinds = F.coalesce("kinds", F.lit(1))
    groups = space.write(groups.select("lang", "source", (F.coalesce("words", F.lit(0)) + kinds).alias("size"), (F.coalesce("all_words", F.lit(0)) + kinds).alias("lang_size")))
    sizes: dict[str, dict[str, int]] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        sizes.setdefault(row.lang, {})[row.source] = row.size

    names = groups.select("lang", "source")
    pairs = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(_pair_distances(terms, sizes), ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own = terms.select("lang", "term", "times", F.explode("sources").alias("x")).select("lang", F.col("x.source").alias("source"), "term", "times", F.col("x.times").alias("own_times"))
    p, q = _share(F.col("own_times"), F.col("size"), _whole), _share(F.col("times"), F.col("lang_size"), _whole)
    shares = own.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    marked = shares.select("lang", "source", F.lit("term").alias("part"), "item", _whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marked)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))
