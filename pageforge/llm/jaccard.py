"""Find groups of documents whose word shingles overlap above a similarity.

Documents with equal shingle sets are one node.  Nodes that agree in the two
smallest values of some pair of random orders share a bucket; with enough
pairs, a link at exactly the wanted similarity is missed with a chance below
one in ten million.  Inside a bucket a signature tree finds the links: its
nodes hold the OR of their documents' shingle bitmaps and their range of set
sizes, and two branches are compared only if they could overlap enough.
Surviving pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.components import connected_components
from pageforge.llm.textbytes import SpanHasher, mix, text_slices, words
from pageforge.llm.workspace import Workspace

_FILTER_BITS = 22
BLOCK = 512
# Odd factors that give each place of a shingle its own weight.
_PLACES = mix(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A-Z are lower-cased; a text of fewer than ``width`` words is one shingle,
    a null text or one without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        starts, ends, counts = words(data, offsets)
        hashes = SpanHasher(data, fold_case=True).hash(starts, ends)
        firsts = np.cumsum(counts) - counts
        shingles = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for i in range(width):
            shingles += hashes[i : len(shingles) + i] * _PLACES[i]
        shingles = mix(shingles)
        for first, count in zip(firsts.tolist(), counts.tolist()):
            if count >= width:
                own = np.sort(shingles[first : first + count - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield mix((hashes[first : first + count] * _PLACES[:count]).sum(keepdims=True) + np.uint64(count))[: min(count, 1)]


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a whole set, null for an empty one."""
    return int(mix(shingles * np.uint64(2 * len(shingles) + 1)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def bands_for(similarity: Fraction) -> int:
    """Bucket keys per document, so that a link at ``similarity`` shares one almost surely."""
    return math.ceil(math.log(1e-7) / math.log(1 - float(similarity) ** 2))


def _orders(bands: int) -> np.ndarray:
    """Odd factors: each puts 64-bit hashes in a random order of its own."""
    return mix(np.arange(1, 2 * bands + 1, dtype=np.uint64)) | np.uint64(1)


def _summaries(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (hash of the whole set) and bucket ``keys``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _orders(bands)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                nodes.append(_node(found))
                if len(found):
                    least = np.full(2 * bands, 2**64 - 1, dtype=np.uint64)
                    for start in range(0, len(found), 4096):
                        np.minimum(least, np.multiply.outer(factors, found[start : start + 4096]).min(axis=1), out=least)
                    pairs = mix(least[::2] + np.uint64(3) * mix(least[1::2]) + np.arange(bands, dtype=np.uint64))
                    keys.append(pairs.view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "keys"])

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, node long, keys array<long>")


def _buckets(members: DataFrame, mixed_only: bool) -> DataFrame:
    """Where each node's set is compared: ``node``, ``doc_id``, ``component``, ``targets``.

    ``members`` has a row per node and bucket key.  Buckets of one node, or
    with ``mixed_only`` of one component, need no comparison.  A bucket of
    more than ``BLOCK`` nodes is dealt in blocks; every pair of blocks is a
    target of its own, so no task takes a whole large bucket.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high"))
    sizes = sizes.where("low <> high" if mixed_only else "nodes > 1").select(F.col("key").alias("of"), F.ceil(F.col("nodes") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, F.col("key") == F.col("of"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    target = F.struct("key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    return placed.groupBy("node", "doc_id", "component").agg(F.collect_list(target).alias("targets"))


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the hashed ids of a table set."""
    slots = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS)).cast("int").alias("slot")).distinct()
    bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
    bits[slots.toPandas()["slot"].to_numpy()] = True
    return np.packbits(bits)


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set_of`` (node), ``from_doc`` and the packed shingles, for about the wanted documents only."""
    shared = docs.sparkSession.sparkContext.broadcast(_id_filter(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch.column(2).to_numpy()]))
            found = list(shingle_sets(batch.column(1), width))
            columns = [pa.array(map(_node, found), pa.int64()), batch.column(0), pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_of", "from_doc", "shingles"])

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS)).cast("int")
    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(sets, "set_of long, from_doc long, shingles binary")


class _Groups:
    """Union-find over the rows of one comparison."""

    def __init__(self, labels: np.ndarray):
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.up = first[inverse].tolist()

    def top(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i


def _possible(common: np.ndarray, hidden_a, hidden_b, large_a, large_b, small_a, small_b, similarity: Fraction) -> np.ndarray:
    """Whether sets under two tree nodes can reach the similarity.

    Shingles that share a bit with another of their set are ``hidden``; with
    the common bits they bound the overlap.
    """
    most = np.minimum(common + np.minimum(hidden_a, hidden_b), np.minimum(large_a, large_b))
    p, q = similarity.numerator, similarity.denominator
    return most * (p + q) >= p * np.maximum(small_a + small_b, np.maximum(small_a, small_b) + most)


def tree_links(sets: list[np.ndarray], labels: np.ndarray, similarity: Fraction, bits: int = 1024, fanout: int = 8) -> list[tuple[int, int]]:
    """Links that join different groups of sets, found by dual traversal of a signature tree.

    ``labels`` are groups known to be connected.  Links inside a group that is
    connected already are left out: they change no component.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= fanout:  # a single leaf has no branches to prune
        a, b = np.triu_indices(len(sets), 1)
        near = np.minimum(sizes[a], sizes[b]) * similarity.denominator >= similarity.numerator * np.maximum(sizes[a], sizes[b])
        return _join_groups(sets, labels, similarity, a[near], b[near])
    order = np.argsort(sizes, kind="stable")
    marks = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, i in enumerate(order):
        flags = np.zeros(bits, dtype=bool)
        flags[sets[i] % np.uint64(bits)] = True
        marks[row] = np.packbits(flags)
    marks = marks.view(np.uint64)
    hidden = sizes[order] - np.bitwise_count(marks).sum(axis=1).astype(np.int64)
    levels = [(marks, hidden, sizes[order], sizes[order])]
    while len(levels[-1][0]) > 1:
        marks, hidden, large, small = levels[-1]
        cuts = np.arange(0, len(marks), fanout)
        levels.append((np.bitwise_or.reduceat(marks, cuts), np.maximum.reduceat(hidden, cuts), np.maximum.reduceat(large, cuts), np.minimum.reduceat(small, cuts)))
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        marks, hidden, large, small = levels[depth]
        if depth < len(levels) - 1:
            step = np.arange(fanout)
            a = np.repeat((a[:, None] * fanout + step), fanout, axis=1).ravel()
            b = np.tile(b[:, None] * fanout + step, (1, fanout)).ravel()
            valid = (a <= b) & (b < len(marks))
            a, b = a[valid], b[valid]
        keep = [np.empty(0, bool)]
        for start in range(0, len(a), 65536):
            i, j = a[start : start + 65536], b[start : start + 65536]
            common = np.bitwise_count(marks[i] & marks[j]).sum(axis=1).astype(np.int64)
            keep.append(_possible(common, hidden[i], hidden[j], large[i], large[j], small[i], small[j], similarity))
        a, b = a[keep := np.concatenate(keep)], b[keep]
    return _join_groups(sets, labels, similarity, order[a], order[b])


def _join_groups(sets: list[np.ndarray], labels: np.ndarray, similarity: Fraction, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Compare candidate pairs exactly, unless links already join their groups."""
    different = labels[a] != labels[b]
    groups, links = _Groups(labels), []
    for i, j in zip(a[different].tolist(), b[different].tolist()):
        if (x := groups.top(i)) != (y := groups.top(j)):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if both * similarity.denominator >= similarity.numerator * (len(sets[i]) + len(sets[j]) - both):
                groups.up[max(x, y)] = min(x, y)
                links.append((i, j))
    return links


def _compare(docs: DataFrame, members: DataFrame, width: int, similarity: Fraction, mixed_only: bool, space: Workspace) -> DataFrame:
    """Links between the nodes of shared buckets, as columns ``a`` and ``b``."""
    places = space.write(_buckets(members, mixed_only))
    sets = _sets_of(docs, places, width).join(places, (F.col("set_of") == F.col("node")) & (F.col("from_doc") == F.col("doc_id")))
    rows = sets.select("node", "component", "shingles", F.explode("targets").alias("target")).select("node", "component", "shingles", "target.*")

    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids = group["node"].to_numpy()
        found = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        pairs = tree_links(found, group["component"].to_numpy(), similarity)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return rows.groupBy("key", "left", "right").applyInPandas(links, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity``; ``component_id`` is the
    least ``doc_id`` that links lead to, the document itself included.  Texts
    without words are linked with nothing.  Rows that repeat a ``doc_id`` are
    returned as often; a null ``doc_id`` keeps its row, with a null component
    unless its text is like a numbered one.
    """
    space = Workspace(docs.sparkSession)
    unnumbered = F.lit(2**63 - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnumbered).alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands = bands_for(similarity)
    known = space.write(_summaries(docs, width, bands))
    # One document of each distinct set stands for all of its copies.
    nodes = known.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    nodes = space.write(nodes)

    first = nodes.select("node", "doc_id", F.col("node").alias("component"), F.explode(F.slice("keys", 1, 2)).alias("key"))
    links = space.write(_compare(docs, first, width, similarity, False, space))
    # Most groups are whole now: the other keys matter only where they meet another component.
    rest = _with_component(nodes, links, space).select("node", "doc_id", "component", F.explode(F.slice("keys", 3, bands)).alias("key"))
    links = links.union(space.write(_compare(docs, rest, width, similarity, True, space)))
    grouped = space.write(_with_component(nodes, links, space).select("node", "doc_id", "component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select(F.col("node").alias("of"), "component_id")
    joined = known.join(named, F.col("node") == F.col("of"), "left")
    component = F.nullif(F.coalesce("component_id", "doc_id"), unnumbered)
    return joined.select(F.nullif("doc_id", unnumbered).alias("doc_id"), "n_shingles", component.alias("component_id"))


def _with_component(nodes: DataFrame, links: DataFrame, space: Workspace) -> DataFrame:
    parts = connected_components(links, space).withColumnRenamed("node", "linked")
    joined = nodes.join(parts, F.col("node") == F.col("linked"), "left")
    return joined.withColumn("component", F.coalesce("component", "node")).drop("linked")
