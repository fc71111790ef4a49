"""Remove long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place of the corpus.  Comparing all strings of that length would need
a row per byte, so neighbouring starts are judged together: starts whose
window of ``REACH`` positions has its least hashed byte run at the same place
(the anchor) form a run.  Equal strings have equal anchors, so

* a run whose bytes after the anchor occur nowhere else has no repeated start;
* a run whose whole text occurs elsewhere has only repeated starts;
* only the few other runs, at the edges of copied passages, are judged start
  by start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.textbytes import SpanHasher, mix, ragged, text_slices
from pageforge.llm.workspace import Workspace

REACH = 128
SHARD_RUNS = 1_000_000
COMMON = SHARD_RUNS // 8  # runs with so many equals are dealt to all shards
_RUN = np.dtype([("core", "<u8"), ("whole", "<u8"), ("start", "<u4"), ("starts", "<u4")])
_FILTER_BITS = 22


def _anchors(data: np.ndarray, reach: int) -> np.ndarray:
    """For every position, where the least hashed 8-byte run of the next ``reach`` positions starts."""
    n = len(data)
    eight = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        eight[:-width] |= eight[width:] << np.uint64(8 * width)
    rank = (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    rank |= np.uint64(0xFFFFFFFF) - np.arange(n, dtype=np.uint64)  # of equal hashes, the last one counts
    width = 1
    while width < reach:
        step = min(width, reach - width)
        rank[:-step] = np.minimum(rank[:-step], rank[step:])
        width += step
    return (np.uint64(0xFFFFFFFF) - (rank & np.uint64(0xFFFFFFFF))).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of starts with one anchor, with the number of their text."""
    sizes = np.diff(offsets)
    whole = np.flatnonzero(sizes >= length)  # texts that hold a string of this length
    starts = ragged(offsets[whole], sizes[whole] - length + 1)
    if not len(starts):
        return np.empty(0, _RUN), np.empty(0, np.int64)
    anchor = _anchors(data, reach)[starts]
    opens = np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], anchor[first]
    hasher = SpanHasher(data)
    text = np.searchsorted(offsets, begin, side="right") - 1
    out = np.empty(len(first), _RUN)
    # All strings of the run share these bytes, whichever of its starts they have.
    out["core"] = hasher.hash(anchor, anchor + length - reach + 1)
    out["whole"] = hasher.hash(begin, begin + count + length - 1)
    out["start"], out["starts"] = begin - offsets[text], count
    return out, text


def _deal(keys: np.ndarray, runs: np.ndarray, shards: int, common: dict[str, np.ndarray] | None = None) -> Iterator[tuple[int, bytes, bytes]]:
    """Runs packed by the shard that compares their core.

    Runs with a ``common`` core are dealt by their whole text, and those whose
    whole text is common too by their place.
    """
    by = runs["core"].copy()
    if common:
        for field, spread in (("core", runs["whole"]), ("whole", keys.astype(np.uint64) + runs["start"])):
            often = np.isin(runs[field], common[field])
            by[often] = mix(spread[often])
    shard = (by % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            yield s, keys[order[a:b]].tobytes(), runs[order[a:b]].tobytes()


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "runs"])


_PACKED = "shard int, keys binary, runs binary"


def _times(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _judge(group: pd.DataFrame, common: dict[str, np.ndarray]) -> pd.DataFrame:
    """Repeated runs, and those to be looked at start by start with the runs they may repeat.

    The other runs of a ``common`` core may be in other shards, so one of each
    of its whole texts is always looked at.
    """
    keys = np.frombuffer(b"".join(group["keys"]), "<i8")
    runs = np.frombuffer(b"".join(group["runs"]), _RUN)
    shared = np.flatnonzero((_times(runs["core"]) > 1) | np.isin(runs["core"], common["core"]))
    keys, runs = keys[shared], runs[shared]
    repeated = (_times(runs["whole"]) > 1) | np.isin(runs["whole"], common["whole"])
    _, core = np.unique(runs["core"], return_inverse=True)
    unclear = np.zeros(core.max(initial=-1) + 1, dtype=bool)
    unclear[core[~repeated | np.isin(runs["core"], common["core"])]] = True
    # One of several equal runs is enough to compare with.
    one = np.zeros(len(runs), dtype=bool)
    one[np.unique(runs["whole"], return_index=True)[1]] = True
    look = unclear[core] & one
    wanted = repeated | look
    return pd.DataFrame({
        "row_key": keys[wanted], "start": runs["start"][wanted].astype("int64"), "starts": runs["starts"][wanted].astype("int64"),
        "repeated": repeated[wanted], "look": look[wanted],
    })


_JUDGED = "row_key long, start long, starts long, repeated boolean, look boolean"


def common_hashes(packed: DataFrame, most: int) -> dict[str, np.ndarray]:
    """Hashes of the cores and whole texts that too many runs share for one task.

    All with ``2 * most`` runs are found, none with fewer than ``most``:
    packs where a hash is rarer than ``most`` in all runs hold fewer than
    ``most`` of its runs.
    """
    total = (packed.select(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    if total < most:
        return {field: np.empty(0, dtype=np.uint64) for field in ("core", "whole")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0):
                runs = np.frombuffer(part.as_buffer(), _RUN)
                for field in ("core", "whole"):
                    hashes, times = np.unique(runs[field], return_counts=True)
                    often = times * total >= most * len(runs)
                    arrays = [pa.array([field] * int(often.sum()), pa.string()), pa.array(hashes[often].view(np.int64)), pa.array(times[often])]
                    yield pa.RecordBatch.from_arrays(arrays, ["field", "hash", "times"])

    counts = packed.select("runs").mapInArrow(count, "field string, hash long, times long").groupBy("field", "hash").agg(F.sum("times").alias("times"))
    rows = counts.where(F.col("times") >= most).select("field", "hash").toPandas()
    return {field: rows["hash"][rows["field"] == field].to_numpy(dtype=np.int64).view(np.uint64) for field in ("core", "whole")}


def judge_runs(packed: DataFrame, shards: int, most: int) -> DataFrame:
    """Compare all runs with equal cores; ``packed`` is read more than once."""
    common = common_hashes(packed, most)
    shared = packed.sparkSession.sparkContext.broadcast(common)

    def deal_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, runs in zip(batch.column(1), batch.column(2)):
                yield _packed(list(_deal(np.frombuffer(keys.as_buffer(), "<i8"), np.frombuffer(runs.as_buffer(), _RUN), shards, shared.value)))

    if len(common["core"]):
        packed = packed.mapInArrow(deal_again, _PACKED)
    return packed.groupBy("shard").applyInPandas(lambda group: _judge(group, shared.value), _JUDGED)


def repeated_spans(docs: DataFrame, length: int, space: Workspace, common: int = COMMON) -> DataFrame:
    """``row_key`` and ``start``, ``starts``: runs of starts of repeated strings.

    ``docs`` has ``row_key`` (equal only for rows with equal texts) and ``text``.
    """
    reach = min(REACH, length // 2)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4, round(size / (reach / 2) / SHARD_RUNS))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for first, last, data, offsets in text_slices(batch.column(1)):
                runs, text = _runs(data, offsets, length, reach)
                yield _packed(list(_deal(keys[first:last][text], runs, shards)))

    packed = space.write(docs.select("row_key", "text").mapInArrow(find, _PACKED))
    judged = space.write(judge_runs(packed, shards, common))

    looks = judged.where("look").groupBy("row_key").agg(F.collect_list(F.struct("start", "starts")).alias("looks"))
    slot = F.pmod(F.xxhash64("row_key"), F.lit(1 << _FILTER_BITS))
    # A bitmap of fixed size keeps most texts without such runs out of the shuffle.
    used = judged.where("look").select(slot.cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
    bits[used] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.pandas_udf("boolean")
    def maybe(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    # Rows with equal keys are one text; the judged run stands for all of them.
    texts = docs.where(maybe(slot)).dropDuplicates(["row_key"]).withColumnRenamed("row_key", "text_key")
    edges = texts.join(looks, F.col("text_key") == F.col("row_key")).select("row_key", "text", "looks")

    def find_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, looks = np.asarray(batch.column(0)), batch.column(2)
            for first, last, data, offsets in text_slices(batch.column(1)):
                hasher, found, of = SpanHasher(data), [], []
                for i in range(first, last):
                    begin, count = (np.array([x[c] for x in looks[i].as_py()], dtype=np.int64) for c in ("start", "starts"))
                    at = ragged(begin, count)
                    own = np.empty(len(at), _RUN)
                    own["core"] = own["whole"] = hasher.hash(at + offsets[i - first], at + offsets[i - first] + length)
                    own["start"], own["starts"] = at, 1
                    found.append(own)
                    of.append(np.full(len(at), keys[i]))
                yield _packed(list(_deal(np.concatenate(of), np.concatenate(found), shards)))

    single = judge_runs(space.write(edges.mapInArrow(find_starts, _PACKED)), shards, common)
    return judged.where("repeated").select("row_key", "start", "starts").union(single.where("repeated").select("row_key", "start", "starts"))


def remove_repeats(docs: DataFrame, length: int = 400, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes as ``kept``.

    Every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in the same document or another, is removed; strings never
    cross documents.  Null texts are empty.  Rows that repeat both id and text
    count as copies of each other.  Passages that occur more than about
    ``common`` times are compared in many tasks.
    """
    space = Workspace(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed, length, space, common).groupBy("row_key").agg(F.collect_list(F.struct("start", "starts")).alias("spans"))
    spans = space.write(spans.withColumnRenamed("row_key", "of"))
    joined = keyed.join(spans, F.col("row_key") == F.col("of"), "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_py() else np.empty(0, np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if spans.is_valid:
                    begin = np.asarray(spans.values.field("start"))
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + np.asarray(spans.values.field("starts")) + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
