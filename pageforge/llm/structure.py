"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant; it may also be empty.  Each
turn is kept, given another role or deleted, and empty turns may be inserted.

The cheapest repair is found as the lightest derivation of a weighted
hypergraph (Knuth's generalisation of shortest paths): an item says how far a
conversation is read and what role came last, and an edit derives one item
from another.  Items leave an agenda in order of (cost, edits so far).  Every
edit only adds to both, so the first derivation of an item to leave is its
best, and the search ends when the goal leaves.
"""

from __future__ import annotations

import hashlib
import heapq
import os.path
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageforge.llm.workspace import Workspace
from pageforge.operators.ordering import number_rows

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
FAULTS = ("none", "blank", "duplicate", "truncated")
ROLES = {"u": "user", "a": "assistant"}

# Which roles may follow the last one ("" at the start), and where a conversation may end.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
# Turns are coded as one letter each: four kinds of role (s, u, a, other) by four faults.
_KINDS = "sua?"
_BLOCK = 512


def _decode(code: str) -> tuple[str, str]:
    return _KINDS[(ord(code) - 97) // 4], FAULTS[(ord(code) - 97) % 4]


def _edits(code: str | None, last: str) -> Iterator[tuple[str, str, int]]:
    """Edits possible before the next turn or on it: edit, last role afterwards, cost.  No code: all turns are read."""
    for role in _NEXT[last]:
        if role in ROLES:
            yield INSERT, role, COSTS[INSERT]
    if code is None:
        return
    role, fault = _decode(code)
    yield DELETE, last, COSTS[DELETE]
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST * (fault == "truncated")
    if role in _NEXT[last]:
        yield KEEP, role, COSTS[KEEP] + more
    for other in _NEXT[last]:
        if other in ROLES and other != role:
            yield REROLE, other, COSTS[REROLE] + more


def _read_block(codes: str, begun: dict[str, tuple[int, str]], is_last: bool) -> dict[str, tuple[int, str]]:
    """Best derivations after a block of turns, by last role; after the last block only that of the goal."""
    agenda = [(cost, audit, 0, last) for last, (cost, audit) in begun.items()]
    heapq.heapify(agenda)
    settled, done = set(), {}
    while agenda:
        cost, audit, at, last = heapq.heappop(agenda)
        if (at, last) in settled:
            continue
        settled.add((at, last))
        if at == len(codes):
            done[last] = cost, audit
            if is_last and last in _ENDS:
                return {last: done[last]}
        for edit, role, price in _edits(codes[at] if at < len(codes) else None, last):
            item = at + (edit != INSERT), role
            if item not in settled:
                heapq.heappush(agenda, (cost + price, audit + edit, *item))
    return done


@lru_cache(maxsize=1 << 16)
def lightest_repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; among equally cheap ones the edits that sort first.

    Long conversations are read in blocks.  What the open derivations share is
    set aside after each, so that the agenda stays small.
    """
    begun, sure = {"": (0, "")}, []
    for first in range(0, max(1, len(codes)), _BLOCK):
        begun = _read_block(codes[first : first + _BLOCK], begun, first + _BLOCK >= len(codes))
        shared = os.path.commonprefix([audit for _, audit in begun.values()])
        sure.append(shared)
        begun = {last: (cost, audit[len(shared) :]) for last, (cost, audit) in begun.items()}
    ((cost, audit),) = begun.values()
    return cost, "".join(sure) + audit


def repaired_turns(codes: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that result from the edits: which turn it was (none: inserted) and its new role (none: as it was)."""
    at, last = 0, ""
    for edit in audit:
        role = _decode(codes[at])[0] if edit == KEEP else next((r for r in _NEXT[last] if r in ROLES), "")
        if edit != DELETE:
            yield (None if edit == INSERT else at), (None if edit == KEEP else ROLES[role])
            last = role
        at += edit != INSERT


def _coded(turns: DataFrame) -> DataFrame:
    """Turns in order of place, with ``mark`` (role and fault but for repeats) and a digest of role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    kind = F.substring(role, 1, 1)
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "none").otherwise("truncated")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.select("*", F.when(kind.isin("s", "u", "a"), kind).otherwise("?").alias("kind"), fault.alias("fault"), F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"))
    # Turns with one number are ordered by role and text; only the start of a text serves as a sort key.
    return number_rows(rows, "conv_id", "turn", "role", F.substring("text", 1, 64), "digest", name="place")


def _joined(order: str, letters: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "")


def _judge(codes: pd.Series) -> pd.DataFrame:
    rows = []
    for own in codes:
        turns = [_decode(c) for c in own]
        faults = [f for _, f in turns]
        illegal = sum(b not in _NEXT.get(a, "") for (a, _), (b, _) in zip(turns, turns[1:]))
        rows.append((*lightest_repair(own), *(faults.count(f) for f in FAULTS[1:]), illegal))
    return pd.DataFrame(rows, columns=["cost", "audit", "blank", "duplicate", "truncated", "illegal"])


def _list_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.int64()), ("position", pa.int64()), ("from_place", pa.int64()), ("new_role", pa.string())])

    def turns() -> Iterator[tuple]:
        for batch in batches:
            for conv, first, codes, audit in zip(*(c.to_pylist() for c in batch.columns)):
                for position, (at, role) in enumerate(repaired_turns(codes, audit)):
                    yield conv, position, None if at is None else first + at, role

    for rows in batched(turns(), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find structural faults of conversations and repair them at the least cost.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; other columns are ignored.  A null role or text reads as one
    space, rows without a ``conv_id`` form one conversation, and null turns
    come first.

    The first result has one row per conversation: ``conv_id``, ``gaps``
    (missing turn numbers between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault: no visible
    character; role and text of an earlier turn; no final ``.``, ``!`` or
    ``?``), ``illegal`` (neighbouring turns in a wrong order), ``cost`` and
    ``audit`` (the edits: K keep, R give another role, D delete, I insert).

    The second result holds the repaired turns: ``conv_id``, ``position`` from
    0, ``role`` and ``text``.  A conversation that loses all turns has none.
    """
    space = Workspace(turns.sparkSession)
    placed = _coded(turns)
    earliest = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("earliest")).select("earliest")
    marks = placed.select("conv_id", "place", "kind", "fault").join(earliest, F.col("place") == F.col("earliest"), "left")
    fault = F.when((F.col("fault") != "blank") & F.col("earliest").isNull(), "duplicate").otherwise(F.col("fault"))
    number = 97 + 4 * (F.array_position(F.array(*map(F.lit, _KINDS)), F.col("kind")) - 1) + F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1
    coded = marks.select("conv_id", "place", F.floor(F.col("place") / _BLOCK).alias("block"), F.char(number).alias("code"))
    # One letter per turn, joined in blocks first: a long conversation never meets as rows in one task.
    blocks = coded.groupBy("conv_id", "block").agg(F.min("place").alias("first"), _joined("place", "code").alias("codes"))
    whole = blocks.groupBy("conv_id").agg(F.min("first").alias("first"), _joined("block", "codes").alias("codes"))
    judge = F.pandas_udf(_judge, "cost long, audit string, blank long, duplicate long, truncated long, illegal long")
    judged = space.write(whole.select("conv_id", "first", "codes", judge("codes").alias("found")).select("conv_id", "first", "codes", "found.*"))

    numbers = placed.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("of_conv"))
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    summary = judged.join(gaps, F.col("conv_id").eqNullSafe(F.col("of_conv")))
    summary = summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    listed = judged.select("conv_id", "first", "codes", "audit").mapInArrow(_list_turns, "conv long, position long, from_place long, new_role string")
    texts = placed.select("place", "role", "text")
    repaired = listed.join(texts, F.col("from_place") == F.col("place"), "left")
    return summary, repaired.select(F.col("conv").alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _hash_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, begun = None, None, False
    for batch in batches:
        ids, hashes = [], []
        for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if not begun or own != conv:
                if begun:
                    ids.append(conv)
                    hashes.append(digest.hexdigest())
                conv, digest, begun = own, hashlib.sha256(), True
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["of_conv", "sha256"])
    if begun:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["of_conv", "sha256"])


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``of_conv`` and ``sha256`` of every conversation written as lines of ``role:text``.

    A digest needs its text in order, so each conversation streams through one
    task, which holds one batch of turns at a time.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_hash_streams, "of_conv long, sha256 string")
