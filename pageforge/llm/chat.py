"""Format conversations as training windows of a token budget.

Running sums of turn tokens choose where windows end, always between turns.
Every window opens with the system turn, may repeat the last turns of the
window before it, and marks as targets only those assistant turns that no
earlier window had.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pageforge.llm.tokens import encoder
from pageforge.operators.ordering import number_rows

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
WINDOWS = "conv_id long, window long, text string, loss array<struct<start:long,end:long>>, repeated long"
_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_WINDOW_FIELDS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(_RANGE)), ("repeated", pa.int64())])
_BOUNDS = ["conv_id", "window", "first", "new", "end", "system_place"]
BATCH_WINDOWS = 1024


def escape(text: str) -> str:
    """Text without control strings: every ``<|`` gets a backslash inside."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _formatted(role: str, text: str) -> str:
    return f"{OPEN}{_escape_role(role)}\n{escape(text)}{CLOSE}\n"


def choose_windows(tokens: Iterable[int], budget: int, opening: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Turn ranges (first repeated turn, first new turn, end) that fit the budget.

    ``opening`` tokens are taken by the retained system turn of later windows
    and at most ``history`` tokens of earlier turns are repeated, as far as
    the next new turn still fits.  A turn that exceeds the budget by itself
    gets a window alone.  Only the turns of one window are held at a time.
    """
    held: deque[int] = deque()
    first = new = end = used = 0
    for n in tokens:
        if end > new and used + n > budget - (opening if new else 0):
            yield first, new, end
            new = end
            while held and (used > history or used + n > budget - opening):
                used -= held.popleft()
                first += 1
        held.append(n)
        used += n
        end += 1
    if held:
        yield first, new, end


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``text``, ``loss``, ``repeated``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty.  Turns are ordered by ``turn`` (null first), then role
    and text, so repeated rows stay repeated turns.  ``loss`` holds the code
    point ranges of ``text`` to train on and ``repeated`` how many turns at
    the start of the window were in an earlier one.  The token counts of a
    conversation stream through one task to choose its windows; the texts of
    a window meet only each other, so no task holds a whole conversation.
    """
    clean = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(_formatted, batch.column(2).to_pylist(), batch.column(3).to_pylist()), pa.string())
            tokens = pa.array(map(len, encoder(tokenizer).encode_column(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "tokens"])

    counted = clean.mapInArrow(count, StructType([*clean.schema.fields, StructField("tokens", LongType())]))
    placed = number_rows(counted, "conv_id", "turn", "role", "text", name="place")
    system = placed.where("role = 'system'").groupBy(F.col("conv_id").alias("of")).agg(F.min(F.struct("place", "tokens")).alias("system"))
    costs = placed.select("conv_id", "place", "tokens").join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    costs = costs.select("conv_id", "place", "tokens", F.col("system.place").alias("system_place"), F.col("system.tokens").alias("opening"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        every = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, own in groupby(every, key=itemgetter(0)):
            _, start, tokens, system_place, opening = next(own)
            tokens = chain([tokens], map(itemgetter(2), own))
            for window, bounds in enumerate(choose_windows(tokens, budget, opening or 0, history)):
                rows.append((conv_id, window, *(start + i for i in bounds), system_place))
                if len(rows) == BATCH_WINDOWS:
                    yield _bounds_batch(rows)
                    rows = []
        yield _bounds_batch(rows)

    # Places follow the conversations, so their order keeps each one together.
    bounds = costs.repartition("conv_id").sortWithinPartitions("place").mapInArrow(choose, ", ".join(f"{c} long" for c in _BOUNDS))
    retained = F.when(F.col("system_place") < F.col("first"), F.array("system_place")).otherwise(F.array().cast("array<long>"))
    members = bounds.withColumn("member", F.explode(F.concat(retained, F.sequence("first", F.col("end") - 1))))
    members = members.join(placed.select("place", "role", "text"), F.col("member") == F.col("place"))
    grouped = members.groupBy("conv_id", "window", "new").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"), F.count_if(F.col("place") < F.col("new")).alias("repeated")
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_WINDOWS):
                yield pa.RecordBatch.from_pylist([_window(row) for row in batch.slice(start, BATCH_WINDOWS).to_pylist()], _WINDOW_FIELDS)

    return grouped.mapInArrow(windows, WINDOWS)


def _bounds_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(_BOUNDS)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _BOUNDS)


def _window(row: dict) -> dict:
    """Text and training targets of the turns of one window."""
    parts, loss, at = [], [], 0
    for i, turn in enumerate(row["turns"]):
        parts.append(_formatted(turn["role"], turn["text"]))
        if i >= row["repeated"] and turn["role"] == "assistant":
            loss.append({"start": at + len(OPEN) + len("assistant\n"), "end": at + len(parts[-1]) - len(CLOSE) - 1})
        at += len(parts[-1])
    return {"conv_id": row["conv_id"], "window": row["window"], "text": "".join(parts), "loss": loss, "repeated": row["repeated"]}


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    out = []
    for part in text.split(OPEN)[1:]:
        role, _, body = part.partition("\n")
        out.append((_unescape_role(role), unescape(body.removesuffix("\n").removesuffix(CLOSE))))
    return out


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read the windows back: one row per conversation with digests of its turns and targets.

    Windows of a conversation stream through one task in order, because a
    digest is sequential; only one window is held at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for batch in batches:
            for conv_id, text, loss, repeated in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if current is None or current[0] != conv_id:
                    if current:
                        rows.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for i, (role, said) in enumerate(read_turns(text)):
                    if i >= repeated:
                        current[1] += 1
                        current[2].update(f"{role}\n{said}\n".encode())
                for part in loss:
                    said = unescape(text[part["start"] : part["end"]])
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            yield _digest_batch(rows)
            rows = []
        yield _digest_batch([current] if current else [])

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "loss", "repeated").mapInArrow(digest, DIGESTS)


def _digest_batch(rows: list[list]) -> pa.RecordBatch:
    plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    columns = list(zip(*plain)) if plain else [[]] * 6
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
