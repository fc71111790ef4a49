"""Pack token sequences of a fixed length from whole documents.

Every document becomes its token ids and a closing id.  Documents longer than
a sequence are cut into full pieces (the first piece takes the rest), and the
pieces are placed by the sum-of-squares rule: each piece goes where the sum of
the squared counts of open sequences per remaining gap becomes smallest, which
keeps a spread of gaps open so that later pieces find an exact fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pageforge.llm.tokens import encoder

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: only the first may be shorter than ``capacity``."""
    rest = tokens % capacity
    return ([rest] if rest else []) + [capacity] * (tokens // capacity)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A
    null or empty text is the closing id alone, so every row gives a piece;
    repeated rows give repeated pieces.  ``keep_ids`` adds the ids of each
    piece as ``ids`` (little-endian unsigned 32-bit integers) and ``row_key``,
    which only the pieces of one row share; the key depends on how the rows
    are partitioned, so write the pieces before using them twice.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, keys = [], [], []
            row_keys = batch.column(2).to_pylist() if keep_ids else [None] * len(batch)
            for doc_id, row_key, ids in zip(batch.column(0).to_pylist(), row_keys, encoder(tokenizer).encode_column(batch.column(1))):
                packed = ids.tobytes() + np.array([end_id], dtype="<u4").tobytes()
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids) + 1, capacity)):
                    part = packed[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part)))
                    if keep_ids:
                        parts.append(part)
                        keys.append(row_key)
                    start += length
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                arrays += [pa.array(parts, pa.binary()), pa.array(keys, pa.int64())]
                names += ["ids", "row_key"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if keep_ids:
        narrow = narrow.withColumn("row_key", F.monotonically_increasing_id())
    return narrow.mapInArrow(cut, PIECE_COLUMNS + (", ids binary, row_key long" if keep_ids else ""))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, in the given order, by the sum-of-squares rule.

    Returns each piece's sequence number and its offset there.  A sequence is
    opened only for a piece that fits nowhere; equal sums are settled by the
    smaller gap that remains.
    """
    open_at = np.zeros(capacity + 1, dtype=np.int64)  # open sequences per remaining gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(open_at[length:capacity]) + length
        left = gaps - length
        if len(gaps):
            # Half the growth of the sum of squares, less one; a full sequence leaves the sum.
            growth = np.where(left > 0, open_at[left], -0.5) - open_at[gaps]
            gap = int(gaps[np.argmin(growth)])
            place = by_gap[gap].pop()
            open_at[gap] -= 1
        else:
            gap, place = capacity, opened
            opened += 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > length:
            by_gap[gap - length].append(place)
            open_at[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, rows: int, capacity: int = 2048, group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``rows`` is the approximate number of pieces: they are dealt by hash into
    groups of about ``group_rows``, each packed in one task, so memory stays
    bounded at any input size and only the last few sequences of a group are
    left partly empty.  Longer pieces are placed first.  Reruns give the same
    places.
    """
    groups = max(1, round(rows / group_rows))
    names = pieces.columns

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group[names].assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups))
    out = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.groupBy(dealt.alias("packing_group")).applyInPandas(place, out)
