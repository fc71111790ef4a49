"""Fingerprints and keep-first deduplication.

Keep-first is an aggregation, not a window: ``min`` of a struct whose leading
fields are the ordering columns picks the first row per key.  Spark combines
it map-side, so a key holding a third of all rows still sends only one row
per map task through the shuffle.

Ranking every occurrence (the duplicate audit) needs an order inside each
key.  A plain window would put a hot key into one task, so the rank is built
from a range partitioning on (key, order): each partition ranks its rows
locally, and a small table of per-(key, partition) counts supplies the
offset of earlier partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageforge.functions.text import fingerprint
from pageforge.session import stored

ORD_COLUMNS = ["source_rank", "seed_url", "page_no", "pos"]


# Duplicate-key columns per source kind; kinds not listed use DEFAULT_KEY.
KEY_COLUMNS = {"quotes": ["source", "author", "name_or_title"]}
DEFAULT_KEY = ["source", "name_or_title"]


def fingerprint_column(kind_col: str = "source_kind", key_columns=None, default_key=None) -> Column:
    """SHA-256 duplicate key chosen by the record's source kind.

    By default quotes key on (source, author, text) and every other record
    on (source, title); a custom source passes its own key columns.
    """
    keys = KEY_COLUMNS if key_columns is None else key_columns
    expr = fingerprint(*(default_key or DEFAULT_KEY))
    for kind, cols in keys.items():
        expr = F.when(F.col(kind_col) == kind, fingerprint(*cols)).otherwise(expr)
    return expr


def keep_first(df: DataFrame, key: str = "fingerprint", order=ORD_COLUMNS) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, unchanged."""
    order = list(order)
    payload = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_first")
    first = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col("_first." + c).alias(c) for c in order + payload]).select(
        *df.columns
    )


def first_order(df: DataFrame, key: str = "fingerprint", order=ORD_COLUMNS) -> DataFrame:
    """(key, copies, first order struct) per key, combined map-side."""
    order = list(order)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first"),
    )


def occurrence_rank(df: DataFrame, key: str = "fingerprint", order=ORD_COLUMNS) -> DataFrame:
    """Adds ``occurrence``: the 1-based position of each row within its key by ``order``.

    Rows tied on ``order`` take consecutive numbers.  Skew-safe: the data is
    range-partitioned on (key, order), so one key may span many partitions;
    local ranks are offset by the counts of the same key in earlier
    partitions.
    """
    order = list(order)
    sort_cols = [key] + order
    # Persisted so both uses below read one range exchange: its bounds are
    # sampled once, and a lost cached block is recomputed from the same
    # shuffle dependency, so partition ids never disagree between the local
    # ranks and the offsets.
    ranged = (
        df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in sort_cols])
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    local_w = Window.partitionBy(key, "_part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_w), F.lit(0))).drop("_n")
    ranked = local.join(offsets, on=[key, "_part"], how="inner")
    return ranked.withColumn(
        "occurrence", (F.col("_local") + F.col("_offset")).cast("long")
    ).drop("_part", "_local", "_offset")


def later_occurrences(df: DataFrame, key: str = "fingerprint", order=ORD_COLUMNS) -> DataFrame:
    """The rows after the first of their key, with their ``occurrence`` (from 2).

    Only rows whose key repeats are ranked.  They are found by a hash of the
    key, small enough to send to all tasks; where hashes collide, a row too
    many is ranked and then dropped as the first of its key.  ``df`` is read
    several times, so it should be a stored table.
    """
    hashed = F.xxhash64(key)
    repeated = stored(df.groupBy(hashed.alias("_hash")).agg(F.count("*").alias("_rows")).where("_rows > 1").select("_hash"))
    rows = df.join(repeated, hashed == F.col("_hash"), "left_semi")
    return occurrence_rank(rows, key, order).where("occurrence > 1")
