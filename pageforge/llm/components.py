"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.workspace import Workspace

_SALTS = 8


def _with_least(rows: DataFrame, key: str, other: str) -> DataFrame:
    """Add the least neighbour of ``key`` to each row as ``least``.

    The rows of a key that has very many are dealt over several tasks; the
    minimum itself is combined before the shuffle.
    """
    least = rows.groupBy(F.col(key).alias("of")).agg(F.min(other).alias("least"))
    least = least.withColumn("salt_of", F.explode(F.array(*[F.lit(i) for i in range(_SALTS)])))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(other), F.lit(_SALTS)).cast("int"))
    return salted.join(least, (F.col(key) == F.col("of")) & (F.col("salt") == F.col("salt_of"))).select(key, other, "least")


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node that has a link.

    ``links`` has two ``long`` columns ``a`` and ``b``.  Nodes are hung under
    their least neighbour in turns (first the larger neighbours of each node,
    then the smaller ones) until every component is a star; the number of
    turns grows with the logarithm of the longest path.  Links never reach the
    driver, only their count and a checksum.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    down = space.write(down.distinct())
    before = None
    while True:
        state = down.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
        if state == before or not state[0]:
            return down.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                down.select(F.col("parent"), F.col("parent")).distinct()
            )
        before = state
        both = down.select(F.col("child").alias("x"), F.col("parent").alias("y")).union(down.select("parent", "child"))
        large = _with_least(both, "x", "y").where("y > x").select(F.col("y").alias("child"), F.least("x", "least").alias("parent"))
        large = space.write(large.distinct())
        small = _with_least(large, "child", "parent")
        moved = small.where("parent <> least").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
        down = space.write(moved.union(small.select("child", "least")).distinct())
