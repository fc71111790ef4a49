"""Mix sources to target weights with exact word budgets.

Documents of a source are put in the order of a hash-random key.  Whole passes
over the source come first; the rest of its budget is the start of that order,
cut where the running total of sizes reaches the budget.  The running total is
computed in two levels (key ranges, then the rows of the one range that holds
the cut), so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_RANGE_BITS = 12
# The plan of a mixture is sent to all tasks up to this many sources, and joined by a shuffle beyond.
MOST_SENT = 50_000


def word_count(text) -> F.Column:
    """Words of a text, divided by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``target``.

    ``totals`` has one row per source (``source``, ``source_size``).  Sources
    in code point order, null last, get the ``weights`` in turn and share the
    sum of all sizes by weight.  No target exceeds ``most_repeats`` times its
    source's size; what a limit leaves is shared again by weight until none is
    above.  A mixture names a weight per source, so this list is short and is
    ordered in one task.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    listed = totals.withColumn("place", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    listed = listed.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources reach their limit in the order of limit per weight.  The share
    # per weight grows while limits bind, so its largest value is the final one.
    before = every.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = listed.withColumn("share", left / heavy)
    target = F.least("most", F.max("share").over(every) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def _key(seed: int) -> F.Column:
    return F.xxhash64("doc_id", F.lit(seed))


def plan_mixture(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """One row per source that tells which documents the mixture takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Columns: ``source``,
    ``source_size``, ``target``, ``passes`` (times every document is taken
    whole) and the cut of the last pass: documents whose (``cut_key``,
    ``cut_id``) come earlier are taken once more, and of those at the cut
    ``cut_words`` words each.
    """
    keyed = sizes.withColumn("key", _key(seed)).withColumn("range", F.shiftright("key", 64 - _RANGE_BITS))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))

    ordered = Window.partitionBy("source").orderBy("range")
    upto = ranges.withColumn("upto", F.sum("range_size").over(ordered))
    rest = targets.select(F.col("source").alias("of"), "rest")
    cut_range = (
        upto.join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("range_size") < F.col("rest")))
        .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("upto") + F.col("range_size")).alias("need"))
    )
    # Rows with equal keys and ids are repeated rows: they are cut alike.
    near = keyed.join(cut_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
    near = near.groupBy("of", "need", "key", "doc_id").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    ordered = Window.partitionBy("of").orderBy("key", "doc_id")
    near = near.withColumn("upto", F.sum("size").over(ordered))
    cut = near.where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("size") < F.col("need"))).select(
        F.col("of").alias("cut_of"),
        F.col("key").alias("cut_key"),
        F.col("doc_id").alias("cut_id"),
        F.floor((F.col("need") - F.col("upto") + F.col("size")) / F.col("copies")).alias("cut_words"),
    )
    return targets.drop("rest").join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")


def _planned(docs: DataFrame, plan: DataFrame, seed: int) -> tuple[DataFrame, F.Column, F.Column]:
    """Rows with their source's plan; whole passes and words of a partial pass for each."""
    # Whole documents stay where they are as long as the list of sources is short.
    is_short = plan.limit(MOST_SENT + 1).count() <= MOST_SENT
    plan = plan.select(F.struct("*").alias("mixture_plan"))
    plan = F.broadcast(plan) if is_short else plan
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col("mixture_plan.source")), "left")
    key, p = _key(seed), F.col("mixture_plan")
    null_first = F.coalesce(F.col("doc_id") < p["cut_id"], F.col("doc_id").isNull() & p["cut_id"].isNotNull())
    earlier = F.coalesce((key < p["cut_key"]) | ((key == p["cut_key"]) & null_first), F.lit(False))
    at_cut = (key == p["cut_key"]) & F.col("doc_id").eqNullSafe(p["cut_id"])
    whole = p["passes"] + earlier.cast("long")
    return joined, whole, F.when(F.coalesce(at_cut, F.lit(False)), p["cut_words"]).otherwise(F.lit(0))


def mixture_shares(sizes: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document."""
    joined, whole, part = _planned(sizes, plan, seed)
    taken = whole * F.col("size") + F.least(part, F.col("size"))
    of_source = [F.col(f"mixture_plan.{c}").alias(c) for c in ("source_size", "target")]
    return joined.select("doc_id", "size", *of_source, taken.cast("long").alias("taken"))


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture itself: documents with their columns, once per time they are taken.

    The document at a source's cut also appears once with only its first
    words (at most one document per source).  Documents not taken are absent.
    """
    columns = docs.columns
    joined, whole, part = _planned(docs, plan, seed)
    joined = joined.withColumn("mixture_whole", whole).withColumn("mixture_part", part)
    taken = F.explode(F.sequence(F.lit(1), (F.col("mixture_whole") + (F.col("mixture_part") > 0).cast("long")).cast("int")))
    joined = joined.where((F.col("mixture_whole") > 0) | (F.col("mixture_part") > 0)).withColumn("mixture_turn", taken)
    opening = F.regexp_extract("text", r"^([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)", 0)
    words = F.slice(F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), 1, F.greatest(F.col("mixture_part"), F.lit(1)).cast("int"))
    cut = F.when(F.col("mixture_part") > 1, F.array_join(words, "")).otherwise(opening)
    text = F.when(F.col("mixture_turn") > F.col("mixture_whole"), cut).otherwise(F.col("text"))
    joined = joined.withColumn("text", text)
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*columns)
