"""Fingerprint documents with invertible Bloom lookup sketches.

A text is cut into short paragraphs where its content says so: at line ends
and after punctuation.  Each paragraph digest is added to one cell in each of
three rows of a small table; a cell keeps the count and the XOR of its
digests.  Tables of two versions are subtracted cell by cell, which cancels
what they share, and peeling cells that hold a single digest recovers the
paragraphs that differ.

A fingerprint also keeps the smallest digests of its text.  They estimate how
much two texts share: versions of one text get tables sized for their
difference, and larger ones if that fails; texts with little in common have
no difference worth recovering, and the estimate is their likeness.

Everything here is built from column functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageforge.llm.workspace import Workspace

_ROWS, _BITS = 3, 4  # rows of a table, and the logarithm of their cells
_CELLS = _ROWS << _BITS
_CUTS = r"(?<=[.,;:!?])\s+|\s*\n\s*"
# Differences a table recovers almost always.
_CAPACITY = 24
# Smallest digests kept for estimates, and the likeness from which a difference is recovered.
_SMALLEST, _VERSIONS_FROM = 32, 0.4


def paragraph_digests(text: Column) -> Column:
    """Sorted digests of a text's distinct paragraphs; their top 16 bits check the others.

    Spaces around a paragraph do not count.  A null or blank text has none.
    """
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), _CUTS), lambda p: F.trim(p))
    low = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.xxhash64(p).bitwiseAND((1 << 48) - 1))
    checked = F.transform(F.array_distinct(low), lambda d: d.bitwiseOR(F.shiftleft(F.xxhash64(d), 48)))
    return F.sort_array(checked)


def estimated_likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs as a share of all, from the smallest of both sorted lists of digests; 1 for two texts without any."""
    a, b = (F.slice(digests, 1, _SMALLEST) for digests in (a, b))
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, _SMALLEST)
    shared = F.size(F.array_intersect(F.array_intersect(smallest, a), b))
    return F.when(F.size(smallest) > 0, shared / F.size(smallest)).otherwise(1.0)


# An empty table.  A cell takes the digests whose bits from ``s`` on equal ``k``.
_EMPTY = f"transform(sequence(0, {_CELLS - 1}), j -> named_struct('n', 0, 'key', 0L, 's', {_BITS} * cast(j div {1 << _BITS} as int), 'k', cast(j % {1 << _BITS} as bigint)))"
_MASK = (1 << _BITS) - 1


def _cell(n: str, key: str) -> str:
    return f"named_struct('n', {n}, 'key', {key}, 's', c.s, 'k', c.k)"


def _bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sketch_cells(digests: str) -> str:
    """SQL for the table of an array of digests."""
    own = f"filter({digests}, d -> (shiftright(d, c.s) & {_MASK}) = c.k)"
    return f"transform({_EMPTY}, c -> {_bind(own, 'own', _cell('size(own)', 'aggregate(own, 0L, (x, d) -> x ^ d)'))})"


def subtract_cells(a: str, b: str) -> str:
    """SQL for the table of what two versions do not share."""
    return f"zip_with({a}, {b}, (c, y) -> {_cell('c.n - y.n', 'c.key ^ y.key')})"


def peel_cells(cells: str) -> str:
    """SQL that recovers the digests of a subtracted table.

    Gives ``found`` (cells of a single digest, with 1 or -1 for the version
    that has it) and ``left``, how many cells could not be emptied.
    """
    single = (
        f"abs(c.n) = 1 and (shiftright(c.key, c.s) & {_MASK}) = c.k"
        f" and shiftrightunsigned(c.key, 48) = (xxhash64(c.key & {(1 << 48) - 1}L) & 65535)"
    )
    # The same digest may be alone in several rows: it counts once.
    pure = f"array_distinct(transform(filter(s.cells, c -> {single}), c -> named_struct('n', c.n, 'key', c.key)))"
    here = f"filter(pure, p -> (shiftright(p.key, c.s) & {_MASK}) = c.k)"
    cleared = _bind(here, "own", f"if(size(own) = 0, c, {_cell('c.n - aggregate(own, 0, (x, p) -> x + p.n)', 'aggregate(own, c.key, (x, p) -> x ^ p.key)')})")
    cleared = f"transform(s.cells, c -> {cleared})"
    step = _bind(pure, "pure", f"if(size(pure) = 0, named_struct('cells', s.cells, 'found', s.found, 'done', true), named_struct('cells', {cleared}, 'found', s.found || pure, 'done', false))")
    start = f"named_struct('cells', {cells}, 'found', cast(array() as array<struct<n:int,key:bigint>>), 'done', false)"
    end = "s -> named_struct('found', s.found, 'left', size(filter(s.cells, c -> c.n <> 0 or c.key <> 0)))"
    return f"aggregate(sequence(1, {_CELLS}), {start}, (s, i) -> if(s.done, s, {step}), {end})"


def fingerprint_text(cells: str, digests: str) -> Column:
    """A fingerprint as text: count and digest of every cell, then the smallest digests."""
    table = f"transform({cells}, c -> if(c.n = 0 and c.key = 0, '', concat(c.n, ':', hex(c.key))))"
    return F.expr(f"concat(array_join({table}, ','), ';', array_join(transform(slice({digests}, 1, {_SMALLEST}), d -> hex(d)), ','))")


def _counted(found: str) -> tuple[Column, Column]:
    return tuple(F.expr(f"cast(size(filter({found}, c -> c.n = {n})) as bigint)") for n in (1, -1))


def _peeled(sides: DataFrame, *more: Column) -> DataFrame:
    """Try one table per row with digests ``a`` and ``b``, which stay only where the table cannot be emptied."""
    peeled = sides.withColumn("peeled", F.expr(peel_cells(subtract_cells(sketch_cells("a"), sketch_cells("b")))))
    counts = (c.alias(n) for c, n in zip(_counted("peeled.found"), ("only_a", "only_b")))
    return peeled.select("pair", *more, *(F.when(F.col("peeled.left") > 0, F.col(c)).alias(c) for c in "ab"), *counts)


def _entries(waiting: DataFrame) -> DataFrame:
    """One row per digest: 1 for the first version, -1 for the other."""
    entries = "transform(a, d -> named_struct('digest', d, 'n', 1)) || transform(b, d -> named_struct('digest', d, 'n', -1))"
    return waiting.select("pair", "tables", F.explode(F.expr(entries)).alias("entry")).select("pair", "tables", "entry.*")


def recover_differences(pairs: DataFrame, space: Workspace) -> DataFrame:
    """``pair``, ``only_a`` and ``only_b``: how many paragraphs only one version has.

    ``pairs`` has a unique ``pair``, the digests ``a`` and ``b`` and a first
    guess of the ``difference``.  The digests of a pair are dealt over as many
    tables as its difference needs, and over four times as many whenever a
    table cannot be emptied.
    """
    tried = space.write(_peeled(pairs.where(F.col("difference") <= _CAPACITY)))
    done = tried.where("a IS NULL").select("pair", "only_a", "only_b")
    waiting = tried.where("a IS NOT NULL").select("pair", "a", "b", F.lit(4).cast("long").alias("tables"))
    waiting = waiting.union(pairs.where(F.col("difference") > _CAPACITY).select("pair", "a", "b", F.ceil(F.col("difference") / _CAPACITY * 1.5).alias("tables")))
    failed = _entries(waiting)
    while True:
        # The table of a digest depends on the digest alone, so both versions agree on it.
        dealt = failed.withColumn("table", F.pmod(F.xxhash64("digest", "tables"), "tables"))
        sides = (F.collect_list(F.when(F.col("n") == n, F.col("digest"))).alias(side) for side, n in (("a", 1), ("b", -1)))
        tried = space.write(_peeled(dealt.groupBy("pair", "tables", "table").agg(*sides), (F.col("tables") * 4 + 1).alias("tables")))
        done = done.union(tried.where("a IS NULL").select("pair", "only_a", "only_b"))
        failed = _entries(tried.where("a IS NOT NULL"))
        if failed.isEmpty():
            return done.groupBy("pair").agg(F.sum("only_a").alias("only_a"), F.sum("only_b").alias("only_b"))


def compare_versions(pairs: DataFrame, space: Workspace) -> DataFrame:
    """``pair`` and ``likeness`` (shared paragraphs of all paragraphs, 0 to 1) of texts given by their digests ``a`` and ``b``."""
    guess = estimated_likeness(F.col("a"), F.col("b"))
    guessed = pairs.withColumn("guess", guess).withColumn("difference", (F.size("a") + F.size("b")) * (1 - F.col("guess")) / (1 + F.col("guess")))
    found = recover_differences(guessed.where(F.col("guess") >= _VERSIONS_FROM).select("pair", "a", "b", "difference"), space)
    joined = guessed.select("pair", "guess", F.size("a").alias("n_a"), F.size("b").alias("n_b")).join(found, "pair", "left")
    every = F.col("n_a") + F.col("only_b")
    exact = F.when(every > 0, (F.col("n_a") - F.col("only_a")) / every).otherwise(1.0)
    return joined.select("pair", F.when(F.col("only_a").isNull(), F.col("guess")).otherwise(exact).alias("likeness"))


def fingerprint_versions(versions: DataFrame, space: Workspace) -> DataFrame:
    """Fingerprint two versions of every document and compare them.

    ``versions`` has a unique ``place``, ``text``, its ``edited`` version and
    ``next_place``, another document to compare with; other columns are kept.
    Adds ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness, 0 to
    1) and drops both texts.  Null texts are empty; a document whose
    ``next_place`` is missing has a null ``near_next``.
    """
    known = space.write(versions.select(
        *(c for c in versions.columns if c not in ("text", "edited")),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("a"),
        paragraph_digests(F.col("edited")).alias("b"),
    ))
    near = compare_versions(known.select(F.col("place").alias("pair"), "a", "b"), space).select(F.col("pair").alias("place"), F.col("likeness").alias("near_edited"))
    # Neighbours are strangers as a rule, so only the smallest digests of one move.
    few = known.select(F.col("place").alias("next_place"), F.slice("a", 1, _SMALLEST).alias("few"))
    beside = known.select("place", "next_place", F.slice("a", 1, _SMALLEST).alias("own")).join(few, "next_place")
    beside = beside.select("place", estimated_likeness(F.col("own"), F.col("few")).alias("near_next"))
    # The long fingerprints are written out last, so they never move.
    compared = known.join(near, "place").join(beside, "place", "left")
    prints = {"fingerprint": fingerprint_text(sketch_cells("a"), "a"), "edited_fingerprint": fingerprint_text(sketch_cells("b"), "b")}
    return compared.withColumns(prints).drop("a", "b")
