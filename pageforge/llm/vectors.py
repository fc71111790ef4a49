"""Groups of nearly equal embeddings, found with an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  Every
vector lies in one cell and looks for neighbours in the cells nearest to it,
in the order of the multi-sequence traversal, until the wanted recall is
reached.  Every pair that meets in a cell is verified in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageforge.llm.components import connected_components
from pageforge.llm.workspace import Workspace

BLOCK = 1024
SEEKING_BLOCK = 16 * BLOCK


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much farther than its own cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    margin: float

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = len(self.first[0])
        return tuple(
            np.maximum((part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1), 0)
            for part, book in ((vectors[:, :half], self.first), (vectors[:, half:], self.second))
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        one, two = self._distances(vectors)
        return one.argmin(1) * len(self.second) + two.argmin(1)

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Cells of each vector from near to far, its own first, up to the margin."""
        out = []
        for a, b in zip(*self._distances(vectors)):
            one, two = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            # In both sequences distances only grow, so each row of the grid ends at its first cell beyond the limit.
            left = a[one[0]] + b[two[0]] + self.margin - a[one]
            reach = np.searchsorted(b[two], left, side="right")
            reach[0] = max(reach[0], 1)
            rows = np.repeat(np.arange(len(one)), reach)
            cols = np.concatenate([np.arange(n) for n in reach])
            order = np.argsort(a[one[rows]] + b[two[cols]], kind="stable")
            out.append((one[rows] * len(self.second) + two[cols])[order])
        return out


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of a k-means clustering."""
    book = points[rng.choice(len(points), min(size, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        for i in range(len(book)):
            if (own := near == i).any():
                book[i] = points[own].mean(0)
    return book


def fit_index(sample: np.ndarray, least_cosine: float, recall: float = 0.995, cells: int = 16, seed: int = 0) -> MultiIndex:
    """Fit the codebooks and the margin on a bounded sample of unit vectors.

    The margin is set on the hardest links: for every sampled vector a random
    neighbour at exactly ``least_cosine`` is made, and the share ``recall`` of
    these must lie in a visited cell.
    """
    rng = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], cells, rng), _codebook(sample[:, half:], cells, rng), 0.0)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = least_cosine * sample + np.sqrt(1 - least_cosine**2) * aside
    one, two = index._distances(sample)
    cell = index.home(near)
    rows = np.arange(len(sample))
    extra = one[rows, cell // len(index.second)] + two[rows, cell % len(index.second)] - one.min(1) - two.min(1)
    return MultiIndex(index.first, index.second, float(np.quantile(extra, recall)) + 1e-9)


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(v, dtype=np.float64) for v in rows])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spread_groups(a: np.ndarray, b: np.ndarray, labels_a: np.ndarray, labels_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give linked rows of two sides their least common label."""
    labels_a, labels_b = labels_a.copy(), labels_b.copy()
    while True:
        before = labels_a.copy(), labels_b.copy()
        np.minimum.at(labels_a, a, labels_b[b])
        np.minimum.at(labels_b, b, labels_a[a])
        if (before[0] == labels_a).all() and (before[1] == labels_b).all():
            return labels_a, labels_b


def _compare_cell(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Verify the vectors that look into a cell against those that lie there.

    Returns, per vector, how many vectors it is linked with and a linked
    vector to group it with.  A pair meets in both home cells or in one; the
    vector that lies here is credited only if the other cell will not do it.
    """
    here = rows[rows["look"].notna()]
    seeking = rows[rows["look"].isna()]
    out = []
    if len(here) and len(seeking):
        mine, ids = _unit(here["vector"]), here["vec_id"].to_numpy()
        copies = here["copies"].to_numpy()
        looks = np.stack([np.unpackbits(np.frombuffer(v, dtype=np.uint8)) for v in here["look"]]).astype(bool)
        for start in range(0, len(seeking), BLOCK):
            part = seeking.iloc[start : start + BLOCK]
            own, home = part["vec_id"].to_numpy(), part["home"].to_numpy()
            a, b = np.nonzero(_unit(part["vector"]) @ mine.T >= least_cosine)
            a, b = a[other := own[a] != ids[b]], b[other]
            if not len(a):
                continue
            found = np.bincount(a, copies[b], len(own))
            only_here = ~looks[b, home[a]]
            credited = np.bincount(b[only_here], part["copies"].to_numpy()[a[only_here]], len(ids))
            groups = _spread_groups(a, b, own, ids)
            for names, links, group, linked in ((own, found, groups[0], np.unique(a)), (ids, credited, groups[1], np.unique(b))):
                out.append(pd.DataFrame({"vec_id": names[linked], "links": links[linked].astype("int64"), "with_id": group[linked]}))
    return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "links": [], "with_id": []}).astype("int64")


def deal_cells(placed: DataFrame, lying_rows: int = BLOCK, seeking_rows: int = SEEKING_BLOCK) -> DataFrame:
    """Copy rows to blocks in which every vector that looks into a cell meets every one that lies there once.

    A group of equal ``label_key``, ``cell``, ``block`` and ``seeking_block``
    has about ``lying_rows`` and ``seeking_rows`` rows, however full the cell.
    """
    lying = F.col("look").isNotNull()
    sizes = placed.groupBy(F.col("label_key").alias("of_label"), F.col("cell").alias("of_cell")).agg(
        F.ceil(F.count_if(lying) / lying_rows).cast("int").alias("blocks"),
        F.ceil(F.count_if(~lying) / seeking_rows).cast("int").alias("seeking_blocks"),
    )
    # Where nothing lies or looks, nothing can be found.
    dealt = placed.join(sizes.where("blocks > 0 AND seeking_blocks > 0"), (F.col("label_key") == F.col("of_label")) & (F.col("cell") == F.col("of_cell")))

    def blocks(count: str, dealt_out: F.Column) -> F.Column:
        own = F.array(F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int"))
        return F.explode(F.when(dealt_out, own).otherwise(F.sequence(F.lit(0), F.col(count) - 1)))

    dealt = dealt.withColumn("block", blocks("blocks", lying)).withColumn("seeking_block", blocks("seeking_blocks", ~lying))
    return dealt.drop("of_label", "of_cell", "blocks", "seeking_blocks")


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.93, sample_rows: int = 20_000, recall: float = 0.995) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors are
    linked when their labels are equal and not null, their lengths are equal
    and their cosine is at least ``least_cosine``.  Vectors that are null,
    empty, zero or hold a null or non-finite component are linked with
    nothing.  ``component_id`` is the least id that links lead to and ``kept``
    marks the row that has it.

    The index is fitted on at most ``sample_rows`` vectors; all are indexed.
    Equal vectors are compared once and counted as often as they occur.  Cells
    with very many vectors are dealt in blocks, and so are those that look
    into them.
    """
    space = Workspace(vectors.sparkSession)
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    plain = plain.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")))
    distinct = plain.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = space.write(distinct)
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    if not len(sample):
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def pad(rows: pd.Series) -> pd.Series:
        return pd.Series([np.pad(np.asarray(v), (0, max(width, 2) - len(v))) for v in rows])

    index = fit_index(_unit(pad(sample)), least_cosine, recall)
    cells = len(index.first) * len(index.second)

    def place(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK].assign(vector=lambda rows: pad(rows["vector"]).to_numpy())
                units = _unit(part["vector"])
                part["home"], visits = index.home(units), index.visits(units)
                looks = np.zeros((len(part), cells), dtype=bool)
                for i, seen in enumerate(visits):
                    looks[i, seen] = True
                lying = part.assign(cell=part["home"], look=[np.packbits(row).tobytes() for row in looks])
                looking = part.assign(cell=visits, look=None).explode("cell").astype({"cell": "int64"})
                yield pd.concat([lying, looking])[["label_key", "vec_id", "copies", "vector", "home", "cell", "look"]]

    keyed = distinct.select(F.xxhash64("label", F.size("vector")).alias("label_key"), "vec_id", "copies", "vector")
    placed = keyed.mapInPandas(place, "label_key long, vec_id long, copies long, vector array<double>, home long, cell long, look binary")
    placed = space.write(placed)
    links = deal_cells(placed).groupBy("label_key", "cell", "block", "seeking_block")
    links = space.write(links.applyInPandas(lambda rows: _compare_cell(rows, least_cosine), "vec_id long, links long, with_id long"))

    parts = connected_components(links.select(F.col("vec_id").alias("a"), F.col("with_id").alias("b")), space)
    counts = links.groupBy(F.col("vec_id").alias("counted")).agg(F.sum("links").alias("links"))
    known = distinct.join(counts, F.col("vec_id") == F.col("counted"), "left").join(parts, F.col("vec_id") == F.col("node"), "left")
    known = space.write(known.select(
        F.col("label").alias("of_label"),
        F.col("vector").alias("of_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ))
    joined = plain.join(known, (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
