"""Near-duplicate embeddings: all pairs above a cosine threshold, by dual traversal of cover trees.

Vectors are cut into cells of bounded size around pivots, and each cell becomes a
small cover tree: nested levels of nodes whose radii halve. Two cells are compared
by walking both trees at once. A pair of nodes is dropped when the distance of
their centres exceeds both covering radii and the threshold together, and taken
as a whole when even their farthest members are within the threshold. What is
left is compared exactly, so no linked pair is lost and none is added.

Every task sees two blocks of cells at a time and returns one row per linked vector: how many
vectors it is linked to and one member of its group. Large groups of near copies
are thus never written out as pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.llm.components import connected_components
from pointstream.llm.tables import id_key, id_value, stored

COSINE = 0.95
CELL_VECTORS = 4096
# Vectors of a block of cells at most; a task holds two blocks.
BLOCK_BYTES = 1 << 26
# Rows compared at once; bounds a task's memory to a few hundred bytes per vector and row.
ROWS_PER_STEP = 256
# Pairs of small nodes compared at once.
PAIRS_PER_STEP = 1 << 16
ROUNDING = 1e-9
TREE_SCHEMA = (
    "cell string, centre array<double>, radius double, ids array<bigint>, copies array<bigint>, vectors binary,"
    " bounds array<array<int>>, radii array<array<double>>"
)


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """The distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Splits points into groups, each within ``radius`` of its first member; the first point stays first."""
    groups, left = [], np.arange(len(points))
    while len(left):
        near = chord(points[left] @ points[left[0]]) <= radius
        near[0] = True
        groups.append(left[near])
        left = left[~near]
    return groups


@dataclass
class CoverTree:
    """A cell's vectors in tree order. Node n of a level holds ``bounds[level][n:n+2]``; its first vector is its centre."""

    ids: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    bounds: list[np.ndarray]
    radii: list[np.ndarray]

    @staticmethod
    def build(ids: np.ndarray, copies: np.ndarray, points: np.ndarray, within: float) -> CoverTree:
        """Halves the radius until all members of a node are within ``within`` of each other."""
        order, bounds, radius = np.arange(len(ids)), [np.array([0, len(ids)])], 1.0
        levels = []
        while not levels or 4 * radius > within:
            parts = [order[a:b][g] for a, b in zip(bounds[-1], bounds[-1][1:]) for g in ([np.zeros(1, int)] if b - a == 1 else cover(points[order[a:b]], radius))]
            order = np.concatenate(parts)
            bounds.append(np.cumsum([0, *map(len, parts)]))
            levels.append(radius)
            radius /= 2
        points, bounds = points[order], bounds[1:]
        far = lambda a, b: 0.0 if b - a == 1 else float(chord(points[a:b] @ points[a]).max())
        return CoverTree(ids[order], copies[order], points, bounds, [np.array([far(a, b) for a, b in zip(c, c[1:])]) for c in bounds])

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) of the nodes one level down that make up each node."""
        below, bounds = self.bounds[level + 1], self.bounds[level]
        return np.searchsorted(below, bounds[nodes]), np.searchsorted(below, bounds[nodes + 1])


class PairLinks:
    """Links between two trees, or within one: a count per vector, and the groups that they form."""

    def __init__(self, a: CoverTree, b: CoverTree, cosine: float):
        self.a, self.b, self.cosine, self.reach = a, b, cosine, float(chord(cosine))
        self.same = a is b
        self.shift = 0 if self.same else len(a.ids)
        self.counts = np.zeros(self.shift + len(b.ids), dtype=np.int64)
        self.group = np.arange(len(self.counts))
        self._visit(0, (0, len(a.radii[0])), (0, len(b.radii[0])))

    def _visit(self, level: int, in_a: tuple[int, int], in_b: tuple[int, int]) -> None:
        """Compares all nodes of two ranges of a level."""
        a, b = self.a, self.b
        starts_b, radii_b = b.bounds[level][slice(*in_b)], b.radii[level][slice(*in_b)]
        for first in range(*in_a, ROWS_PER_STEP):
            last = min(first + ROWS_PER_STEP, in_a[1])
            cosines = a.points[a.bounds[level][first:last]] @ b.points[starts_b].T
            rows, columns = np.nonzero(chord(cosines) <= a.radii[level][first:last, None] + radii_b + self.reach + ROUNDING)
            self._meet(level, first + rows, in_b[0] + columns, cosines[rows, columns])

    def _meet(self, level: int, i: np.ndarray, j: np.ndarray, cosines: np.ndarray) -> None:
        """Links, drops or descends into pairs of nodes, given with the cosines of their centres."""
        a, b = self.a, self.b
        distance, spread = chord(cosines), a.radii[level][i] + b.radii[level][j]
        starts_a, starts_b = a.bounds[level][i], b.bounds[level][j]
        single = (a.bounds[level][i + 1] - starts_a == 1) & (b.bounds[level][j + 1] - starts_b == 1)
        linked = single & (cosines >= self.cosine)
        self._link(starts_a[linked], starts_b[linked])
        open_ = ~single & (distance <= spread + self.reach + ROUNDING)
        whole = open_ & ((distance + spread <= self.reach - ROUNDING) | (level + 1 == len(a.radii)))
        for pair in zip(i[whole], j[whole]):
            self._compare(level, *pair)
        if (deeper := open_ & ~whole).any():
            self._descend(level, i[deeper], j[deeper])

    def _descend(self, level: int, i: np.ndarray, j: np.ndarray) -> None:
        """Compares the children of each pair of nodes, those of many small pairs at once."""
        (a0, a1), (b0, b1) = self.a.children(level, i), self.b.children(level, j)
        sizes = (a1 - a0) * (b1 - b0)
        for n in np.flatnonzero(sizes > PAIRS_PER_STEP // 16):
            self._visit(level + 1, (a0[n], a1[n]), (b0[n], b1[n]))
        small = np.flatnonzero(sizes <= PAIRS_PER_STEP // 16)
        steps = np.cumsum(sizes[small]) // PAIRS_PER_STEP
        for some in np.split(small, np.flatnonzero(np.diff(steps)) + 1):
            pair = np.repeat(some, sizes[some])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
            down, across = np.divmod(place, (b1 - b0)[pair])
            i, j = a0[pair] + down, b0[pair] + across
            points_a, points_b = self.a.points[self.a.bounds[level + 1][i]], self.b.points[self.b.bounds[level + 1][j]]
            self._meet(level + 1, i, j, np.einsum("ij,ij->i", points_a, points_b))

    def _compare(self, level: int, i: int, j: int) -> None:
        """Compares all members of two nodes."""
        (a0, a1), (b0, b1) = self.a.bounds[level][i : i + 2], self.b.bounds[level][j : j + 2]
        for start in range(a0, a1, ROWS_PER_STEP):
            end = min(start + ROWS_PER_STEP, a1)
            rows, columns = np.nonzero(self.a.points[start:end] @ self.b.points[b0:b1].T >= self.cosine)
            self._link(start + rows, b0 + columns)

    def _link(self, i: np.ndarray, j: np.ndarray) -> None:
        if self.same:
            i, j = i[i != j], j[i != j]
        if not len(i):
            return
        np.add.at(self.counts, i, self.b.copies[j])
        if not self.same:
            np.add.at(self.counts, self.shift + j, self.a.copies[i])
        i, j = self.group[i], self.group[self.shift + j]
        while (i != j).any():
            low = np.arange(len(self.group))
            np.minimum.at(low, np.maximum(i, j), np.minimum(i, j))
            while (low[low] != low).any():
                low = low[low]
            self.group, i, j = low[self.group], low[i], low[j]

    def rows(self) -> pd.DataFrame:
        """``id``, ``links`` and ``other`` (a member of its group) of every linked vector."""
        ids = self.a.ids if self.same else np.concatenate([self.a.ids, self.b.ids])
        linked = np.flatnonzero(self.counts)
        return pd.DataFrame({"id": ids[linked], "links": self.counts[linked], "other": ids[self.group[linked]]})


def unit_vectors(column: pd.Series, length: int) -> np.ndarray:
    """Rows scaled to length 1 in double precision, padded with zeros to ``length``."""
    out = np.zeros((len(column), length))
    for row, vector in zip(out, column):
        row[: len(vector)] = vector / np.abs(vector).max()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def cover_trees(points: DataFrame, length: int, cell_vectors: int, cosine: float) -> DataFrame:
    """Cuts ``id``, ``vector``, ``copies`` rows into cells of about ``cell_vectors`` and builds their trees.

    One pivot per ``cell_vectors`` vectors, chosen by a hash of the id, goes to every task. Cells that
    a dense region overfills are split at random.
    """
    n_cells = math.ceil(points.count() / cell_vectors)
    pivots = points.orderBy(F.xxhash64("id")).limit(n_cells).select("vector").toPandas()["vector"]
    pivots = unit_vectors(pivots, length)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series((unit_vectors(vectors, length) @ pivots.T).argmax(axis=1))

    placed = stored(points.withColumn("pivot", nearest("vector")), "vector-cells")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / cell_vectors).alias("parts"))
    cell = F.concat_ws("-", "pivot", F.pmod(F.xxhash64("id"), "parts"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        tree = CoverTree.build(rows["id"].to_numpy(), rows["copies"].to_numpy(), unit_vectors(rows["vector"], length), float(chord(cosine)))
        centre = tree.points[0]
        reach = float(chord(tree.points @ centre).max())
        values = [rows["cell"].iloc[0], centre, reach, tree.ids, tree.copies, tree.points.tobytes(), [b.astype(np.int32) for b in tree.bounds], tree.radii]
        return pd.DataFrame([values], columns=["cell", "centre", "radius", "ids", "copies", "vectors", "bounds", "radii"])

    celled = placed.join(F.broadcast(parts), "pivot").select(cell.alias("cell"), "id", "vector", "copies")  # one row per pivot
    return stored(celled.groupBy("cell").applyInPandas(build, TREE_SCHEMA), "cover-trees")


def near_cells(trees: DataFrame, length: int, cosine: float, cell_vectors: int) -> DataFrame:
    """Which cells a task needs to compare two blocks of cells: ``low``, ``high`` (the blocks), ``block``, ``cell``.

    Only cells whose covering radii let a link exist meet. A cell is copied once per block that it
    meets. Blocks grow with the number of cells, up to :data:`BLOCK_BYTES`, so that there are few.
    """
    tops = trees.select("cell", "centre", "radius").orderBy("cell").toPandas()  # one row per cell_vectors vectors
    cells, radii = tops["cell"].to_numpy(), tops["radius"].to_numpy()
    centres = np.stack(tops["centre"].to_numpy())
    size = min(math.isqrt(len(cells)), BLOCK_BYTES // (8 * length * cell_vectors))
    blocks = np.arange(len(cells)) // max(1, size)

    def meetings(batches):
        for batch in batches:
            found = set()
            for n, centre, radius in zip(np.searchsorted(cells, batch["cell"]), batch["centre"], batch["radius"]):
                near = np.flatnonzero(chord(centres @ centre) <= radii + radius + chord(cosine) + ROUNDING)
                found.update((min(blocks[n], other), max(blocks[n], other), blocks[n], cells[n]) for other in np.unique(blocks[near]))
            yield pd.DataFrame(list(found), columns=["low", "high", "block", "cell"])

    return trees.select("cell", "centre", "radius").mapInPandas(meetings, "low int, high int, block int, cell string")


def vector_links(points: DataFrame, length: int, cosine: float, cell_vectors: int) -> DataFrame:
    """``id``, ``links``, ``other`` rows, from each two blocks of cells that can hold a link."""
    trees = cover_trees(points, length, cell_vectors, cosine)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (
            [CoverTree(r.ids, r.copies, np.frombuffer(r.vectors).reshape(-1, length), list(r.bounds), list(r.radii)) for r in rows[rows["block"] == block].itertuples()]
            for block in key
        )
        pairs = combinations_with_replacement(low, 2) if key[0] == key[1] else product(low, high)
        return pd.concat([PairLinks(a, b, cosine).rows() for a, b in pairs] or [pd.DataFrame(columns=["id", "links", "other"])])

    meetings = stored(near_cells(trees, length, cosine, cell_vectors), "cell-meetings")
    return meetings.join(trees, "cell").groupBy("low", "high").applyInPandas(compare, "id bigint, links bigint, other bigint")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Links all vectors with a cosine of at least ``cosine`` (over 0.5) and groups them.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns one row
    per row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links, itself included) and ``kept``, true for that one.

    Vectors that are NULL, empty or all zero, or hold a NULL, NaN or infinite
    component link with nothing. A shorter vector counts as filled up with
    zeros. A NULL ``vec_id`` counts as the largest. An empty table gives an
    empty result.
    """
    sound = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    rows = embeddings.select(id_key("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = stored(rows.withColumn("vector", F.expr(f"if({sound}, vector, NULL)")), "vectors")
    # Equal vectors are one point with a number of copies. Points get ids of their own, as a vec_id can be missing or shared.
    points = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    points = stored(points.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    length = points.agg(F.max(F.size("vector"))).first()[0]
    schema = "id bigint, links bigint, other bigint"
    links = vector_links(points, length, cosine, cell_vectors) if length else embeddings.sparkSession.createDataFrame([], schema)
    links = stored(links, "vector-links")

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    smallest = groups.join(points.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("smallest"))
    groups = groups.join(stored(smallest, "group-firsts"), "component").select("id", "smallest")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = points.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component")
    )
    grouped = rows.join(found, "vector", "left").withColumn("component", F.coalesce("component", "id"))
    result = grouped.select(
        id_value("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), id_value("component").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
