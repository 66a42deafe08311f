"""Exact search for the vectors with the highest inner products, by trees of metric balls.

Inner products are turned into distances: with one more coordinate that gives all stored vectors the same
length, the nearest vector has the highest product. Vectors are dealt to trees of bounded size. A tree
holds them in pages; each page has a pivot, a covering radius and its pivot's distance to the parent's.
A query visits pages in order of the best product they can hold and stops at the first that cannot beat
what it has. The stored distance to the parent rules many pages out before their own distance is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREE_SIZE = 8_192  # vectors of one tree
BLOCK_SIZE = 8_192  # queries that search a tree in one task
FANOUT = 16
LEAF_SIZE = 128


@dataclass
class Page:
    """A ball of vectors: all within ``radius`` of ``pivot``, whose distance to the parent's pivot is kept."""

    pivot: np.ndarray
    radius: float
    to_parent: float
    rows: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)

    def arrange(self) -> None:
        """Children's pivots, radii and parent distances as arrays."""
        self.pivots = np.array([child.pivot for child in self.children])
        self.radii = np.array([child.radius for child in self.children])
        self.to_own = np.array([child.to_parent for child in self.children])


class Tree:
    """Vectors of integers under their inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        values = self.vectors.astype(np.float64)
        norms = (values**2).sum(axis=1)
        self.level = norms.max(initial=0.0)  # squared length of every vector with its added coordinate
        self.points = np.column_stack([values, np.sqrt(self.level - norms)])
        self.root = self._page(np.arange(len(ids)), self.points.mean(axis=0) if len(ids) else np.zeros(1), 0.0)

    def _page(self, rows: np.ndarray, pivot: np.ndarray, to_parent: float) -> Page:
        away = np.sqrt(((self.points[rows] - pivot) ** 2).sum(axis=1))
        page = Page(pivot, float(away.max(initial=0.0)), to_parent)
        if len(rows) <= LEAF_SIZE or page.radius == 0:
            page.rows = np.sort(rows)
            return page
        pivots = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        near = (pivots**2).sum(axis=1) - 2 * self.points[rows] @ pivots.T
        nearest = near.argmin(axis=1)
        groups = [rows[nearest == i] for i in range(FANOUT)]
        if max(map(len, groups)) == len(rows):  # pivots too alike to divide the page: halve it by distance
            order = rows[np.argsort(away, kind="stable")]
            groups = np.array_split(order, 2)
        for group in groups:
            if len(group):
                centre = self.points[group].mean(axis=0)
                page.children.append(self._page(group, centre, float(np.sqrt(((centre - pivot) ** 2).sum()))))
        page.arrange()
        return page

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) without the row of id ``own``, highest score first and then smallest id."""
        point = np.append(query.astype(np.float64), 0.0)
        length = float(point @ point)
        slack = 1e-6 * (length + self.level + 1)  # more than rounding can take away

        def best_score(distance: np.ndarray | float) -> np.ndarray | float:
            """The highest product of the query with anything at this distance or farther."""
            return (length + self.level - distance**2) / 2 + slack

        found: list[tuple[int, int]] = []  # heap of (score, -id): the worst is first
        queue = [(-np.inf, 0, float(np.sqrt(((point - self.root.pivot) ** 2).sum())), self.root)]
        pushed = 1
        while queue:
            bound, _, distance, page = heapq.heappop(queue)
            if len(found) == k and -bound < found[0][0]:
                break
            if page.rows is not None:
                scores = self.vectors[page.rows] @ query
                worth = np.flatnonzero(scores >= found[0][0]) if len(found) == k else np.arange(len(scores))
                if len(worth) > 4 * k:  # only the best of a page count; ids ascend, so a stable order keeps the smallest
                    worth = worth[np.argsort(-scores[worth], kind="stable")[: k + 1 + int((self.ids[page.rows] == own).sum())]]
                for i in worth:
                    item = (int(scores[i]), -int(self.ids[page.rows[i]]))
                    if -item[1] == own:
                        continue
                    if len(found) < k:
                        heapq.heappush(found, item)
                    elif item > found[0]:
                        heapq.heapreplace(found, item)
                continue
            least = found[0][0] if len(found) == k else -np.inf
            # The triangle inequality over the parent's pivot needs no new distance.
            open_pages = np.flatnonzero(best_score(np.maximum(np.abs(distance - page.to_own) - page.radii, 0)) >= least)
            distances = np.sqrt(((page.pivots[open_pages] - point) ** 2).sum(axis=1))
            bounds = best_score(np.maximum(distances - page.radii[open_pages], 0))
            for i, away, top in zip(open_pages, distances, bounds):
                if top >= least:
                    heapq.heappush(queue, (-float(top), pushed, float(away), page.children[i]))
                    pushed += 1
        return [(score, -negative) for score, negative in sorted(found, reverse=True)]


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a component that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` stored vectors with the highest inner product for each query, its own row left out.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); rows without either take no part.
    Shorter vectors count as filled up with zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``. A query with fewer than ``k`` others gets them all.
    Of several queries with one id, the smallest vector asks.

    Vectors and queries are dealt to groups of bounded size, and each group of vectors meets each group of
    queries once: no task holds more than one of each, and only ``k`` rows a query leave it.
    """
    vectors, queries = (df.select("vec_id", "vector").where("vec_id is not null and vector is not null") for df in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    trees = max(1, -(-vectors.count() // TREE_SIZE))
    blocks = max(1, -(-queries.count() // BLOCK_SIZE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored_side = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(trees)).cast("int")).withColumn("block", every(blocks))
    asking_side = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("tree", every(trees))

    def matrix(rows: pa.Table, width: int) -> np.ndarray:
        column = rows.column("vector").combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(sizes), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def search(stored_rows: pa.Table, asking: pa.Table) -> pa.Table:
        out: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
        if stored_rows.num_rows and asking.num_rows:
            width = max(max(map(len, rows.column("vector"))) for rows in (stored_rows, asking))
            tree = Tree(stored_rows.column("vec_id").to_numpy(), matrix(stored_rows, width))
            for own, query in zip(asking.column("vec_id").to_pylist(), matrix(asking, width)):
                for score, other in tree.search(own, query, k):
                    out["query_id"].append(own)
                    out["vec_id"].append(other)
                    out["score"].append(score)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = (
        stored_side.groupBy("tree", "block")
        .cogroup(asking_side.groupBy("tree", "block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
