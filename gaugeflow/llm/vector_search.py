"""Exact top-k search by inner product with M-trees.

Vectors are lifted to one more dimension so that all have the same length; then
the nearest by Euclidean distance is the one of highest inner product. An M-tree
keeps the lifted vectors in pages. Every entry stores its covering radius and
its distance to the page's own centre, so the triangle inequality rules out most
entries before their distance to the query is computed. Pages are visited best
first until none can hold a better vector.

The table is cut into blocks of bounded size with a tree each; a query's answer
is the best of its answers from all trees.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a tree, queries that meet it at a time, and entries of a page.
TREE_ROWS = 8192
QUERY_ROWS = 2048
PAGE = 64
#: Float error allowed before a bound rules anything out, as a share of the distances.
SLACK = 1e-9


@dataclass
class Page:
    """Entries of one node: centres, covering radii, distances to this page's centre, and what lies below."""

    centres: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    below: list[Page] | None
    rows: np.ndarray


class MTree:
    """An M-tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.root = self._page(np.arange(len(points)), points[0])

    def _page(self, rows: np.ndarray, parent: np.ndarray) -> Page:
        points = self.points[rows]
        if len(rows) <= PAGE:
            return Page(points, np.zeros(len(rows)), np.linalg.norm(points - parent, axis=1), None, rows)
        # Spread the page's centres: each is the point farthest from those before it.
        n = min(PAGE, -(-len(rows) // (PAGE // 2)))
        near = np.linalg.norm(points - points[0], axis=1)
        chosen, owner = [0], np.zeros(len(rows), int)
        while len(chosen) < n and near.max() > 0:
            chosen.append(int(near.argmax()))
            away = np.linalg.norm(points - points[chosen[-1]], axis=1)
            owner[away < near] = len(chosen) - 1
            near = np.minimum(near, away)
        if len(chosen) == 1:  # all equal
            owner = np.arange(len(rows)) * n // len(rows)
            chosen = [int(np.flatnonzero(owner == i)[0]) for i in range(n)]
        centres = points[chosen]
        parts = [np.flatnonzero(owner == i) for i in range(len(chosen))]
        radii = np.array([near[part].max() for part in parts])
        below = [self._page(rows[part], centre) for part, centre in zip(parts, centres)]
        return Page(centres, radii, np.linalg.norm(centres - parent, axis=1), below, rows)

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that hold the k nearest points and all that tie with the last of them."""
        best: list[float] = []  # the k smallest distances so far, negated
        found: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = [(0.0, 0, self.root, float(np.linalg.norm(query - self.points[0])))]
        pushed = 1
        while waiting:
            least, _, page, to_centre = heapq.heappop(waiting)
            limit = -best[0] * (1 + SLACK) if len(best) == k else np.inf
            if least > limit:
                break
            open_ = np.flatnonzero(np.abs(to_centre - page.to_parent) - page.radii <= limit * (1 + SLACK))
            if not open_.size:
                continue
            away = np.linalg.norm(page.centres[open_] - query, axis=1)
            if page.below is None:
                found.append((away, page.rows[open_]))
                for x in np.sort(away)[:k]:
                    if len(best) < k:
                        heapq.heappush(best, -x)
                    elif -x > best[0]:
                        heapq.heapreplace(best, -x)
                    else:
                        break
                continue
            for i, x in zip(open_, away):
                bound = max(0.0, x - page.radii[i])
                if bound <= limit:
                    heapq.heappush(waiting, (bound, pushed, page.below[i], float(x)))
                    pushed += 1
        away, rows = np.concatenate([a for a, _ in found]), np.concatenate([r for _, r in found])
        return rows[away <= -best[0] * (1 + SLACK)] if len(best) == k else rows


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v.values.to_numpy()
    return out


def top_by_inner_product(df: DataFrame, is_query: Column, key: str, vector: str, k: int) -> DataFrame:
    """The k rows of highest inner product for each query row, among all rows but those with its own key.

    ``vector`` holds whole numbers; shorter vectors are read as if zeros
    followed. Rows with a null vector take no part. Returns ``query_id``,
    ``rank`` (from 1), ``key`` as ``vec_id``, and ``score``; equal scores are
    ranked by smaller key. A table without queries gives no rows.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("asks")).where("v is not null")
    size = rows.agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width"),
        F.max(F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)).alias("longest"),
    ).first()
    trees, groups = max(1, -(-size.n // TREE_ROWS)), max(1, -(-size.asked // QUERY_ROWS))
    width, longest = size.width, size.longest or 0

    def search(_, points: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if points.num_rows and queries.num_rows:
            x, ids = _matrix(points["v"], width), points["id"].to_numpy()
            lift = np.sqrt(np.maximum(longest - (x * x).sum(1), 0).astype(float))
            tree = MTree(np.column_stack((x.astype(float), lift)))
            for query, q in zip(queries["id"].to_pylist(), _matrix(queries["v"], width)):
                # One more than k, as the query itself may be among them.
                near = tree.nearest(np.append(q.astype(float), 0.0), k + 1)
                near = near[ids[near] != query]
                score = x[near] @ q
                first = np.lexsort((ids[near], -score))[:k]
                out["query_id"] += [query] * len(first)
                out["vec_id"] += ids[near[first]].tolist()
                out["score"] += score[first].tolist()
        return pa.table(out, pa.schema([(name, pa.int64()) for name in out]))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), every(groups).alias("part"))
    queries = rows.where("asks").select("id", "v", every(trees).alias("tree"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
    found = points.groupBy("tree", "part").cogroup(queries.groupBy("tree", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
