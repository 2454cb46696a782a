"""Exact top-k search by inner product with a cover tree over both sides.

A cover tree is built over a bounded sample of vectors.  Its leaves are cells;
every query and every candidate is assigned to its nearest cell, and each
node's covering radius is then measured over all rows, for queries and for
candidates apart.  The search goes down the tree with a pair of nodes, one of
queries and one of candidates.  A pair is dropped when no vectors within the
two radii can reach the worst k-th score that the node's queries already have
from a first look at their most promising cells.  What is left is scored in
blocks of bounded size, so results are exact whatever the sample was.

Vectors are scaled and rounded down to whole numbers.  Defined results for odd
input: vectors that are null or hold null or non-finite components take no
part; shorter vectors count as filled up with zeros; ties go to the smaller
id; with fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import read_table

#: Vectors that the tree is built from, and its largest number of leaves.
SAMPLE, CELLS = 4_096, 256
#: Rows of a block that is scored at once.
BLOCK = 4_096
#: Radius of a child relative to its parent.
SHRINK = 0.8
NOTHING = -np.inf


class CoverTree:
    """Nodes as lists: centre, children; leaves are numbered in tree order."""

    def __init__(self, points: np.ndarray):
        self.centres, self.children = [points[0]], [[]]
        open_nodes = [(self._radius(points, points[0]), 0, points)]
        leaves = 1
        while open_nodes and leaves < CELLS:
            open_nodes.sort(key=lambda node: node[:2])
            radius, node, members = open_nodes.pop()
            if radius <= 0:
                break
            # Farthest first: children lie more than the next radius apart and
            # cover all members within it.
            chosen = [self.centres[node]]
            near = ((members - chosen[0]) ** 2).sum(axis=1)
            owner = np.zeros(len(members), np.int64)
            while near.max() > (radius * SHRINK) ** 2 and leaves + len(chosen) <= CELLS:
                chosen.append(members[near.argmax()])
                apart = ((members - chosen[-1]) ** 2).sum(axis=1)
                owner[apart < near] = len(chosen) - 1
                near = np.minimum(near, apart)
            for number, centre in enumerate(chosen):
                self.centres.append(centre)
                self.children.append([])
                self.children[node].append(len(self.centres) - 1)
                own = members[owner == number]
                open_nodes.append((self._radius(own, centre), len(self.centres) - 1, own))
            leaves += len(chosen) - 1
        self.leaves: list[int] = []
        stack = [0]
        while stack:
            node = stack.pop()
            stack += self.children[node][::-1]
            if not self.children[node]:
                self.leaves.append(node)
        self.cells = np.array([self.centres[leaf] for leaf in self.leaves])

    @staticmethod
    def _radius(points: np.ndarray, centre: np.ndarray) -> float:
        return float(np.sqrt(((points - centre) ** 2).sum(axis=1).max())) if len(points) else 0.0

    def roll_up(self, leaf_values: np.ndarray, up) -> list[float]:
        """A value per node from its leaves': ``up(parent, [(child, value)])``."""
        values = [0.0] * len(self.centres)
        for leaf, value in zip(self.leaves, leaf_values):
            values[leaf] = float(value)
        for node in range(len(self.centres) - 1, -1, -1):
            if self.children[node]:
                values[node] = up(node, [(child, values[child]) for child in self.children[node]])
        return values

    def radii(self, leaf_radii: np.ndarray) -> list[float]:
        """Covering radii; below zero where a node holds no rows."""
        return self.roll_up(leaf_radii, lambda node, below: max(
            float(np.linalg.norm(self.centres[node] - self.centres[child])) + r if r >= 0 else -1.0 for child, r in below))

    def surviving(self, query_radii: np.ndarray, data_radii: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Which pairs of cells (queries, candidates) may hold a result."""
        wide, deep = self.radii(query_radii), self.radii(data_radii)
        least = self.roll_up(worst, lambda _, below: min(value for _, value in below))
        size = [float(np.linalg.norm(c)) for c in self.centres]
        cell = {leaf: number for number, leaf in enumerate(self.leaves)}
        alive, stack = np.zeros((len(self.leaves),) * 2, bool), [(0, 0)]
        while stack:
            one, two = stack.pop()
            if wide[one] < 0 or deep[two] < 0:
                continue
            most = float(self.centres[one] @ self.centres[two]) + wide[one] * size[two] + deep[two] * size[one] \
                + wide[one] * deep[two]
            if most * (1 + 1e-9) + 1e-3 < least[one]:
                continue
            if one in cell and two in cell:
                alive[cell[one], cell[two]] = True
            elif two in cell or one not in cell and wide[one] >= deep[two]:
                stack += [(child, two) for child in self.children[one]]
            else:
                stack += [(one, child) for child in self.children[two]]
        return alive


def _whole_numbers(column: pa.Array, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and their vectors scaled and rounded down."""
    rows, vectors = [], []
    for row, vector in enumerate(column.to_pylist()):
        if vector is not None and None not in vector and np.isfinite(vector).all():
            rows.append(row)
            vectors.append(np.pad(np.floor(scale * np.array(vector, np.float64)), (0, width - len(vector))))
    return np.array(rows, np.int64), np.array(vectors).reshape(-1, width)


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(queries).max() * np.abs(data).max() * queries.shape[1] < 2**53:
        return queries @ data.T
    return (queries.astype(np.int64) @ data.astype(np.int64).T).astype(np.float64)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest scores; ties to the left."""
    if scores.shape[1] > k:
        scores = np.where(scores >= np.partition(scores, -k, axis=1)[:, -k:][:, :1], scores, NOTHING)
    row, column = np.nonzero(scores > NOTHING)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _score_blocks(alive: np.ndarray, width: int, k: int):
    """Scores block pairs (query_rows, data_rows), only where cells survive."""
    def unpack(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.array([r["vec_id"] for r in rows], np.int64)
        order = np.argsort(ids)
        vectors = np.frombuffer(b"".join(r["vector"] for r in rows), np.float64).reshape(-1, width)
        return ids[order], np.array([r["cell"] for r in rows])[order], vectors[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, cells, queries = unpack(batch.column(0)[row].as_py())
                data_ids, data_cells, data = unpack(batch.column(1)[row].as_py())
                for cell in np.unique(cells):
                    mine, others = cells == cell, alive[cell][data_cells]
                    if not others.any():
                        continue
                    query_ids, other_ids = ids[mine], data_ids[others]
                    scores = _products(queries[mine], data[others])
                    scores[query_ids[:, None] == other_ids[None, :]] = NOTHING
                    at, to = _best(scores, k)
                    yield pa.record_batch([pa.array(query_ids[at]), pa.array(other_ids[to]),
                                           pa.array(scores[at, to].astype(np.int64))], ["query_id", "vec_id", "score"])

    return score


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best among all others.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    _, points = _whole_numbers(sample.column("embedding"), scale, max(width, 1))
    tree = CoverTree(points if len(points) else np.zeros((1, max(width, 1))))
    cells = len(tree.leaves)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _whole_numbers(batch.column(1), scale, width)
            if len(rows):
                cell = ((tree.cells ** 2).sum(axis=1) - 2 * found @ tree.cells.T).argmin(axis=1)
                away = np.sqrt(((found - tree.cells[cell]) ** 2).sum(axis=1))
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(cell.astype(np.int32)), pa.array(away),
                                       pa.array([v.tobytes() for v in found], pa.binary())], ["vec_id", "cell", "away", "vector"])

    rows = vectors.mapInArrow(assign, "vec_id long, cell int, away double, vector binary") \
        .withColumn("is_query", is_query).checkpoint()
    held, asked, data_radii, query_radii = np.zeros((4, cells))
    data_radii -= 1
    query_radii -= 1
    for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q"), F.max("away").alias("far"),
                                      F.max(F.when(F.col("is_query"), F.col("away"))).alias("query_far")).collect():
        held[r["cell"]], asked[r["cell"]], data_radii[r["cell"]] = r["n"], r["q"], r["far"]
        query_radii[r["cell"]] = -1 if r["query_far"] is None else r["query_far"]

    def packed(of: DataFrame, counts: np.ndarray, name: str) -> tuple[DataFrame, np.ndarray]:
        """Neighbouring cells together up to BLOCK rows; larger ones split."""
        pack = np.floor((np.cumsum(counts) - counts / 2) / BLOCK).astype(int)
        splits = np.ceil(np.bincount(pack, counts) / BLOCK).clip(1).astype(int)
        number = F.element_at(F.array(*map(F.lit, pack.tolist())), F.col("cell") + 1)
        part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, splits.tolist())), number + 1))
        return of.groupBy(number.alias(f"{name}_pack"), part.alias(f"{name}_part")) \
            .agg(F.collect_list(F.struct("vec_id", "cell", "vector")).alias(f"{name}_rows")), pack

    queries, query_pack = packed(rows.where("is_query"), asked, "query")
    data, data_pack = packed(rows, held, "data")

    def search(alive: np.ndarray) -> DataFrame:
        pairs = sorted({(int(query_pack[a]), int(data_pack[b])) for a, b in zip(*np.nonzero(alive))})
        table = spark.createDataFrame(pairs, "query_pack int, data_pack int")
        return queries.join(table, "query_pack").join(data, "data_pack").select("query_rows", "data_rows") \
            .mapInArrow(_score_blocks(alive, width, k), "query_id long, vec_id long, score long")

    # First look: the cells whose centres promise most, until they hold 2k rows.
    promising = np.zeros((cells, cells), bool)
    for cell in np.flatnonzero(asked):
        order = np.argsort(-(tree.cells @ tree.cells[cell]), kind="stable")
        promising[cell, order[:int(np.searchsorted(np.cumsum(held[order]), 2 * k)) + 1]] = True
    first = _top(search(promising), k).checkpoint()
    worst = np.where(asked > 0, NOTHING, np.inf)  # cells without queries rule nothing in
    scores = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    known = rows.where("is_query").select("vec_id", "cell").join(scores, F.col("vec_id") == F.col("query_id"), "left")
    for r in known.groupBy("cell").agg(F.min("least").alias("least"), F.min(F.coalesce("n", F.lit(0))).alias("n")).collect():
        worst[r["cell"]] = r["least"] if r["n"] >= k else NOTHING
    alive = tree.surviving(query_radii, data_radii, worst) & ~promising
    found = first.select("query_id", "vec_id", "score").union(search(alive))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, source: str) -> DataFrame:
    return top_products(read_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)
