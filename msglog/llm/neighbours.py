"""Approximate nearest neighbours by cosine with vantage-point trees.

Vectors are dealt over shards, and every shard builds a tree: a node splits its
vectors at the median distance from one of them.  A search goes into the nearer
side first.  By the triangle inequality the other side can be skipped if it lies
farther away than the neighbours found so far; ``relax`` scales that gap, so that
more is skipped.  With ``relax`` = 1 the search is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.llm.common import mix64
from msglog.tables import load

NEAREST = 5
RELAX = 2.0
# Each search finds so many more than asked; cosines that rounding can't tell apart are then ranked exactly.
MARGIN = 5

# A task builds the tree of at most about so many vectors and searches it for so many queries.
SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 15
LEAF = 512

# Cosines that differ by less count as equal when neighbours are ranked.
DIGITS = 12


class Search:
    """A tree over unit vectors, and the nearest that its queries have found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.ids, self.vectors, self.query_ids, self.queries, self.k, self.relax = ids, vectors, query_ids, queries, k, relax
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self) -> None:
        self._visit(self._tree(np.arange(len(self.ids))), np.arange(len(self.queries)))

    def _tree(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre, rest = rows[0], rows[1:]
        gaps = self._gaps(self.vectors[rest], self.vectors[centre])
        radius = np.median(gaps)
        inner = gaps <= radius
        if inner.all():
            inner = gaps < radius
            if not inner.any():
                return rows
            radius = gaps[inner].max()
        return centre, radius, self._tree(rest[inner]), gaps[~inner].min(), self._tree(rest[~inner])

    @staticmethod
    def _gaps(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (vectors @ centre)))

    def _visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            self._offer(asking, node)
            return
        centre, inner_to, inner, outer_from, outer = node
        self._offer(asking, np.array([centre]))
        gaps = self._gaps(self.queries[asking], self.vectors[centre])
        inside = gaps - inner_to <= outer_from - gaps
        self._visit(inner, asking[inside])
        self._visit(outer, asking[~inside])
        reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(self.scores[asking, -1], -1))) + 1e-7
        self._visit(outer, asking[inside & ((outer_from - gaps) * self.relax <= reach)])
        self._visit(inner, asking[~inside & ((gaps - inner_to) * self.relax <= reach)])

    def _offer(self, asking: np.ndarray, rows: np.ndarray) -> None:
        for part in np.array_split(asking, -(-len(asking) * len(rows) // (1 << 20))):
            scores = self.queries[part] @ self.vectors[rows].T
            nearer = scores.max(1) >= self.scores[part, -1] - 10.0**-DIGITS
            part, scores = part[nearer], np.round(scores[nearer], DIGITS)
            ids = np.broadcast_to(self.ids[rows], scores.shape)
            scores = np.where(ids == self.query_ids[part, None], -np.inf, scores)
            scores, ids = np.hstack((self.scores[part], scores)), np.hstack((self.found[part], ids))
            best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
            self.scores[part] = np.take_along_axis(scores, best, 1)
            self.found[part] = np.take_along_axis(ids, best, 1)


def _units(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.array(column.combine_chunks().flatten().to_numpy()).reshape(len(column), -1)
    largest = np.abs(vectors).max(1, keepdims=True)
    return vectors, (scaled := vectors / largest) / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search_shard(table: pa.Table, k: int, relax: float) -> pa.Table:
    table = table.sort_by("vec_id")
    asks = table["asks"].to_numpy()
    ids = table["vec_id"].to_numpy()
    vectors, units = _units(table["vector"])
    # Of equal vectors only the smallest ids can be an answer; one may be the query's own.
    marks = mix64(vectors.view(np.uint64) + np.arange(vectors.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)
    stored = np.flatnonzero(~asks)
    order = np.argsort(marks[stored], kind="stable")
    index = np.arange(len(order))
    first = np.where(np.concatenate(([True], np.diff(marks[stored][order]) != 0))[: len(order)], index, 0)
    stored = np.sort(stored[order[index - np.maximum.accumulate(first) <= k]]) if len(order) else stored
    # A random order makes the first vector of any part a random vantage point.
    stored = stored[np.argsort(mix64(ids[stored].astype(np.uint64)))]
    search = Search(ids[stored], units[stored], ids[asks], units[asks], k, relax)
    if len(stored):
        search.run()
    hit = np.isfinite(search.scores)
    query = np.repeat(ids[asks], hit.sum(1))
    return pa.table({"query_id": query, "vec_id": search.found[hit], "near": search.scores[hit]})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def cosine(one: Column, other: Column) -> Column:
    """The cosine of two vectors in double precision."""
    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    dot = total(F.zip_with(one, other, lambda a, b: a * b))
    return dot / (F.sqrt(total(F.transform(one, lambda a: a * a))) * F.sqrt(total(F.transform(other, lambda a: a * a))))


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST, relax: float = RELAX, column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``queries`` selects, nearest first.

    Vectors that are null, zero or hold a null or non-finite component take no part,
    and vectors are compared with those of their own length only.  Equal cosines are
    ranked by the smaller ``vec_id``; rows that repeat an id count once, with the
    smallest of their vectors.  With fewer than ``k`` other vectors, all are returned.
    """
    vector = F.col(column).cast("array<double>")
    rows = (
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
        .where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    )
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    # At least one shard per core, so that small tables are spread as well.
    shards = max(-(-counts[0] // SHARD_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = max(-(-counts[1] // QUERY_ROWS), 1)

    def dealt(salt: int, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(parts)).cast("int")

    stored = rows.withColumns({"shard": dealt(1, shards), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(False)})
    asking = rows.where("asks").withColumns({"block": dealt(2, blocks), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    found = (
        stored.unionByName(asking).groupBy(F.size("vector"), "shard", "block")
        .applyInArrow(lambda table: _search_shard(table, k + MARGIN, relax), "query_id long, vec_id long, near double")
    )
    near = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    likely = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + MARGIN)
    one = rows.select("vec_id", "vector")
    scored = (
        likely.join(one.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query_id").join(one, "vec_id")
        .select("query_id", "vec_id", cosine(F.col("asked"), F.col("vector")).alias("score"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among a folder's ``embeddings``."""
    return nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
