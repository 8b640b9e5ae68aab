"""Exact top-k search by inner product, with a KD-tree per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailframes.llm.tables import read_table

MAX_SHARD = 1 << 16
MIN_SHARD = 1 << 10
NOTHING = np.iinfo(np.int64).min


class KDTree:
    """Median splits down to small leaves; every node has the tight bounding box of its points.

    Nodes are numbered from the root on; ``children[n]`` is the first of two
    neighbours, or -1 for a leaf, whose points are ``order[start[n]:stop[n]]``.
    """

    def __init__(self, points: np.ndarray, leaf: int = 128):
        self.points, self.order = points, np.arange(len(points))
        self.start, self.stop, self.children, low, high = [0], [len(points)], [-1], [], []
        node = 0
        while node < len(self.start):
            a, b = self.start[node], self.stop[node]
            own = points[self.order[a:b]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            axis = int((high[-1] - low[-1]).argmax())
            if b - a > leaf and high[-1][axis] > low[-1][axis]:
                middle = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(own[:, axis], middle)]
                self.children[node] = len(self.start)
                self.start += [a, a + middle]
                self.stop += [a + middle, b]
                self.children += [-1, -1]
            node += 1
        self.low, self.high, self.children = np.array(low), np.array(high), np.array(self.children)

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> np.ndarray:
        """Per query, its ``k`` best keys in descending order, ``NOTHING`` where there are fewer.

        With n points, the key of the point at place p is ``score * n + n - 1 - p``:
        it orders by score, then by the smaller place.  ``own`` is the place of the
        query itself or -1; scores under ``floor`` are not wanted.

        Each query keeps a frontier of nodes and opens the one with the highest
        possible score first.  It is done when no node can reach its k-th score.
        All queries take their steps together, those at one leaf in one product.
        """
        n, rows = len(self.points), np.arange(len(queries))
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        frontier = np.full(bounds.shape, -np.inf)
        frontier[:, 0] = bounds[:, 0]
        best = np.full((len(queries), k), NOTHING)
        kth = floor.astype(np.float64)
        active = rows
        while len(active):
            node = frontier[active].argmax(axis=1)
            going = frontier[active, node] >= np.maximum(kth[active], -np.finfo(np.float64).max)
            active, node = active[going], node[going]
            frontier[active, node] = -np.inf
            inner = self.children[node] >= 0
            for side in (0, 1):
                child = self.children[node[inner]] + side
                frontier[active[inner], child] = bounds[active[inner], child]
            for leaf in np.unique(node[~inner]):
                at = active[~inner][node[~inner] == leaf]
                places = self.order[self.start[leaf]:self.stop[leaf]]
                scores = (queries[at] @ self.points[places].T).astype(np.int64)
                keys = np.where(places == own[at, None], NOTHING, scores * n + (n - 1 - places))
                both = np.concatenate([best[at], keys], axis=1)
                best[at] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                least = best[at].min(axis=1)
                kth[at] = np.where(least > NOTHING, np.maximum(kth[at], least // n), kth[at])
        return np.sort(best, axis=1)[:, ::-1]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector: str = "embedding",
          scale: int = 64, query_block: int = 2048, pilot: int = 1024) -> DataFrame:
    """Rows (query_id, rank, id, score): each query's ``k`` highest scores over all vectors.

    Components are turned into ``floor(scale * x)``; the score is the integer
    inner product, ties go to the smaller id, and a query never finds rows of
    its own id.  Vectors that are null, empty or hold null or non-finite
    components take no part; vectors meet only those of their own length.
    Where rows repeat a query id, the smallest vector asks.  Other columns are
    left out.

    Vectors are spread over shards by a hash of their id, queries over blocks,
    and every (shard, block) is one group of bounded size.  Each query carries
    a floor, its k-th score among ``pilot`` vectors, so that shards can leave
    out whole subtrees from the start.
    """
    spark = vectors.sparkSession
    whole = lambda df: df.where(usable(F.col(vector))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v")).where("id is not null")
    points, asked = whole(vectors), whole(queries).groupBy("id").agg(F.min("v").alias("v"))

    first = spark.sparkContext.broadcast(
        [(r.id, np.array(r.v, dtype=np.float64)) for r in points.orderBy(F.xxhash64("id"), "id").limit(pilot).collect()])

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            floors = np.full(len(batch), -np.inf)
            sizes = batch["v"].map(len).to_numpy()
            for size in np.unique(sizes):
                known = [(i, v) for i, v in first.value if len(v) == size]
                if len(known) > k:
                    at = sizes == size
                    scores = np.stack(batch["v"][at]).astype(np.float64) @ np.stack([v for _, v in known]).T
                    scores[np.array([i for i, _ in known]) == batch["id"].to_numpy()[at, None]] = -np.inf
                    floors[at] = np.partition(scores, len(known) - k, axis=1)[:, -k]
            yield batch.assign(floor=floors)

    total, most = points.count(), 4 * spark.sparkContext.defaultParallelism
    shards = max(1, -(-total // MAX_SHARD), min(most, total // MIN_SHARD))
    blocks = max(1, -(-asked.count() // query_block))
    place = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.select("id", "v", F.size("v").alias("size"), place(shards).alias("shard"), every(blocks).alias("block"))
    right = (asked.mapInPandas(with_floor, "id bigint, v array<bigint>, floor double")
             .select("id", "v", "floor", F.size("v").alias("size"), place(blocks).alias("block"),
                     every(shards).alias("shard")))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        shard = shard.sort_values("id", ignore_index=True)
        ids, asking = shard["id"].to_numpy(), block["id"].to_numpy()
        tree = KDTree(np.stack(shard["v"]).astype(np.float64))
        # Rows that repeat the query's id stand together; each is left out below.
        at = np.minimum(ids.searchsorted(asking), len(ids) - 1)
        copies = int(shard["id"].value_counts().iloc[0])
        best = tree.search(np.stack(block["v"]).astype(np.float64), np.where(ids[at] == asking, at, -1),
                           block["floor"].to_numpy(), k + copies - 1)
        rows, columns = np.nonzero(best > NOTHING)
        keys = best[rows, columns]
        found = pd.DataFrame({"query_id": asking[rows], "id": ids[len(ids) - 1 - keys % len(ids)],
                              "score": keys // len(ids)})
        return found[found["query_id"] != found["id"]]

    keys = ["size", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest-scoring embeddings for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
