"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors lie in lists around centroids, and a query is compared with those of the
nearest lists. All vectors are rotated at random, so the first dimensions of a
difference tell how long it is likely to be. A list's vectors are scanned in
blocks of dimensions: after each block, a hypothesis test on the partial
distance drops candidates that are almost surely farther than a bound on the
query's k-th neighbour. Those that remain are measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm import texts

#: Vectors that centroids are fitted on, and that bound the k-th distance, at most.
TRAINING_VECTORS, ANCHORS = 20_000, 4096
#: Lists at most; there are about as many as the root of the number of vectors.
LISTS = 1024
#: Share of its nearest neighbours that a query's lists must hold, measured on some training vectors. The
#: fewest lists that do are probed: few where vectors have clusters, many where they have none.
HELD, MEASURED = 0.97, 1000
#: Vectors that a query is compared with, at least, about; smaller tables are compared whole.
COMPARED = 2000
#: Vectors of a list that one task holds at once, about.
PART = 50_000
#: A candidate is dropped when its partial distance exceeds the expected one by so many standard errors.
DOUBT = 2.5
STEPS = (8, 16, 32)
#: Rounding error of a squared distance, at most, as a share of the squared lengths of both vectors.
ROUNDING = 4e-6


class Index:
    """Centroids, a rotation, and anchors: some vectors with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int, held: float = HELD) -> None:
        rng = np.random.default_rng(0)
        size = vectors.shape[1]
        self.rotation = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.float32)
        self.anchor_ids, self.anchors = ids[:ANCHORS], vectors[:ANCHORS]
        lists = min(LISTS, len(vectors), int(count**0.5) + 1)
        self.centroids = vectors[rng.choice(len(vectors), lists, replace=False)].copy()
        for _ in range(8):
            nearest = self.order(vectors, 1)[:, 0]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, vectors)
            sizes = np.bincount(nearest, minlength=lists)
            self.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        self.anchor_lists = self.order(self.anchors, 1)[:, 0]
        self.probed = self._lists_needed(vectors, held)

    def _lists_needed(self, vectors: np.ndarray, held: float, k: int = 10) -> int:
        """Lists, nearest first, that hold this share of the k nearest training vectors, on average. Copies count once."""
        vectors = np.random.default_rng(1).permutation(np.unique(vectors, axis=0))
        asked = vectors[:MEASURED]
        own, turn = self.order(vectors, 1)[:, 0], np.empty((len(asked), len(self.centroids)), np.int64)
        np.put_along_axis(turn, self.order(asked, len(self.centroids)), np.arange(len(self.centroids))[None], axis=1)
        away = squares(asked, vectors)
        np.fill_diagonal(away, np.inf)
        near = np.argpartition(away, min(k, len(vectors) - 1), axis=1)[:, :k]
        return int(np.quantile(np.take_along_axis(turn, own[near], axis=1), held, method="higher")) + 1

    def order(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The nearest `count` lists of each vector."""
        away = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        return np.argsort(away, axis=1)[:, :count] if count > 1 else away.argmin(axis=1)[:, None]

    def bound(self, ids: np.ndarray, vectors: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """Squared distance to the k-th nearest anchor in the probed lists, which the k-th neighbour found there can't exceed."""
        if len(self.anchors) < k:
            return np.full(len(vectors), np.inf)
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        np.put_along_axis(seen, probed, True, axis=1)
        away = squares(vectors, self.anchors)
        away[(ids[:, None] == self.anchor_ids) | ~seen[:, self.anchor_lists]] = np.inf
        return np.partition(away, k - 1, axis=1)[:, k - 1]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def scan(queries: np.ndarray, vectors: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rotated query and vector that no test drops, by blocks of dimensions."""
    size = queries.shape[1]
    cuts = [*(s for s in STEPS if s < size), size]
    partial = squares(queries[:, : cuts[0]], vectors[:, : cuts[0]])
    limit = lambda seen: bound * (1 + 1e-4) * min(1.0, seen / size * (1 + DOUBT / seen**0.5) ** 2) + ROUNDING * (queries**2).sum(axis=1)
    partial -= np.float32(ROUNDING) * (vectors**2).sum(axis=1)
    q, v = np.nonzero(partial <= limit(cuts[0])[:, None])
    away = partial[q, v]
    for begin, end in zip(cuts, cuts[1:]):
        away = away + ((queries[q, begin:end] - vectors[v, begin:end]) ** 2).sum(axis=1)
        near = away <= limit(end)[q]
        q, v, away = q[near], v[near], away[near]
    return q, v


def usable(vector: str):
    """Vectors take part unless they are null or zero or hold a component that is null or not finite."""
    return F.expr(f"{vector} is not null and size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", held: float = HELD) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), key and score, the Euclidean distance.

    `queries` has the same columns as `vectors`; a query's own key is no
    neighbour. Equal distances rank by key. Vectors that aren't `usable`, or whose
    length isn't the commonest one, take no part; without any, nothing is returned.
    Of equal vectors only the k + 1 smallest keys are compared, since no others can
    be among the nearest k.
    """
    plain = [F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector")]
    rows = vectors.where(usable(vector)).select(*plain)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = vectors.sparkSession.createDataFrame([], f"query_id {vectors.schema[key].dataType.simpleString()}, rank int, {key} {vectors.schema[key].dataType.simpleString()}, score double")
    if length is None:
        return empty
    rows = rows.where(F.size("vector") == length["n"])
    asked = queries.where(usable(vector)).select(*plain).where(F.size("vector") == length["n"])
    sample = texts.sample_of(rows, "id", TRAINING_VECTORS).orderBy(F.xxhash64("id")).limit(TRAINING_VECTORS).toArrow()
    if not len(sample):
        sample = rows.orderBy("id").limit(TRAINING_VECTORS).toArrow()
    index = vectors.sparkSession.sparkContext.broadcast(Index(np.asarray(sample["id"]), _matrix(sample["vector"].combine_chunks(), length["n"]), length["count"], held))
    lists = len(index.value.centroids)
    probes = min(lists, max(index.value.probed, int(np.ceil(lists * COMPARED / length["count"]))))
    kind = rows.schema["id"].dataType.simpleString()

    def place(count, with_bound):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    own, ids = _matrix(batch.column("vector"), length["n"]), np.asarray(batch.column("id"))
                    near = index.value.order(own, count).astype(np.int32)
                    bounds = index.value.bound(ids, own, near, k) if with_bound else np.zeros(len(ids))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * near.shape[1], near.ravel()), pa.array(bounds, pa.float64())], ["id", "vector", "lists", "bound"])

        return run

    fields = f"id {kind}, vector array<float>, lists array<int>, bound double"
    few = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1).drop("copy")
    kept = texts.pinned(few.mapInArrow(place(1, False), fields).select(F.col("lists")[0].alias("list"), "id", "vector", "bound"))
    parts = F.broadcast(kept.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")))  # a row for each list
    held = kept.join(parts, "list").select("list", F.expr("cast(pmod(xxhash64(id), parts) as int)").alias("part"), F.lit(False).alias("asks"), "id", "vector", "bound")
    asking = asked.mapInArrow(place(probes, True), fields).withColumn("list", F.explode("lists")).join(parts, "list")
    asking = asking.select("list", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(True).alias("asks"), "id", "vector", "bound")
    together = held.union(asking).repartition("list", "part").sortWithinPartitions("list", "part", "asks")

    def compare(batches):
        turn, ids, block = None, [], []
        for batch in batches:
            where = np.stack([np.asarray(batch.column(c).cast(pa.int32())) for c in ("list", "part", "asks")], axis=1)
            edges = np.flatnonzero(np.any(np.diff(where, axis=0) != 0, axis=1)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(where)], strict=True):
                if a == b:
                    continue
                if turn != tuple(where[a, :2]):
                    turn, ids, block = tuple(where[a, :2]), [], []
                part = batch.slice(a, b - a)
                own_ids, own = np.asarray(part.column("id")), _matrix(part.column("vector"), length["n"])
                if not where[a, 2]:
                    ids.append(own_ids)
                    block.append(own)
                elif block:
                    if len(block) > 1 or not isinstance(block[0], tuple):
                        ids, whole = [np.concatenate(ids)], np.concatenate(block)
                        block = [(whole, whole @ index.value.rotation)]
                    step = max(1, 4_000_000 // len(ids[0]))
                    for at in range(0, len(own), step):
                        yield _closest(own_ids[at : at + step], own[at : at + step], np.asarray(part.column("bound"))[at : at + step], ids[0], *block[0], index.value.rotation, k)

    found = together.mapInArrow(compare, f"query_id {kind}, id {kind}, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _closest(query_ids, queries, bound, ids, vectors, rotated, rotation, k) -> pa.RecordBatch:
    """The k nearest of a list's vectors for each query, within its bound."""
    q, v = scan(queries @ rotation, rotated, bound)
    other = query_ids[q] != ids[v]
    q, v = q[other], v[other]
    away = np.sqrt(((queries[q].astype(np.float64) - vectors[v].astype(np.float64)) ** 2).sum(axis=1))
    order = np.lexsort((ids[v], away, q))
    q, v, away = q[order], v[order], away[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q[best]]), pa.array(ids[v[best]]), pa.array(away[best])], ["query_id", "id", "score"])


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float32).reshape(-1, size)


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
