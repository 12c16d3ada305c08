"""Hard negatives: vectors of other labels that an anchor scores nearly as high as one of its positives.

Scores are inner products. With one more dimension all candidates get the same
norm, so a high inner product means a short distance, and a cover tree over them
bounds the scores of whole nodes by their covering radius. An anchor asks for the
best scores within a window. Level by level it keeps only nodes that may reach
into the window, then visits the remaining leaves from the most promising on,
until no other can improve what it has found. Leaves are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm import texts

#: Children of a tree's node at most, and vectors of a leaf at most, unless they are equal.
FANOUT, LEAF = 16, 256
#: Vectors whose scores bound from below what an anchor will find, about.
SAMPLE = 4096
#: Vectors in one tree at most; small tables get smaller trees, so that there are several.
TREE = 200_000
#: Scores, or pairs of anchors and leaves, held at once.
HELD = 4_000_000


class CoverTree:
    """Vectors in nested nodes, each around one of its vectors, and with a radius that covers all of them."""

    def __init__(self, vectors: np.ndarray) -> None:
        norms = (vectors**2).sum(axis=1)
        self.norm = norms.max()
        points = np.column_stack([vectors, np.sqrt(self.norm - norms)])
        self.order, self.levels = np.arange(len(points)), []
        begins, ends, centres = np.zeros(1, np.int64), np.array([len(points)]), np.zeros(1, np.int64)
        while True:
            radii = np.array([np.sqrt(((points[self.order[a:b]] - points[c]) ** 2).sum(axis=1).max()) for a, b, c in zip(begins, ends, centres, strict=True)])
            split = (ends - begins > LEAF) & (radii > 0)
            children = [self._split(points, a, b, c) if s else [(a, b, c)] for a, b, c, s in zip(begins, ends, centres, split, strict=True)]
            self.levels.append((points[centres], radii, np.cumsum([0] + [len(x) for x in children])))
            if not split.any():
                break
            begins, ends, centres = np.array([x for group in children for x in group], np.int64).T
        self.begins, self.ends = begins, ends

    def _split(self, points: np.ndarray, begin: int, end: int, centre: int) -> list[tuple[int, int, int]]:
        """Deal a node's vectors to centres, each the farthest from those before it; returns the children's ranges and centres."""
        own = self.order[begin:end]
        away, nearest, centres = ((points[own] - points[centre]) ** 2).sum(axis=1), np.zeros(len(own), np.int64), [centre]
        while len(centres) < FANOUT and away.max() > 0:
            centres.append(own[away.argmax()])
            other = ((points[own] - points[centres[-1]]) ** 2).sum(axis=1)
            closer = other < away
            away[closer], nearest[closer] = other[closer], len(centres) - 1
        self.order[begin:end] = own[np.argsort(nearest, kind="stable")]
        edges = begin + np.concatenate([[0], np.cumsum(np.bincount(nearest, minlength=len(centres)))])
        return [(a, b, c) for a, b, c in zip(edges[:-1].tolist(), edges[1:].tolist(), centres, strict=True) if b > a]

    def leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of query and leaf whose scores may lie between `low` and `high`, and the highest possible score."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level, (centres, radii, children) in enumerate(self.levels):
            least, most = bounds(queries, centres, radii, self.norm)
            least, most = least[query, node], most[query, node]
            near = (most >= low[query]) & (least <= high[query])
            query, node, most = query[near], node[near], most[near]
            if level + 1 < len(self.levels):
                count = np.diff(children)[node]
                query, node = np.repeat(query, count), texts.ragged(children[node], count)
        return query, node, most


def bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each query with any vector in each node. Squared norms of augmented vectors are `norm`."""
    own = (queries**2).sum(axis=1)[:, None]
    middle = queries @ centres[:, :-1].T
    away = np.sqrt(np.maximum(own + norm - 2 * middle, 0))
    # The score is (own + norm - squared distance) / 2, and the distance differs from the centre's by the radius at most.
    nearest = np.where(away > radii, middle + away * radii - radii**2 / 2, (own + norm) / 2)
    farthest = middle - away * radii - radii**2 / 2
    slack = 1e-9 * (own + norm)
    reach = np.sqrt(own) * radii
    return np.maximum(farthest, middle - reach) - slack, np.minimum(nearest, middle + reach) + slack


class Best:
    """The k best candidates of each query: highest score first, ties by smaller id."""

    def __init__(self, count: int, k: int) -> None:
        self.k = k
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(count, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id = (x[rank < self.k] for x in (query, score, ids))
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]


class Asked:
    """Queries: anchor's id, label and vector, the window of scores, and whether it wants its own label or others."""

    def __init__(self, anchor, label, vectors, low, high, same: bool) -> None:
        self.anchor, self.label, self.vectors, self.low, self.high, self.same = anchor, label, vectors, low, high, same

    def part(self, begin: int, end: int) -> Asked:
        return Asked(*(x[begin:end] for x in (self.anchor, self.label, self.vectors, self.low, self.high)), self.same)

    def matches(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries and candidates that meet the conditions, by their scores."""
        low = np.maximum(self.low[query], least[query])[:, None]
        wanted = (self.label[query, None] == labels) == self.same
        return np.nonzero(wanted & (scores >= low) & (scores <= self.high[query, None]) & (self.anchor[query, None] != ids))


def best_in_tree(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, asked: Asked, k: int) -> Best:
    """The k best candidates of each query in a tree over `vectors`, whose rows are in the tree's order."""
    best = Best(len(asked.anchor), k)
    query, leaf, most = tree.leaves(asked.vectors, asked.low, asked.high)
    order = np.lexsort((-most, query))
    query, leaf, most = query[order], leaf[order], most[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    begin, end = 0, 1
    while begin <= rank.max(initial=-1):
        turn = np.flatnonzero((rank >= begin) & (rank < end) & (most >= best.least[query]))
        turn = turn[np.argsort(leaf[turn], kind="stable")]
        found = []
        for group in np.split(turn, np.flatnonzero(np.diff(leaf[turn])) + 1):
            if len(group):
                a, b = tree.begins[leaf[group[0]]], tree.ends[leaf[group[0]]]
                scores = asked.vectors[query[group]] @ vectors[a:b].T
                q, v = asked.matches(query[group], scores, ids[a:b], labels[a:b], best.least)
                found.append((query[group][q], scores[q, v], ids[a:b][v]))
        if found:
            best.add(*(np.concatenate(x) for x in zip(*found, strict=True)))
        begin, end = end, 2 * end
    return best


def usable(vector: str):
    """Vectors take part unless they are null or empty or hold a component that is null or not finite."""
    return F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    An anchor's positives are the other vectors of its label with the highest
    scores. For each, the negatives are those of other labels that score highest
    among those with at least `percent` per cent of the positive's score and not
    more than it. Ties go to smaller ids. Keys are whole numbers; `anchors` has the
    same columns as `vectors`. Rows without key or label, or whose vector isn't
    `usable` or has another length than most, take no part; rows that repeat key,
    label and vector count once. An anchor without positives, or a positive
    without negatives, gives no row.
    """
    rows, asking = (
        x.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.when(F.col(label).isNotNull(), F.xxhash64(F.col(label))).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null and label is not null")
        for x in (vectors, anchors)
    )
    shape = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    # Of equal vectors only those with the smallest keys can be among the best.
    copies = F.row_number().over(Window.partitionBy("vector", "label").orderBy("id"))
    few = rows.where(F.size("vector") == shape["n"]).distinct().withColumn("copy", copies).where(F.col("copy") <= max(positives, negatives) + 1)
    search = _Search(texts.pinned(few.drop("copy")), shape["n"])
    asking = asking.where(F.size("vector") == shape["n"]).distinct().withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf")), "positive": F.lit(None).cast("long")})
    near = texts.pinned(search.best(asking, positives, same=True))
    windows = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("high"), (F.col("score") * percent / 100).alias("low")).where("low <= high")
    asked = asking.drop("low", "high", "positive").join(windows.withColumnRenamed("anchor", "id"), "id").select(*asking.columns)
    return search.best(asked, negatives, same=False).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")
    )


class _Search:
    """Searches in trees that tasks build over parts of the candidates."""

    def __init__(self, rows: DataFrame, size: int) -> None:
        count = rows.count()
        self.size, self.parts = size, int(count // min(TREE, 20 * count**0.5 + 1)) + 1
        self.rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int"))
        sample = texts.sample_of(rows, "id", SAMPLE).toArrow().combine_chunks()
        self.sample = rows.sparkSession.sparkContext.broadcast(_columns(sample.to_batches()[0] if len(sample) else None, size))

    def best(self, asking: DataFrame, k: int, same: bool) -> DataFrame:
        """The k best candidates of each row of `asking`, with its anchor, positive and upper end of the window."""
        columns = ["id", "label", "vector", "low", "high", "positive"]
        asking = asking.select(*columns)
        bounded = asking.mapInArrow(_bounded(self.sample, self.size, k, same), asking.schema)
        both = self.rows.select("part", F.lit(False).alias("asks"), "id", "label", "vector", *(F.lit(None).cast(t).alias(c) for c, t in (("low", "double"), ("high", "double"), ("positive", "long"))))
        sent = bounded.select(F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1))).alias("part"), F.lit(True).alias("asks"), *columns)
        together = both.union(sent).repartition(self.parts, "part").sortWithinPartitions("part", "asks")
        found = together.mapInArrow(_searched(self.size, k, same), "anchor long, positive long, high double, id long, score double")
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _columns(batch: pa.RecordBatch | None, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors."""
    if batch is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size))
    return np.asarray(batch["id"]), np.asarray(batch["label"]), np.asarray(batch["vector"].flatten(), np.float64).reshape(-1, size)


def _asked(batch: pa.RecordBatch, size: int, same: bool) -> Asked:
    return Asked(*_columns(batch, size), np.asarray(batch["low"]), np.asarray(batch["high"]), same)


def _bounded(sample: Broadcast, size: int, k: int, same: bool):
    """Raises each window's lower end to the k-th best score among the sampled candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sample.value
        for batch in batches:
            asked, low = _asked(batch, size, same), [np.zeros(0)]
            step = max(1, HELD // max(len(ids), 1))
            for at in range(0, batch.num_rows, step):
                part = asked.part(at, at + step)
                best, scores = Best(len(part.anchor), k), part.vectors @ vectors.T
                q, v = part.matches(np.arange(len(part.anchor)), scores, ids, labels, best.least)
                best.add(q, scores[q, v], ids[v])
                low.append(np.maximum(part.low, best.least))
            yield batch.set_column(batch.schema.get_field_index("low"), batch.schema.field("low"), pa.array(np.concatenate(low)))

    return run


def _searched(size: int, k: int, same: bool):
    """Each part's candidates come first and make its tree; then its queries are answered batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, tree = None, [], None
        for batch in batches:
            kind = 2 * np.asarray(batch["part"], np.int64) + np.asarray(batch["asks"].cast(pa.int8()))
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if current != kind[a] // 2:
                    current, waiting, tree = kind[a] // 2, [], None
                if not kind[a] % 2:
                    waiting.append(_columns(batch.slice(a, b - a), size))
                    continue
                if waiting:
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    tree, waiting = CoverTree(vectors), []
                    ids, labels, vectors = ids[tree.order], labels[tree.order], vectors[tree.order]
                if tree is None:
                    continue
                step = max(1, HELD // (16 * len(tree.begins) + LEAF))
                for at in range(a, b, step):
                    rows = batch.slice(at, min(step, b - at))
                    best = best_in_tree(tree, ids, labels, vectors, _asked(rows, size, same), k)
                    asked = pa.array(best.query)
                    yield pa.RecordBatch.from_arrays([rows["id"].take(asked), rows["positive"].take(asked), rows["high"].take(asked), pa.array(best.id), pa.array(best.score)], ["anchor", "positive", "high", "id", "score"])

    return run
