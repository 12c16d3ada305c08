"""Toxicity scores from a linear classifier on character n-grams.

A feature is whether an n-gram occurs in a text, scaled by its naive Bayes
log-count ratio: how much more often toxic texts hold it than others. Logistic
regression on the scaled features gives the weights. Training takes a bounded
sample of labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts

#: Labelled texts that training takes, at most.
TRAINING_TEXTS = 20_000
#: Characters in an n-gram, hash buckets of n-grams, and n-grams that get a weight.
ORDERS, BUCKET_BITS, FEATURES = (3, 4, 5), 20, 4096


def gram_buckets(points: np.ndarray):
    """For each n-gram length, the hash bucket of the n-gram that begins at each code point."""
    state = np.zeros(len(points), np.uint32)
    for n in range(max(ORDERS)):
        state = (state[: len(points) - n] * np.uint32(0x01000193)) ^ (points[n:] * np.uint32(0x9E3779B1))
        if n + 1 in ORDERS:
            yield n + 1, ((state ^ (state >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


def present(values: list[str | None], wanted: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and bucket, each once, for the n-grams in `wanted` buckets that a text holds.

    A text ends with a line break, which n-grams may hold, too.
    """
    found, reach = [np.zeros(0, np.int64)], max(ORDERS) - 1

    def pieces():
        for joined, owner, at, begins in texts.blocks(values):
            sizes = np.diff(np.append(at, len(joined)))
            yield joined, owner, at, np.append(at[1:], len(joined)) - (begins + sizes <= [len(values[i]) for i in owner.tolist()])
            if (cut := np.flatnonzero(begins)).size:  # long texts come in pieces: what lies across two of them
                across = [values[i][max(0, b - reach) : b + reach] for i, b in zip(owner[cut].tolist(), begins[cut].tolist(), strict=True)]
                ends = np.cumsum([len(x) + 1 for x in across])
                yield "\n".join(across) + "\n", owner[cut], np.append(0, ends[:-1]), ends - 1

    for joined, owner, at, ends in pieces():
        points = texts.lowered(texts.code_points(joined), lower)
        for n, buckets in gram_buckets(points):
            hits = np.flatnonzero(wanted[buckets])
            piece = np.searchsorted(at, hits, "right") - 1
            inside = hits + n <= ends[piece]
            found.append(texts.distinct((owner[piece[inside]] << BUCKET_BITS) | buckets[hits[inside]]))
    pairs = texts.distinct(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & (2**BUCKET_BITS - 1)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets, their weights and the bias, from rows with a text and a label of 0 or 1.

    Without rows of both labels every text scores the share of label 1.
    """
    rows = texts.pinned(labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.col(text).alias("text")))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.int64), np.zeros(0), 10.0 if toxic else -10.0

    def count():
        lower, every, seen = texts.lower_table(), np.ones(2**BUCKET_BITS, bool), np.zeros((2, 2**BUCKET_BITS), np.int64)

        def add(labels=None, values=None):
            if labels is None:
                bucket = np.flatnonzero(seen.any(axis=0))
                return bucket, seen[1, bucket], seen[0, bucket]
            owner, bucket = present(values, every, lower)
            for y in (0, 1):
                seen[y] += np.bincount(bucket[np.array(labels)[owner] == y], minlength=2**BUCKET_BITS)
            return None

        return add

    p, n = F.sum("toxic"), F.sum("clean")
    ratio = F.log((p + 1) / (toxic + 2)) - F.log((n + 1) / (clean + 2))
    spread = F.abs(p / toxic - n / clean) / F.sqrt((p + n + 1) / (toxic + clean))
    top = texts.gather_texts(rows, "bucket long, toxic long, clean long", count).groupBy("bucket").agg(ratio.alias("ratio"), spread.alias("spread")).orderBy(F.desc("spread"), "bucket").limit(FEATURES).collect()
    buckets, ratios = np.array([r["bucket"] for r in top]), np.array([r["ratio"] for r in top])

    def features():
        lower, wanted = texts.lower_table(), np.zeros(2**BUCKET_BITS, bool)
        wanted[buckets] = True

        def find(values):
            owner, bucket = present(values, wanted, lower)
            return (pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(values) + 1)).astype(np.int32), bucket.astype(np.int32)),)

        return find

    found = texts.map_texts(rows, "text", "found array<int>", features, keep=["label"]).orderBy("label", F.hash("found")).toArrow()
    place = np.zeros(2**BUCKET_BITS, np.int64)
    place[buckets] = np.arange(len(buckets))
    lists = found["found"].combine_chunks()
    owner, column = np.repeat(np.arange(len(found)), np.asarray(lists.value_lengths())), place[np.asarray(lists.flatten())]
    weights, bias = logistic(owner, column, ratios, np.asarray(found["label"]))
    return buckets, weights * ratios, bias


def logistic(owner: np.ndarray, column: np.ndarray, scale: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of logistic regression on sparse features `scale[column]` of each owner, by Adam on all rows."""
    value, state = scale[column], np.zeros((3, len(scale) + 1))
    for step in range(1, steps + 1):
        weights, bias = state[0, :-1], state[0, -1]
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(owner, value * weights[column], len(labels)) + bias, -30, 30))) - labels
        slope = np.append(np.bincount(column, value * miss[owner], len(scale)) / len(labels) + penalty * weights, miss.mean())
        state[1] = 0.9 * state[1] + 0.1 * slope
        state[2] = 0.99 * state[2] + 0.01 * slope**2
        state[0] -= 0.05 * (state[1] / (1 - 0.9**step)) / (np.sqrt(state[2] / (1 - 0.99**step)) + 1e-8)
    return state[0, :-1], float(state[0, -1])


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that a text is toxic. Null and empty texts score as texts without any known n-gram."""

    def start():
        buckets, weights, bias = model
        lower, table = texts.lower_table(), np.zeros(2**BUCKET_BITS)
        table[buckets] = weights
        wanted = table != 0

        def score(values):
            owner, bucket = present(values, wanted, lower)
            return (1 / (1 + np.exp(-np.clip(np.bincount(owner, table[bucket], len(values)) + bias, -30, 30))),)

        return score

    return texts.map_texts(docs, text, "score double", start, keep)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with labels for training: a bounded sample of the four fifths of documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(texts.sample_of(known, "doc_id", TRAINING_TEXTS)), "doc_id").select("text", F.col("label").alias("toxic"))


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_texts(docs, train(training_rows(docs, labels)), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
