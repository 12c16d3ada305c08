"""Similarity join of documents on word shingles, with signature trees.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Linked sets share one of their first shingles in any
common order, so documents meet at the smallest set they share such a shingle
with. There, trees of signatures find the pairs that can be similar enough: a
leaf holds a bitmap of one set's shingles and its size, a node the OR of its
children's bitmaps and their range of sizes. Two nodes are compared only while
the greatest overlap that their bitmaps and sizes allow reaches the threshold.
What remains is compared exactly on the whole texts, and only until the sets
are connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm import texts
from retention.llm.links import components

#: Bits of the smallest signatures, and children of a tree's node. A signature has at least two bits for each shingle, in steps of a factor of two.
BITS, FANOUT = 256, 8
#: 64-bit words of signatures that are compared at once.
COMPARED = 1_000_000
#: Shingles known as frequent, at most. They only order a set's shingles, so any number gives the same links.
FREQUENT = 1 << 18
#: Shingles of the sets in one block; larger meetings are split into pairs of blocks.
TREE = 1_000_000

WORDS = texts.word_table(" \t\n\x0b\x0c\r")


def shingle_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Class of near-duplicates of every document.

    Words are runs without white space, A-Z taken as a-z; a set holds the
    distinct runs of `size` words, or the whole text when it has fewer. Returns
    key, n_shingles and component_id, the smallest key reachable by links of at
    least `percent` per cent similarity. Texts that are null or have no word have
    no shingles and stay alone. Rows that repeat a key count as copies of it.
    Rows without a key are linked like others, each for itself; their class has
    a null component_id when none of its rows has a key.
    """
    # Keys may be null or repeated, so rows are known by a hash of key and text.
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text).cast("string")).alias("id"), F.col(text).cast("string").alias("text"))
    ranks = _ranks(rows, size)
    sets = texts.pinned(_sets(rows, size))
    nodes = texts.pinned(sets.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "n_shingles", "signature")).alias("x"), F.min("key").alias("key")).select("node", "x.*", "key"))
    repeated = texts.pinned(sets.where("node is not null").groupBy("key").agg(F.count("*").alias("times"), F.min("node").alias("low"), F.max("node").alias("high")).where("times > 1"))
    repeats = not repeated.isEmpty()

    def whole(ids: DataFrame) -> DataFrame:
        """The text of each id, once."""
        found = texts.with_ids(rows.where("text is not null").select("id", "text"), ids, "id")
        return found.dropDuplicates(["id"]) if repeats else found

    # First shingles take more room than all else, so they are made anew instead of being kept with the sets.
    shared = _first_shingles(rows, ranks, size, percent).select("node", F.explode("first").alias("shingle")).withColumn("head", F.expr("min(node) over (partition by shingle)"))
    meetings = texts.pinned(shared.where("head <> node").select("head", "node").distinct())

    heads = nodes.select(F.col("node").alias("head"), F.col("id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("signature").alias("signature_a"))
    near = meetings.join(nodes, "node").join(heads, "head").where(_may_link(percent)).select("a", F.col("id").alias("b"))
    links = _verified(near, whole, size, percent)
    if repeats:
        same = repeated.where("key is not null and low < high").select("key", "low").join(sets.select("key", "node"), "key").select("low", "node").distinct()
        links = links.union(same.join(nodes.select("node", F.col("id").alias("b")), "node").join(nodes.select(F.col("node").alias("low"), F.col("id").alias("a")), "low").select("a", "b"))
    links = texts.pinned(links)
    known = components(links)
    more = texts.pinned(_connecting(meetings, nodes, known, whole, size, percent))
    known = components(known.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)) if not more.isEmpty() else known

    classes = nodes.select("node", "id", "key").join(known, "id", "left").select("node", "key", F.coalesce("component", "id").alias("component"))
    least = classes.groupBy("component").agg(F.min("key").alias("component_id"))
    classes = classes.join(least, "component").select("node", "component_id")
    return sets.select("key", "n_shingles", "node").join(classes, "node", "left").select(F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def _ordered(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of the values by owner and value; several times faster here than numpy.lexsort, as small integers are sorted by digits."""
    order = np.argsort(values)
    small = owner.astype(np.uint16) if not len(owner) or owner.max() < 2**16 else owner
    return order[np.argsort(small[order], kind="stable")]


def _shingles(values: list[str | None], size: int, rank=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by text and rank or hash; their texts; the shingles before each text."""
    hashes, _, _, before = texts.words(values, WORDS)
    shingles, _, _, ahead = texts.windows(hashes, before, size)
    owner = np.repeat(np.arange(len(values)), np.diff(ahead))
    order = _ordered(shingles if rank is None else rank(shingles), owner)
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    return shingles, owner, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(values)))])


def _ranks(rows: DataFrame, size: int) -> Broadcast:
    """The shingles found in most documents, by hash, with their ranks from the rarest on: those that repeat within blocks of texts, counted over all blocks."""

    def start():
        def count(values=None):
            if values is None:
                return None
            found, times = np.unique(_shingles(values, size)[0], return_counts=True)
            return found[times > 2].view(np.int64), times[times > 2]

        return count

    counts = texts.gather_texts(rows.select("text"), "shingle long, times long", start).groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "shingle").limit(FREQUENT).toArrow()
    frequent = np.asarray(top["shingle"].combine_chunks()).view(np.uint64)[::-1]
    by_hash = np.argsort(frequent)
    return rows.sparkSession.sparkContext.broadcast((frequent[by_hash], by_hash + 1))


def _set_hashes(shingles: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever the order of its shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return texts.mixed(sums[ahead[1:]] - sums[ahead[:-1]] + np.diff(ahead).astype(np.uint64)).view(np.int64)


def _sets(rows: DataFrame, size: int) -> DataFrame:
    """For each document the hash of its set, the set's size and signature."""

    def start():
        def describe(values):
            shingles, owner, ahead = _shingles(values, size)
            count = np.diff(ahead)
            return pa.array(_set_hashes(shingles, ahead), mask=count == 0), count, _signatures(shingles, owner, count)

        return describe

    return texts.map_texts(rows, "text", "node long, n_shingles long, signature array<long>", start, keep=["key", "id"])


def _first_shingles(rows: DataFrame, ranks: Broadcast, size: int, percent: int) -> DataFrame:
    """The first shingles of each set, of which a similar set shares one. Frequent ones come last. Equal sets in one task have theirs once."""

    def start():
        hashes, places = ranks.value
        seen: set[int] = set()

        def rank(shingles):
            """Half the hash, or more than that by frequency: one order for all sets."""
            if not len(hashes):
                return shingles >> np.uint64(1)
            at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
            return np.where(hashes[at] == shingles, places[at].astype(np.uint64) + np.uint64(2**63), shingles >> np.uint64(1))

        def choose(values):
            shingles, _, ahead = _shingles(values, size, rank)
            count, node = np.diff(ahead), _set_hashes(shingles, ahead)
            head = count - (percent * count + 99) // 100 + 1
            for i, x in enumerate(node.tolist()):
                if not count[i] or x in seen:
                    head[i] = 0
                seen.add(x)
            return node, pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(head)]).astype(np.int32), shingles[texts.ragged(ahead[:-1], head)].view(np.int64))

        return choose

    return texts.map_texts(rows, "text", "node long, first array<long>", start, keep=[])


def _signatures(shingles: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    widths = BITS << np.ceil(np.log2(np.maximum(2 * counts / BITS, 1))).astype(np.int64)
    parts = [np.zeros(0, np.int64)]
    for begin in range(0, len(counts), 4096):
        a, b = np.searchsorted(owner, [begin, begin + 4096])
        own = widths[begin : begin + 4096]
        ahead = np.cumsum(own) - own
        bits = np.zeros(own.sum(), bool)
        bits[ahead[owner[a:b] - begin] + (shingles[a:b] >> np.uint64(20)).astype(np.int64) % own[owner[a:b] - begin]] = True
        parts.append(np.packbits(bits).view(np.int64))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(widths // 64)]).astype(np.int32), np.concatenate(parts))


def _may_link(percent: int):
    """Whether the signatures and sizes of two sets allow enough overlap; see `_overlap`. Sets that may link have equal widths, or one of twice the other's."""
    half = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x | y)"
    one, other = (f"if(size({x}) > size({y}), {half.format(x)}, {x})" for x, y in (("signature", "signature_a"), ("signature_a", "signature")))
    bits = "aggregate({}, 0, (s, x) -> s + bit_count(x))"
    common = bits.format(f"zip_with({one}, {other}, (x, y) -> x & y)")
    extra = f"least(n_shingles - {bits.format(one)}, size_a - {bits.format(other)})"
    sizes = f"100 * least(n_shingles, size_a) >= {percent} * greatest(n_shingles, size_a)"
    return F.expr(f"if({sizes}, {100 + percent} * ({common} + {extra}) >= {percent} * (n_shingles + size_a), false)")


def _verified(pairs: DataFrame, whole: Callable[[DataFrame], DataFrame], size: int, percent: int) -> DataFrame:
    """The pairs a, b whose whole texts have similar shingle sets."""
    pairs = texts.pinned(pairs.distinct())
    found = whole(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())

    def start():
        def similar(values):
            both = [x for pair in values for x in pair]
            shingles, owner, ahead = _shingles(both, size)
            order = _ordered(shingles, owner // 2)
            shingles, pair = shingles[order], owner[order] // 2
            common = np.bincount(pair[1:][(shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1])], minlength=len(values))
            return ((100 + percent) * common >= percent * np.diff(ahead).reshape(-1, 2).sum(axis=1),)

        return similar

    texts_a = found.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    texts_b = found.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(texts_a, "a").join(texts_b, "b")
    return texts.map_texts(joined, F.array("text_a", "text_b"), "similar boolean", start, keep=["a", "b"]).where("similar").select("a", "b")


def _connecting(meetings: DataFrame, nodes: DataFrame, known: DataFrame, whole: Callable[[DataFrame], DataFrame], size: int, percent: int) -> DataFrame:
    """Links a, b between sets that meet at a third one: enough to connect all that are linked there and aren't connected yet."""
    labelled = nodes.join(known, "id", "left").select("node", "id", "n_shingles", "signature", F.coalesce("component", "id").alias("component"))
    members = meetings.join(labelled.select("node", "component", "n_shingles"), "node")
    # Sets that are connected already needn't meet, so those of the largest component only meet the others.
    by_part = members.groupBy("head", "component").agg(F.sum("n_shingles").alias("shingles"))
    open_heads = by_part.groupBy("head").agg(F.sum("shingles").alias("all"), F.max("shingles").alias("most"), F.max_by("component", F.struct("shingles", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    parts = lambda size: F.ceil(F.expr(size) / TREE).cast("int")
    open_heads = open_heads.select("head", F.when(F.col("all") > TREE, F.col("main")).alias("main"), parts("if(all > {0}, all - most, all)".format(TREE)).alias("parts"), F.when(F.col("all") > TREE, parts("most")).otherwise(0).alias("main_parts"))
    dealt = (
        members.join(open_heads, "head")
        .withColumn("in_main", F.expr("component <=> main"))
        .withColumn("part", F.expr("cast(if(in_main, parts + pmod(xxhash64(node), main_parts), pmod(xxhash64(node), parts)) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, if(in_main, parts, parts + main_parts) - 1)")))
        .select("head", "node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.expr("part > other").alias("right"))
    )
    # Sets meet others of their own width; those that may link to a set of half the width meet these too, folded.
    widths = F.expr(f"if(size(signature) > {BITS // 64} and {percent} * n_shingles <= {100 * 16} * size(signature), array(size(signature), size(signature) div 2), array(size(signature)))")
    met = dealt.join(labelled, "node").select("head", "low", "high", "right", "id", "component", "n_shingles", "signature", F.explode(widths).alias("width"))
    block = ["head", "low", "high", "width"]

    def promising(group: pa.Table) -> pa.Table:
        chosen = np.zeros(group.num_rows, bool)
        for a, b in _candidates(group, percent):
            chosen[a] = chosen[b] = True
        return group.filter(pa.array(chosen))

    def connect(group: pa.Table) -> pa.Table:
        sets = ExactSets(group["text"].to_pylist(), np.asarray(group["component"].combine_chunks()), size, percent)
        links = [link for a, b in _candidates(group, percent) for link in sets.connect(a, b)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        ids = group["id"].combine_chunks()
        return pa.table([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])

    near = texts.pinned(met.groupBy(*block).applyInArrow(promising, met.schema))
    found = whole(near.select("id").distinct())
    schema = T.StructType([T.StructField("a", nodes.schema["id"].dataType), T.StructField("b", nodes.schema["id"].dataType)])
    return near.join(found, "id").groupBy(*block).applyInArrow(connect, schema)


def _candidates(group: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a block's rows that may be similar by their signatures, taken at the block's width."""
    component, sizes = (np.asarray(group[c].combine_chunks()) for c in ("component", "n_shingles"))
    lists, width = group["signature"].combine_chunks(), group["width"][0].as_py()
    begins, longs = np.asarray(lists.offsets), np.asarray(lists.values).view(np.uint64)
    bitmaps = longs[begins[:-1, None] + np.arange(width)] | longs[begins[1:, None] - width + np.arange(width)]
    split = group["low"][0].as_py() != group["high"][0].as_py()
    side = np.asarray(group["right"].combine_chunks().cast(pa.int8())).astype(bool) if split else None
    return similar_leaves(bitmaps, sizes, component, side, percent)


class ExactSets:
    """Shingle sets of whole texts, and which of them are connected by links so far."""

    def __init__(self, values: list[str], component: np.ndarray, size: int, percent: int):
        shingles, _, self.ahead = _shingles(values, size)
        self.counts, self.percent = np.diff(self.ahead), percent
        self.places = np.unique(shingles, return_inverse=True)[1]
        self.inside = np.zeros(len(shingles), np.int64)
        self.label = np.unique(component, return_inverse=True)[1]

    def connect(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        """Compare pairs of sets that aren't connected yet; returns the links that connect some."""
        order = np.argsort(a, kind="stable")
        owners, begins = np.unique(a[order], return_index=True)
        links = []
        for one, others in zip(owners.tolist(), np.split(b[order], begins[1:]), strict=True):
            others = others[self.label[others] != self.label[one]]
            if not len(others):
                continue
            counts, own = self.counts[others], self.places[self.ahead[one] : self.ahead[one + 1]]
            self.inside[own] = 1
            common = np.add.reduceat(self.inside[self.places[texts.ragged(self.ahead[others], counts)]], np.cumsum(counts) - counts)
            self.inside[own] = 0
            for other in others[(100 + self.percent) * common >= self.percent * (len(own) + counts)].tolist():
                if self.label[one] != self.label[other]:
                    links.append((one, other))
                    self.label[self.label == self.label[other]] = self.label[one]
        return links


def similar_leaves(bitmaps: np.ndarray, sizes: np.ndarray, component: np.ndarray, side: np.ndarray | None, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets in different components whose overlap may suffice, by dual traversal of a signature tree.

    They come in batches, as the traversal finds them. With `side` only pairs of one true and one false side count.
    """
    order = np.lexsort((sizes, component))
    bits = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    sides = np.zeros(len(order), np.int64) if side is None else side.astype(np.int64)
    level = {"bits": bitmaps[order], "extra": (sizes - bits)[order]} | {f"{k}_{n}": v[order] for n, v in (("size", sizes), ("part", component), ("side", sides)) for k in ("low", "high")}
    levels = [level]
    while len(level["extra"]) > 1:
        at = np.arange(0, len(level["extra"]), FANOUT)
        level = {k: (np.bitwise_or if k == "bits" else np.minimum if k.startswith("low") else np.maximum).reduceat(v, at) for k, v in level.items()}
        levels.append(level)
    most = max(1, COMPARED // bitmaps.shape[1])
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > most:
            waiting += [(depth, a[i : i + most], b[i : i + most]) for i in range(0, len(a), most)]
            continue
        level = levels[depth]
        apart = (level["low_part"][a] != level["high_part"][b]) | (level["high_part"][a] != level["low_part"][b])
        if side is not None:
            apart &= (level["low_side"][a] != level["high_side"][b]) | (level["high_side"][a] != level["low_side"][b])
        a, b = a[apart], b[apart]
        least = level["low_size"][a] + level["low_size"][b]
        enough = (100 + percent) * _overlap(level, a, b) >= percent * least
        a, b = a[enough], b[enough]
        if not depth:
            a, b = a[a < b], b[a < b]
            if len(a):
                yield order[a], order[b]
        elif len(a):
            below = len(levels[depth - 1]["extra"])
            children = np.arange(FANOUT)
            a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in ((a * FANOUT)[:, None, None] + children[:, None], (b * FANOUT)[:, None, None] + children))
            real = (a < below) & (b < below) & (a <= b)
            waiting.append((depth - 1, a[real], b[real]))


def _overlap(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Greatest overlap of a set under node a and one under b: a shingle for each common bit, and those that share a bit with others."""
    common = np.bitwise_count(level["bits"][a] & level["bits"][b]).sum(axis=1, dtype=np.int64)
    return np.minimum(common + np.minimum(level["extra"][a], level["extra"][b]), np.minimum(level["high_size"][a], level["high_size"][b]))


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return shingle_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
