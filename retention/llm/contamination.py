"""Benchmark decontamination: find test items' word windows in training texts.

The windows of all test items, normalised, go to every task as a hash set. A
document's word windows are hashed by array arithmetic and looked up; each hit
is verified on its words. Documents in which hits cover a given share of the
words can then be dropped, or the passages cut out.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts

#: Consecutive words in a window.
WINDOW = 13
#: Characters of test items whose windows are broadcast at once; a larger benchmark is scanned for in several blocks.
ITEM_CHARACTERS = 16_000_000
#: Words consist of digits, letters and everything outside ASCII.
SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
LOOKUP_BITS = 22
#: Phrases found last whose items a task remembers.
REMEMBERED = 50_000


def _words() -> np.ndarray:
    table = texts.word_table(SEPARATORS)
    table[65:91] = True  # taken as a-z
    return table


WORDS = _words()


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Add n_words, `hits` (begin and end, in characters, of every word inside a test item's window) and `item_ids` (as strings, sorted).

    A window is `window` consecutive words of an item; an item with fewer
    words, but not none, is one window. Texts that are null or have no word have
    no hits. Items without text never occur; items with a null key give hits, but
    aren't listed. An empty benchmark gives no hits.
    """
    items = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(total) // ITEM_CHARACTERS + 1
    found = docs
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        # With one block the text itself needn't come back from the scan.
        held = keep and [*keep, *([text] if parts > 1 else []), *(f"{c}_{i}" for i in range(part) for c in ("hits", "items"))]
        found = _scan(found, ItemWindows(own, window), text, held, part)
        found = texts.pinned(found) if parts > 1 else found
    merged = {new: F.array_sort(F.array_distinct(F.flatten(F.array(*(f"{old}_{i}" for i in range(parts)))))) for new, old in (("hits", "hits"), ("item_ids", "items"))}
    found = found.withColumns(merged).drop(*(f"{c}_{i}" for i in range(parts) for c in ("hits", "items")))
    return found.select(*keep, "n_words", "hits", "item_ids") if keep else found


class ItemWindows:
    """The windows of test items, sorted by hash, as places in the items' texts."""

    def __init__(self, items: list, window: int) -> None:
        self.names, self.values = [x["item"] for x in items], [x["text"] for x in items]
        hashes, begins, ends, before = texts.words(self.values, WORDS)
        found, first, last, ahead = texts.windows(hashes, before, window)
        order = np.argsort(found, kind="stable")
        self.hashes, self.sizes = found[order], np.unique(last - first).tolist()
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), np.diff(ahead))[order]
        self.first, self.last = first[order].astype(np.int32), last[order].astype(np.int32)
        self.begins, self.ends = begins.astype(np.int32), ends.astype(np.int32)

    def contain(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def occurs(self, phrase: str, value: np.uint64) -> set[str] | None:
        """Names of the items that hold this phrase, whose hash is `value`; None if no item does."""
        places = range(*(int(np.searchsorted(self.hashes, value, side)) for side in ("left", "right")))
        items = {int(self.item[k]) for k in places if phrase == self._at(k)}
        return {self.names[i] for i in items if self.names[i] is not None} if items else None

    def _at(self, k: int) -> str:
        words = slice(self.first[k], self.last[k])
        return _phrase(self.values[self.item[k]], self.begins[words], self.ends[words])


def _phrase(value: str, begins: np.ndarray, ends: np.ndarray) -> str:
    return " ".join(value[a:b].translate(_LOWER) for a, b in zip(begins.tolist(), ends.tolist(), strict=True))


_LOWER = {c: c + 32 for c in range(65, 91)}


def _scan(docs: DataFrame, windows: ItemWindows, text: str, keep: list[str] | None, part: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def start():
        windows = shared.value
        occurs = functools.lru_cache(REMEMBERED)(windows.occurs)
        mask = np.uint64(2**LOOKUP_BITS - 1)
        lookup = np.zeros(2**LOOKUP_BITS, bool)
        lookup[windows.hashes & mask] = True

        def scan(values):
            hashes, begins, ends, before = texts.words(values, WORDS)
            hit, items = np.zeros(len(hashes), bool), [set() for _ in values]
            for size in windows.sizes:
                found, first, last, _ = texts.windows(hashes, before, size)
                likely = np.flatnonzero(lookup[found & mask])
                likely = likely[windows.contain(found[likely])]
                owner = np.searchsorted(before, first[likely], "right") - 1
                for i, a, b, value in zip(owner.tolist(), first[likely].tolist(), last[likely].tolist(), found[likely], strict=True):
                    if (names := occurs(_phrase(values[i], begins[a:b], ends[a:b]), value)) is not None:
                        hit[a:b] = True
                        items[i].update(names)
            ahead = np.concatenate([[0], np.cumsum(hit)])[before].astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(x[hit].astype(np.int32)) for x in (begins, ends)], ["begin", "end"])
            return np.diff(before), pa.ListArray.from_arrays(ahead, spans), [sorted(x) for x in items]

        return scan

    return texts.map_texts(docs, text, f"n_words long, hits_{part} array<struct<begin:int,end:int>>, items_{part} array<string>", start, keep)


def contaminated(percent: int = 5):
    """Whether hits cover at least `percent` per cent of a document's words."""
    return F.expr(f"size(hits) > 0 and 100 * size(hits) >= {percent} * n_words")


def without_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the found passages out of the texts: hit words, and what lies between two of them if it holds no word."""
    pieces = f"zip_with(array_append(hits.begin, char_length({text})), array_prepend(hits.end, 0), (b, e) -> substring({text}, e + 1, b - e))"
    rest = f"array_join(filter({pieces}, x -> x rlike '[0-9A-Za-z\\\\x{{80}}-\\\\x{{10FFFF}}]'), ' ')"
    return found.withColumn(text, F.expr(f"if(size(hits) > 0, {rest}, {text})"))


def benchmark_hits(spark, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, and whether it counts as contaminated."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(docs, items, keep=["doc_id"]).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
