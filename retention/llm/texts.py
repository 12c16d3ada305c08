"""Whole texts as flat arrays.

Every operator on texts works on blocks of many texts at once: a block's code
points lie in one array, words are runs in it, and words, word windows and
shingles get 64-bit hashes by array arithmetic instead of per-word Python.
Memory follows the block size, not the table or the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retention.sources import lake

#: Characters handled at once; longer texts are cut before a word.
BLOCK = 500_000
#: Bytes of text whose results are held together.
GROUP = 4_000_000

#: Ids that are broadcast, at most.
BROADCAST_IDS = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_CUT = re.compile(r"(?<=\S) ")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def map_texts(frame: DataFrame, text: str | Column, fields: str, start: Callable[[], Callable], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from a text column.

    `start` runs once in each task and returns a function from a list of texts
    (None for null) to one list or array per added field. Rows keep the columns
    in `keep` (all by default); a kept column named like an added one is
    replaced, and the text comes last of the kept ones. An empty frame gives an empty frame.
    """
    added = T.StructType.fromDDL(fields)
    names = {name.lower() for name in added.names}
    kept = [f for f in frame.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    columns = [frame[f"`{f.name}`"] for f in kept]
    # The text goes last, and to the workers only once.
    own = [i for i, f in enumerate(kept) if f.name == text and f.dataType == T.StringType()] if isinstance(text, str) else []
    if own:
        kept, columns = ([*x[: own[0]], *x[own[0] + 1 :], x[own[0]]] for x in (kept, columns))
    else:
        columns.append((frame[f"`{text}`"].cast("string") if isinstance(text, str) else text).alias("__text"))
    arrow = to_arrow_schema(T.StructType(kept + added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in groups(batch):
                results = work(part.column(part.num_columns - 1).to_pylist())
                made = [pa.array(v, f.type) for v, f in zip(results, list(arrow)[len(kept) :], strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(kept)] + made, schema=arrow)
        pa.default_memory_pool().release_unused()  # the next task may run in another worker

    return frame.select(*columns).mapInArrow(run, T.StructType(kept + added.fields))


def groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about GROUP bytes of text in the last column, whole rows each."""
    if not batch.num_rows:
        return
    column = batch.column(batch.num_columns - 1)
    if pa.types.is_list(column.type) and not pa.types.is_string(column.type.value_type):
        sizes = 4 * np.asarray(pc.fill_null(column.value_lengths(), 0), np.int64)
    elif pa.types.is_list(column.type):
        ahead = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column.flatten()), 0))])
        sizes = np.diff(ahead[np.concatenate([[0], np.cumsum(pc.fill_null(column.value_lengths(), 0))])])
    else:
        sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    part = np.cumsum(sizes + 64) // GROUP
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def gather_texts(frame: DataFrame, fields: str, start: Callable[[], Callable]) -> DataFrame:
    """Statistics of texts: rows that each task makes from the texts it reads.

    `start` runs once in each task and returns a function that takes the
    columns of some rows as lists, the text last, or nothing at the task's end,
    and returns one array per field, or None.
    """
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in groups(batch):
                if (made := work(*(c.to_pylist() for c in part.columns))) is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(made, arrow, strict=True)], schema=arrow)
        if (made := work()) is not None:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(made, arrow, strict=True)], schema=arrow)

    return frame.mapInArrow(run, schema)


def pinned(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the session's shared folder."""
    lake.shared_root(frame.sparkSession)
    return frame.checkpoint()


def blocks(texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks of about BLOCK characters, each piece followed by a line break.

    Yields the joined string, and for each piece its text's index, its begin
    in the joined string and its begin in its own text. A long text is cut
    before single spaces that follow a visible character.
    """
    held, size = [], 0
    for index, text in enumerate(texts):
        begin, length = 0, len(text or "")
        while begin < length:
            end = length
            if length - begin > BLOCK:
                found = _CUT.search(text, begin + BLOCK // 2)
                end = found.start() if found else length
            held.append((text[begin:end], index, begin))
            size += end - begin
            begin = end
            if size >= BLOCK // 2:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[str, int, int]]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(piece) + 1 for piece, _, _ in held], np.int64)
    owner, begins = np.array([x[1:] for x in held], np.int64).T
    return "\n".join(x[0] for x in held) + "\n", owner, np.cumsum(sizes) - sizes, begins


def code_points(joined: str) -> np.ndarray:
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of `values`, equal for equal runs wherever they lie."""
    size = len(values) + 1
    if len(_powers[0]) < size:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    sums = np.zeros(size, np.uint64)
    np.cumsum(values * _powers[0][: size - 1], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * _powers[1][begins])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def words(texts: list[str | None], is_word: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts in order, with A-Z taken as a-z if `fold`.

    `is_word` tells for each code point below 128 whether it belongs to words;
    all others do. Returns each word's hash, begin and end in its own text, and
    the words before each text (one entry more than there are texts).
    """
    found: list[tuple[np.ndarray, ...]] = []
    for joined, owner, at, begins in blocks(texts):
        points = code_points(joined)
        inside = is_word[np.minimum(points, 128)]
        first, last = runs(inside)
        upper = (points >= 65) & (points <= 90) & fold
        piece = np.searchsorted(at, first, "right") - 1
        shift = begins[piece] - at[piece]
        found.append((run_hashes((points + upper * np.uint32(32)).astype(np.uint64) + np.uint64(1), first, last), first + shift, last + shift, owner[piece]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    hashes, first, last, owner = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, first, last, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times faster here than numpy.unique, which hashes."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def word_table(separators: str) -> np.ndarray:
    """For `words`: every code point belongs to words but the given characters."""
    table = np.ones(129, bool)
    table[[ord(c) for c in separators]] = False
    return table


def windows(hashes: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of `size` words within a text; a text with fewer words, but not none, is one window.

    Returns each window's hash, first word and end, and the windows before each text.
    """
    length = np.diff(before)
    count = np.where(length >= size, length - size + 1, np.minimum(length, 1))
    ahead = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(length)), count)
    first = before[text] + np.arange(ahead[-1]) - ahead[text]
    last = np.minimum(first + size, before[text + 1])
    return run_hashes(hashes, first, last), first, last, ahead


def ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions begin, begin + 1, ... of every entry, one after another."""
    ahead = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(begins - ahead, counts)


def lower_table() -> np.ndarray:
    """Lower case of each code point below 65536, where it is one character."""
    lower = [chr(c).lower() for c in range(0x10000)]
    return np.array([ord(x) if len(x) == 1 else c for c, x in enumerate(lower)], np.uint32)


def lowered(points: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.where(points < 0x10000, table[np.minimum(points, 0xFFFF)], points)


def with_ids(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among distinct ids (or isn't, with `left_anti`). The ids are broadcast up to BROADCAST_IDS; more are joined by a shuffle."""
    ids = pinned(ids)
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


def sample_of(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` rows at most, chosen by a hash of their key, so every run takes the same."""
    return rows.where(F.xxhash64(F.lit("sample"), F.col(key)) <= sample_bound(limit, rows.count()))


def sample_bound(limit: int, count: int) -> int:
    """The largest 64-bit hash for which `limit` of `count` rows are expected not to exceed it."""
    return 2**64 * min(limit, count) // max(count, 1) - 2**63 - 1 if limit < count else 2**63 - 1
