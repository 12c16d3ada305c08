"""Periodic runs: stretches of a text that repeat the same words over and over.

Runs with a long period are found by string synchronising sets. At each dyadic
scale, hashes of the words around a position decide whether it is chosen, so
equal contexts are chosen alike wherever they lie. Inside a run, a chosen
position's context occurs again exactly one period later; such pairs propose
periods, and comparing words gives the run's exact ends. Highly periodic regions
would fill the sets and are left out: their small periods are found before, by
comparing each word with those just ahead.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts

#: A run repeats its period at least so often, and has at least so many words. Fewer repeats than four could escape the sets.
REPEATS, SHORTEST = 4, 6
#: The smallest scale; shorter periods are compared directly. A power of two, at least SHORTEST.
SCALE = 8

WORD = re.compile(r"[^ \t-\r]+")
WORDS = texts.word_table(" \t\n\x0b\x0c\r")
_NONE = np.uint64(2**64 - 1)


def find_runs(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts given by their words' hashes and the words before each text.

    Returns each run's text, first word in it, length and smallest period, by text, first word and period.
    """
    lengths = np.diff(before)
    # A hash of its own after each text keeps runs inside texts.
    text = np.arange(len(lengths))
    ends = before[1:] + text
    line = np.zeros(len(hashes) + len(lengths), np.uint64)
    inside = np.ones(len(line), bool)
    inside[ends] = False
    line[inside], line[ends] = hashes, texts.mixed(text.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))

    found = [_runs(*texts.runs(line[period:] == line[:-period]), period) for period in range(1, SCALE)]
    place, names, scale = np.arange(len(line)), line, 1
    while (long := lengths >= REPEATS * scale).any():
        if not long.all():
            kept = np.repeat(long, lengths + 1)
            line, place, names, lengths = line[kept], place[kept], names[kept], lengths[long]
        context = _doubled(names, scale)
        if scale >= SCALE:
            begin, end, period = _proposed(line, np.where(_periodic(np.concatenate(found, axis=1), scale, place), _NONE, names), context, scale)
            begin, length, period = _runs(begin, end, period)
            found.append(np.stack([place[begin], length, period]))
        names, scale = context, 2 * scale

    begin, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, begin))
    begin, length, period = begin[order], length[order], period[order]
    least = np.ones(len(begin), bool)  # a multiple of the smallest period gives the same run again
    least[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    begin, length, period = begin[least], length[least], period[least]
    owner = np.searchsorted(ends, begin)
    begin = begin - (before[owner] + owner)
    order = np.lexsort((period, begin, owner))
    return owner[order], begin[order], length[order], period[order]


def _runs(begin: np.ndarray, end: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    """Runs from stretches of words that equal those a period later, if they are long enough: begin, length and period."""
    length = end - begin + period
    long = length >= np.maximum(SHORTEST, REPEATS * np.asarray(period))
    return np.stack([begin, length, np.broadcast_to(period, length.shape)])[:, long]


def _doubled(names: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of twice as many words from each position on."""
    ahead = np.zeros_like(names)
    ahead[:-scale] = names[scale:]
    return texts.mixed(names * np.uint64(0x9E3779B97F4A7C15) + ahead)


def _periodic(runs: np.ndarray, scale: int, place: np.ndarray) -> np.ndarray:
    """Positions whose next `scale` words repeat a small period, by the runs found so far."""
    begin, length, period = runs[:, (runs[1] >= scale) & (REPEATS * runs[2] <= scale)]
    if not len(begin):
        return np.zeros(len(place), bool)
    edges = np.zeros(place[-1] + 2, np.int64)
    np.add.at(edges, begin[begin <= place[-1]], 1)
    after = begin + length - scale + 1
    np.add.at(edges, after[begin <= place[-1]], -1)
    return np.cumsum(edges)[place] > 0


def _proposed(line: np.ndarray, names: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of stretches that equal those a period later, and the periods, from `scale` to less than twice that."""
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    chosen = np.flatnonzero((least != _NONE) & ((least == names[: len(least)]) | (least == names[scale:])))
    chosen = chosen[np.argsort(context[chosen], kind="stable")]
    again = context[chosen[1:]] == context[chosen[:-1]]
    at, period = chosen[:-1][again], np.diff(chosen)[again]
    near = (period >= scale) & (period < 2 * scale)
    at, period = at[near], period[near]

    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
    begin, end, period = at[new[:-1]], at[new[1:]] + 2 * scale, period[new[:-1]]
    # Chosen positions lie less than `scale` apart in a run, so it ends soon after the last one.
    long = end - begin + 2 * scale >= (REPEATS - 1) * period
    begin, end, period = begin[long], end[long], period[long]
    return begin - _equal(line, begin - 1, period, -1, scale), end + _equal(line, end, period, 1, scale), period


def _equal(line: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, scale: int) -> np.ndarray:
    """How many words from `at` on, forwards or backwards, equal those a period later."""
    count, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):
        one = (at + step * count)[going, None] + step * np.arange(scale)
        other = one + period[going, None]
        same = (line[np.maximum(one, 0)] == line[np.minimum(other, len(line) - 1)]) & (one >= 0) & (other < len(line))
        whole = same.all(axis=1)
        count[going] += np.where(whole, scale, same.argmin(axis=1))
        going = going[whole]
    return count


def without_repeats(value: str, runs: np.ndarray) -> str:
    """The text's words, joined by one space, with each run (begin, length, period) cut to its first period."""
    found = WORD.findall(value)
    if len(runs):
        edges = np.zeros(len(found) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        found = compress(found, (np.cumsum(edges) == 0).tolist())
    return " ".join(found)


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `runs` (start and length in words, and period), by start and period, and `collapsed`, the text without the repeats.

    Words are runs without white space; case counts. A run is a stretch of at
    least SHORTEST words that repeats its smallest period at least REPEATS times and
    can't be extended. Null texts and texts without words have no runs and collapse to an empty text.
    Columns named like the added ones are replaced.
    """

    def start():
        def scan(values):
            hashes, _, _, before = texts.words(values, WORDS, fold=False)
            owner, *runs = find_runs(hashes, before)
            ahead = np.searchsorted(owner, np.arange(len(values) + 1))
            table = np.stack(runs, axis=1)
            collapsed = [without_repeats(v or "", table[a:b]) for v, a, b in zip(values, ahead.tolist(), ahead[1:].tolist())]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
            return pa.ListArray.from_arrays(ahead.astype(np.int32), spans), collapsed

        return scan

    return texts.map_texts(docs, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", start, keep)


def run_digests(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself: its number of runs, the run with the most repeats, and digests of all runs and of the text without repeats."""
    most = F.expr("aggregate(runs, get(runs, 0), (x, r) -> if(r.length * x.period > x.length * r.period, r, x))")
    found = periodic_runs(docs, keep=["doc_id"]).select("doc_id", "runs", F.sha2("collapsed", 256).alias("collapsed_sha256")).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )
