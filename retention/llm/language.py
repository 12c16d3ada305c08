"""Language identification of mixed-language texts.

Each word gets a score for each language, from its character trigrams. Its
script leaves only the languages written in it. Viterbi decoding then finds the
most likely sequence of languages over a text's words, with a penalty for each
switch, which labels spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts

#: Texts that training takes, at most.
TRAINING_TEXTS = 20_000
BUCKET_BITS = 18
#: Cost of a switch of language, in units of log probability.
SWITCH = 12.0
#: Scores of words in all languages that are held at once, about. A text is decoded whole, however long it is.
SCORES = 8_000_000
#: First code points of scripts and of what lies between them.
SCRIPTS = {"latin": 0x41, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600, "indic": 0x900, "thai": 0xE00, "tibetan": 0xF00, "georgian": 0x10A0, "hangul": 0x1100, "other": 0x1200, "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "syllables": 0xA000, "hangul syllables": 0xAC00, "compatible": 0xD7B0}
#: A language is written in a script that has this share of its letters.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"


class Letters:
    """Tables of one task: which code points are letters, their lower case and script."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.lower = texts.lower_table()
        self.starts = np.array(list(SCRIPTS.values()))

    def words(self, joined: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Begins, ends and scripts of words, and the bucket of the trigram around each code point; what is no letter counts as a gap."""
        points = texts.code_points(joined)
        inside = self.letter[points]
        begins, ends = texts.runs(inside)
        plain = np.concatenate([[np.uint32(0)], np.where(inside, texts.lowered(points, self.lower), np.uint32(0)), [np.uint32(0)]])
        mixed = (plain[:-2] * np.uint32(0x9E3779B1)) ^ (plain[1:-1] * np.uint32(0x85EBCA6B)) ^ (plain[2:] * np.uint32(0xC2B2AE35))
        buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
        return begins, ends, np.maximum(np.searchsorted(self.starts, points[begins], "right") - 1, 0), buckets


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Log probabilities of trigrams in each language, and the scripts of each, from rows with a text and a language."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count():
        letters, grams, scripts = Letters(), {}, {}

        def add(langs=None, values=None):
            if langs is None:
                names = list(grams)
                cells = [np.flatnonzero(np.concatenate([grams[x], scripts[x]])) for x in names]
                return [x for x, c in zip(names, cells, strict=True) for _ in c], np.concatenate([np.zeros(0, np.int64), *cells]), np.concatenate([np.zeros(0, np.int64), *(np.concatenate([grams[x], scripts[x]])[c] for x, c in zip(names, cells, strict=True))])
            for name in set(langs):
                own = [v for v, x in zip(values, langs, strict=True) if x == name]
                for joined, *_ in texts.blocks(own):
                    begins, ends, script, buckets = letters.words(joined)
                    inside = buckets[texts.ragged(begins, ends - begins)]
                    grams[name] = grams.get(name, 0) + np.bincount(inside, minlength=2**BUCKET_BITS)
                    scripts[name] = scripts.get(name, 0) + np.bincount(script, minlength=len(SCRIPTS))
            return None

        return add

    cells = texts.gather_texts(rows, "lang string, cell long, times long", count).groupBy("lang", "cell").agg(F.sum("times").alias("times")).toArrow()
    names = sorted(set(cells["lang"].to_pylist()))
    counts = np.zeros((2**BUCKET_BITS + len(SCRIPTS), len(names)))
    if names:
        counts[np.asarray(cells["cell"]), np.searchsorted(names, cells["lang"].to_pylist())] = np.asarray(cells["times"])
    grams, scripts = counts[: 2**BUCKET_BITS], counts[2**BUCKET_BITS :]
    likely = np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * 2**BUCKET_BITS)).astype(np.float32)
    written = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    written[~written.any(axis=1)] = True
    return {"names": names, "likely": likely, "scripts": np.where(written, 0, -100).astype(np.float32)}


def best_sequence(scores: np.ndarray, before: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Most likely label of every word; `before` has the words before each sequence. All sequences advance together."""
    length = np.diff(before)
    order = np.argsort(-length, kind="stable")
    begins, length = before[:-1][order], length[order]
    most = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(most), "left")  # sequences longer than t
    own = np.arange(scores.shape[1], dtype=np.int16)
    came = np.zeros(scores.shape, np.int16)
    state = scores[begins[: alive[0]]] if most else scores[:0]
    final = [None] * most
    for t in range(1, most + 1):
        live = alive[t] if t < most else 0
        final[t - 1] = state[live:].argmax(axis=1)
        if live:
            state = state[:live]
            best = state.argmax(axis=1)
            change = state[np.arange(live), best][:, None] - switch
            at = begins[:live] + t
            came[at] = np.where(state >= change, own, best[:, None])
            state = np.maximum(state, change) + scores[at]
    labels, now = np.zeros(len(scores), np.int16), np.zeros(0, np.int64)
    for t in range(most - 1, -1, -1):
        now = np.concatenate([now, final[t]])
        at = begins[: len(now)] + t
        labels[at] = now
        now = came[at, now].astype(np.int64)
    return labels


def identify(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, the language of most letters, score, its share of them, and spans (begin, end, lang and number of words) of one language each.

    Texts that are null or have no letter get `und`, score 0 and no spans, and so do all texts without a trained language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        letters, names = Letters(), np.array([*shared.value["names"], UNKNOWN], object)
        likely, scripts = shared.value["likely"], shared.value["scripts"]
        kinds = len(names) - 1

        def label(values):
            found = [(np.zeros((0, kinds), np.float32), *(np.zeros(0, np.int64),) * 3)]
            for joined, owner, at, begin in texts.blocks(values if kinds else []):
                first, last, script, buckets = letters.words(joined)
                if len(first):
                    scores = np.add.reduceat(likely[buckets[texts.ragged(first, last - first)]], np.cumsum(last - first) - (last - first), axis=0)
                    piece = np.searchsorted(at, first, "right") - 1
                    shift = begin[piece] - at[piece]
                    found.append((scores + scripts[script], first + shift, last + shift, owner[piece]))
            scores, first, last, owner = (np.concatenate(x) for x in zip(*found, strict=True))
            before = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(values)))])
            labels = best_sequence(scores, before).astype(np.int64)
            share = np.bincount(owner * (kinds + 1) + labels, last - first, len(values) * (kinds + 1)).reshape(-1, kinds + 1)
            total = share.sum(axis=1)
            best = np.where(total > 0, share.argmax(axis=1), kinds)
            new = np.ones(len(labels) + 1, bool)
            new[1:-1] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            edges = np.flatnonzero(new)
            a, b = edges[:-1], edges[1:] - 1
            spans = pa.StructArray.from_arrays([pa.array(first[a].astype(np.int32)), pa.array(last[b].astype(np.int32)), pa.array(names[labels[a]], pa.string()), pa.array((edges[1:] - a).astype(np.int32))], ["begin", "end", "lang", "words"])
            lists = pa.ListArray.from_arrays(np.searchsorted(owner[a], np.arange(len(values) + 1)).astype(np.int32), spans)
            return pa.array(names[best], pa.string()), pa.array(share.max(axis=1) / np.maximum(total, 1)), lists

        def label_all(values):
            """In parts with about SCORES scores, taking a word for every four characters."""
            part = np.cumsum([len(v or "") for v in values]) * kinds // (4 * SCORES)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
            return tuple(pa.concat_arrays(x) for x in zip(*(label(values[a:b]) for a, b in zip(edges, edges[1:])), strict=True))

        return label_all

    return texts.map_texts(docs, text, "lang_pred string, score double, spans array<struct<begin:int,end:int,lang:string,words:int>>", start, keep)


def mixed(words: int = 20):
    """Whether a text has passages of at least so many words in two or more known languages."""
    return F.size(F.array_distinct(F.expr(f"filter(spans, s -> s.words >= {words}).lang"))) > 1


def language_mix_report(spark, data_dir: str) -> DataFrame:
    """Share of mixed-language documents in each source, with languages learned from all documents that name theirs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(texts.sample_of(docs.where("lang is not null").select("doc_id", "text", "lang"), "doc_id", TRAINING_TEXTS))
    found = identify(docs, model, keep=["source"]).select("source", mixed().alias("mixed"))
    return found.groupBy("source").agg(F.count("*").alias("documents"), F.count_if("mixed").alias("mixed_documents"), F.avg(F.col("mixed").cast("double")).alias("mixed_share"))


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, by a model trained on documents of known language that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(texts.sample_of(docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "text", "lang"), "doc_id", TRAINING_TEXTS))
    return identify(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
