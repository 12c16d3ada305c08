"""License scans with a positional index of rare words.

The words of licence notices are indexed with their positions. How many
documents hold each word tells which words of a notice are rare; a file's
occurrences of these are looked up, and each says where the notice would begin.
Where enough of them agree, the notice's key phrases must stand word for word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts
from retention.llm.contamination import WORDS

#: Names by which texts refer to a licence, and the label of each. Every word must stand in its place.
NAMES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]
MORE_NAMES = [
    ("spdx license identifier mit", "mit"),
    ("spdx license identifier apache 2 0", "apache"),
    ("spdx license identifier gpl", "gpl"),
    ("lesser general public license", "lgpl"),
    ("affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("bsd license", "bsd"),
    ("isc license", "isc"),
    ("cc0 1 0", "cc0"),
    ("cc by 4 0", "cc-by"),
    ("cc by sa 4 0", "cc-by-sa"),
    ("cc by nc 4 0", "cc-by-nc"),
    ("cc by nd 4 0", "cc-by-nd"),
    ("cc by nc sa 4 0", "cc-by-nc-sa"),
    ("cc by nc nd 4 0", "cc-by-nc-nd"),
    ("creative commons attribution 4 0 international", "cc-by"),
    ("creative commons attribution sharealike 4 0 international", "cc-by-sa"),
    ("creative commons attribution noncommercial 4 0 international", "cc-by-nc"),
]
#: Notices of licences that need not give their name: label, wording, and the phrases without which it is another licence.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ["permission is hereby granted free of charge", "to deal in the software without restriction"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ["for any purpose with or without fee is hereby granted"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        ["redistribution and use in source and binary forms", "are permitted provided that the following conditions are met"],
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ["except in compliance with the license", "apache org licenses license 2 0"],
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
        ["free and unencumbered software released into the public domain"],
    ),
]

#: Rarest words of a notice that are looked up, the share of them that must agree on where it begins, and by how many words they may differ. Names are looked up whole.
RARE, AGREEING, DRIFT = 12, 0.6, 3


class Template(NamedTuple):
    label: str
    words: np.ndarray
    phrases: list[tuple[int, np.ndarray]]  # position in the template, and words
    whole: bool


def _hashes(value: str) -> np.ndarray:
    return texts.words([value], WORDS)[0]


def template(label: str, wording: str, phrases: list[str] | None = None) -> Template:
    """A licence's wording, with phrases of it that a text must hold; without any, it must hold the whole wording."""
    words = _hashes(wording)
    parts = [words] if phrases is None else [_hashes(p) for p in phrases]
    places = [next(i for i in range(len(words)) if np.array_equal(words[i : i + len(p)], p)) for p in parts]
    return Template(label, words, list(zip(places, parts, strict=True)), phrases is None)


def known_templates() -> list[Template]:
    return [template(label, name) for name, label in NAMES + MORE_NAMES] + [template(*notice) for notice in NOTICES]


class Index:
    """Rare words of the templates: each word's postings, with template, position and weight."""

    def __init__(self, templates: list[Template], rarity: dict[int, float]) -> None:
        self.templates, postings = templates, []
        for number, t in enumerate(templates):
            weight = np.array([rarity[w] for w in t.words.tolist()])
            rarest = np.argsort(-weight, kind="stable")[: len(weight) if t.whole else RARE]
            postings += [(t.words[i], number, i, weight[i] / weight[rarest].sum()) for i in np.sort(rarest)]
        words, self.template, self.position, self.weight = (np.array(x) for x in zip(*postings, strict=True))
        order = np.argsort(words, kind="stable")
        self.template, self.position, self.weight = self.template[order], self.position[order], self.weight[order]
        self.words, self.begin, self.count = np.unique(words[order], return_index=True, return_counts=True)
        self.whole = np.array([t.whole for t in templates])

    def search(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of templates in texts given by their words' hashes: text, word in it, template, and the share of rare words, by weight, that stand there."""
        at, entry = occurrences(hashes, self.words)
        posting = texts.ragged(self.begin[entry], self.count[entry])
        at = np.repeat(at, self.count[entry])
        text = np.searchsorted(before, at, "right")
        begin, number = at - self.position[posting], self.template[posting]
        order = np.lexsort((begin, number, text))
        text, begin, number, posting = text[order], begin[order], number[order], posting[order]
        new = np.ones(len(begin), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(number) != 0) | (np.diff(begin) > np.where(self.whole[number[1:]], 0, DRIFT))
        group = np.cumsum(new) - 1
        # A word that stands in a group several times counts once.
        once = np.unique(group * len(self.weight) + posting)
        share = np.bincount(once // len(self.weight), self.weight[once % len(self.weight)], minlength=new.sum())
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1 if len(first) else first
        whole = self.whole[number[first]]
        likely = np.flatnonzero(share >= np.where(whole, 1 - 1e-9, AGREEING))
        likely = likely[[bool(whole[g]) or self._holds(hashes, before, text[first[g]], number[first[g]], begin[first[g]], begin[last[g]]) for g in likely.tolist()]] if len(likely) else likely
        first, share = first[likely], np.minimum(share[likely], 1.0)
        text, number = text[first] - 1, number[first]
        begin = np.maximum(begin[first] - before[text], 0)
        order = np.lexsort((number, begin, text))
        return text[order], begin[order], number[order], share[order]

    def _holds(self, hashes: np.ndarray, before: np.ndarray, text: int, number: int, low: int, high: int) -> bool:
        """Whether every key phrase stands in the text about where a template beginning between two words has it."""
        for place, phrase in self.templates[number].phrases:
            a, b = max(before[text - 1], low + place - DRIFT), min(before[text], high + place + DRIFT + len(phrase))
            if b - a < len(phrase) or not (np.lib.stride_tricks.sliding_window_view(hashes[a:b], len(phrase)) == phrase).all(axis=1).any():
                return False
        return True


def occurrences(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the sorted wanted hashes, and which one stands there."""
    entry = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    at = np.flatnonzero(wanted[entry] == hashes)
    return at, entry[at]


def rarity(docs: DataFrame, wanted: np.ndarray, text: str = "text") -> dict[int, float]:
    """Inverse document frequency of each wanted word over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def start():
        total = np.zeros(len(shared.value) + 1, np.int64)

        def count(values=None):
            if values is None:
                return np.arange(len(total)) - 1, total
            hashes, _, _, before = texts.words(values, WORDS)
            at, entry = occurrences(hashes, shared.value)
            owner = np.searchsorted(before, at, "right")
            total[1:] += np.bincount(np.unique(owner * len(shared.value) + entry) % len(shared.value), minlength=len(shared.value))
            total[0] += len(values)
            return None

        return count

    counts = texts.gather_texts(docs.select(F.col(text).cast("string")), "word int, docs long", start).groupBy("word").agg(F.sum("docs").alias("docs"))
    docs_with = {r.word: r.docs for r in counts.collect()}  # one row for each word of the templates
    return {w: float(np.log((docs_with.get(-1, 0) + 2) / (docs_with.get(i, 0) + 1))) for i, w in enumerate(wanted.tolist())}


def find_licenses(docs: DataFrame, text: str = "text", templates: list[Template] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add n_words and `licenses`: template (its number), label, word (where it begins) and score of every licence notice, in order.

    Words are runs of digits, letters and everything outside ASCII, A-Z taken as
    a-z. The score is the share of the notice's rare words that stand there, by
    weight. Texts that are null or have no word have no licences. Columns named
    like the added ones are replaced.
    """
    templates = known_templates() if templates is None else templates
    wanted = np.unique(np.concatenate([t.words for t in templates]))
    shared = docs.sparkSession.sparkContext.broadcast(Index(templates, rarity(docs, wanted, text)))
    labels = np.array([t.label for t in templates])

    def start():
        def scan(values):
            hashes, _, _, before = texts.words(values, WORDS)
            owner, word, number, score = shared.value.search(hashes, before)
            ahead = np.searchsorted(owner, np.arange(len(values) + 1))
            columns = [pa.array(number.astype(np.int32)), pa.array(labels[number].tolist(), pa.string()), pa.array(word), pa.array(score)]
            return np.diff(before), pa.ListArray.from_arrays(ahead.astype(np.int32), pa.StructArray.from_arrays(columns, ["template", "label", "word", "score"]))

        return scan

    return texts.map_texts(docs, text, "n_words long, licenses array<struct<template:int,label:string,word:long,score:double>>", start, keep)


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names the commonest ones."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    named = found.withColumn("named", F.expr(f"filter(licenses, x -> x.template < {len(NAMES)})"))
    return named.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.word").alias("first_word"), F.array_max("named.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias("base_labels"), F.array_join(F.array_sort(F.array_distinct("licenses.label")), ",").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
