"""Periodic runs against comparing every word with those ahead of it."""

import hashlib
import random

from retention.llm import repetition, texts

ODD = [None, "", " \n ", "a", "a a a a a a", "a a a a a", "é é é é é é x", "a b\ta b\na b a  b"]


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // repetition.REPEATS + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - begin + period >= max(repetition.SHORTEST, repetition.REPEATS * period):
                found.setdefault((begin, end - begin + period), period)
            begin = end + 1
    return sorted((a, length, period) for (a, length), period in found.items())


def repeating(rng):
    words = []
    while rng.random() < 0.85:
        letters = "abcde"[: rng.choice([1, 2, 3, 5])]
        unit = [rng.choice(letters) + rng.choice(["", str(rng.randrange(9))]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 70]))]
        words += [unit[i % len(unit)] for i in range(int(len(unit) * rng.choice([1, 3.5, 4, 4.5, 9])))]
    return " ".join(words)


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(60):
        values = [repeating(rng) for _ in range(5)] + ODD
        hashes, _, _, before = texts.words(values, repetition.WORDS, fold=False)
        owner, *runs = repetition.find_runs(hashes, before)
        for i, value in enumerate(values):
            assert [tuple(r) for r in zip(*(x[owner == i].tolist() for x in runs))] == plain_runs((value or "").split())


def test_runs_in_a_table(spark):
    rng = random.Random(6)
    values = ODD + [repeating(rng) for _ in range(20)] + ["one two three four five six seven eight nine ten " * 3000]
    docs = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "doc_id long, text string, runs string")
    for r in repetition.periodic_runs(docs).collect():
        words = (r.text or "").split()
        expected = plain_runs(words) if len(words) < 10_000 else [(0, 30_000, 10)]
        assert [tuple(x) for x in r.runs] == expected
        dropped = {i for a, length, period in expected for i in range(a + period, a + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y y y y y y y"), (2, None)], "doc_id long, text string")
    one, none = repetition.run_digests(docs).orderBy("doc_id").collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(one) == (1, 2, 9, 7, 1, 7000, sha("1,8,2\n9,7,1\n"), sha("x a b y"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))
