"""Find secrets in texts: by rules, and by a convolutional network.

Rules for assignments, access keys and hexadecimal keys always count. Every
other long token is a candidate for a small character convolutional network,
which reads the whole token with its surroundings, a window at a time; the
highest probability counts. It is trained on labelled findings,
its probabilities are calibrated on findings held back, and its threshold is one
half, or as much lower as it takes to find a given share of those.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts

#: Assignments count from 6 characters of value on, access keys from 20 characters, hexadecimal keys from 24.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "network")
#: A candidate is a run of these characters, at least so long, with a letter and a digit.
CANDIDATE_CHARACTERS, CANDIDATE_LENGTH = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 16
#: Words and numbers, of which tokens that are no secrets consist; and ordinary words taken for each finding.
PLAIN, WORD, ORDINARY = re.compile("[A-Z]?[a-z]{1,15}|[A-Z]{1,15}|[0-9]+"), re.compile(r"\b\w+"), 3
#: What the network reads at once: characters before a place in the candidate, and from there on.
BEFORE, AFTER = 20, 44
#: Windows of a candidate that are read together, and characters of all candidates that are, about.
WINDOWS, READ = 4096, 50_000
WIDTH, FILTERS = 5, 24
#: Texts from which labelled findings are taken, and findings that training takes, at most.
TRAINING_TEXTS, TRAINING_FINDINGS = 20_000, 10_000
#: Share of the findings held back that the threshold must find.
RECALL = 0.98


def rule_spans(value: str, long_runs: bool = True) -> list[tuple[str, int, int]]:
    """Kind, begin and end of what the rules find; without long runs only assignments can occur."""
    found = []
    lower = value.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(value) if len(m[2]) >= 6]
    if long_runs:
        found += [("access", *m.span()) for m in ACCESS.finditer(value) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(value) if len(m[0]) >= 24]
    return found


def long_tokens(values: list[str | None]) -> list[list[tuple[int, int]]]:
    """Begin and end of every candidate run in each text, with or without letters and digits."""
    table = np.zeros(129, bool)
    table[[ord(c) for c in CANDIDATE_CHARACTERS]] = True
    found: list[list[tuple[int, int]]] = [[] for _ in values]
    for joined, owner, at, begin in texts.blocks(values):
        first, last = texts.runs(table[np.minimum(texts.code_points(joined), 128)])
        long = last - first >= CANDIDATE_LENGTH
        first, last = first[long], last[long]
        piece = np.searchsorted(at, first, "right") - 1
        shift = begin[piece] - at[piece]
        for i, a, b in zip(owner[piece].tolist(), (first + shift).tolist(), (last + shift).tolist(), strict=True):
            found[i].append((a, b))
    return found


def candidates(value: str, runs: list[tuple[int, int]], known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Runs with a letter and a digit that no rule touches."""
    return [(a, b) for a, b in runs if re.search("[0-9]", value[a:b]) and re.search("[A-Za-z]", value[a:b]) and not any(x < b and a < y for _, x, y in known)]


def surroundings(value: str, begin: int) -> str:
    """What the network reads of a finding, always BEFORE + AFTER characters."""
    return value[max(0, begin - BEFORE) : begin].rjust(BEFORE) + value[begin : begin + AFTER].ljust(AFTER)


def stretches(value: str, begin: int, end: int) -> list[str]:
    """A candidate with what surrounds it, in pieces that overlap so that each of its windows lies in one."""
    last = max(begin, end + BEFORE - AFTER)
    return [value[max(0, a - BEFORE) : a].rjust(BEFORE) + value[a : min(a + WINDOWS - 1, last) + AFTER].ljust(AFTER) for a in range(begin, last + 1, WINDOWS)]


class Network:
    """Convolution over characters, maximum over positions, and a logistic output."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (WIDTH, 129, FILTERS))
        self.output = rng.normal(0, 0.3, FILTERS)
        self.bias = np.zeros(FILTERS + 1)
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = codes.shape[1] - WIDTH + 1
        answers = sum(self.filters[k][codes[:, k : k + steps]] for k in range(WIDTH)) + self.bias[:-1]
        where = answers.argmax(axis=1)
        return np.maximum(np.take_along_axis(answers, where[:, None], 1)[:, 0], 0), where

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return self._read(codes)[0] @ self.output + self.bias[-1]

    def probability(self, found: list[str]) -> np.ndarray:
        codes = np.minimum(np.array([[ord(c) for c in x] for x in found]), 128)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(codes) + self.shift, -30, 30)))

    def highest(self, found: list[str]) -> np.ndarray:
        """The highest probability of all windows of each text. A text has at least BEFORE + AFTER characters."""
        codes = np.minimum(texts.code_points("".join(found)), 128)
        steps = BEFORE + AFTER - WIDTH + 1
        count = len(codes) - WIDTH + 1
        strongest = sum(self.filters[k][codes[k : k + count]] for k in range(WIDTH)) + self.bias[:-1]
        width = 1
        while width < steps:  # maxima over ever wider windows
            more = min(width, steps - width)
            strongest, width = np.maximum(strongest[:-more], strongest[more:]), width + more
        scores = 1 / (1 + np.exp(-np.clip(self.slope * (np.maximum(strongest, 0) @ self.output + self.bias[-1]) + self.shift, -30, 30)))
        sizes = np.array([len(x) for x in found])
        windows = sizes - BEFORE - AFTER + 1
        return np.maximum.reduceat(scores[texts.ragged(np.cumsum(sizes) - sizes, windows)], np.cumsum(windows) - windows)

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        rng = np.random.default_rng(1)
        weights = [self.filters, self.output, self.bias]
        squares = [np.full_like(w, 1e-6) for w in weights]
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(codes)), len(codes) // 128 + 1):
                strongest, where = self._read(codes[rows])
                miss = (1 / (1 + np.exp(-np.clip(strongest @ self.output + self.bias[-1], -30, 30))) - labels[rows]) / len(rows)
                back = miss[:, None] * self.output * (strongest > 0)
                slopes = [np.zeros_like(self.filters), strongest.T @ miss, np.append(back.sum(axis=0), miss.sum())]
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (np.take_along_axis(codes[rows], where + k, 1), np.arange(FILTERS)), back)
                for w, s, g in zip(weights, squares, slopes, strict=True):
                    s += 0.05 * (g**2 - s)
                    w -= rate * g / (np.sqrt(s) + 1e-4)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray) -> None:
        """Fit slope and shift of the log odds to findings held back, then take one half as threshold, or less if recall needs it."""
        raw = self.raw(codes)
        for _ in range(500):
            miss = 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30))) - labels
            self.slope, self.shift = self.slope - 0.02 * ((miss * raw).mean() + 0.01 * self.slope), self.shift - 0.1 * miss.mean()
        scores = np.sort(1 / (1 + np.exp(-np.clip(self.slope * raw[labels == 1] + self.shift, -30, 30))))
        self.threshold = min(0.5, float(scores[int((1 - RECALL) * len(scores))]))


def is_plain(token: str) -> bool:
    """Whether a long token is made of words and numbers only, like order-2024-000117 or docs/Getting-started."""
    return all(PLAIN.fullmatch(piece) for piece in re.split("[+/_=-]+", token) if piece)


def labelled_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Findings with their surroundings, label and kind: 1 for the values that rules find, 0 for what is surely none.

    The latter are long tokens made of words and numbers, and some ordinary words
    of the texts with findings. Other long tokens may be secrets that no rule
    knows, so they have no label and are left out.
    """

    def start():
        def find(values=None):
            if values is None:
                return None
            out = []
            for value, runs in zip(values, long_tokens(values), strict=True):
                known = rule_spans(value or "", bool(runs))
                out += [(surroundings(value, value.find(ASSIGN.match(value, a)[2], a) if kind == "assign" else a), 1, kind) for kind, a, _ in known]
                free = lambda a, b: not any(x < b and a < y for _, x, y in known)
                out += [(surroundings(value, a), 0, None) for a, b in runs if free(a, b) and is_plain(value[a:b])]
                if known:
                    places = random.Random(len(value)).choices(range(len(value)), k=ORDINARY * len(known))
                    words = [m for place in places if (m := WORD.search(value, place, place + 200)) and free(m.start(), m.start() + AFTER)]
                    out += [(surroundings(value, m.start()), 0, None) for m in words]
            # Again with what comes before another finding, so that the token itself counts, not only what announces it.
            out += [(other[:BEFORE] + own[BEFORE:], *label) for (own, *label), (other, *_) in zip(out, out[-1:] + out[:-1], strict=True)]
            return tuple(zip(*out, strict=True)) if out else None

        return find

    return texts.gather_texts(docs.select(text), "found string, label int, kind string", start)


def train(findings: DataFrame) -> Network | None:
    """A network for rows of `found`, as `surroundings` gives it, and `label`; None without 10 findings of each label."""
    rows = findings.where("found is not null and label is not null").select("found", "label").distinct().orderBy(F.xxhash64("found"), "label").limit(TRAINING_FINDINGS).collect()
    labels = np.array([r["label"] for r in rows])
    if len(rows) < 20 or min(labels.sum(), (1 - labels).sum()) < 10:
        return None
    codes = np.minimum(np.array([[ord(c) for c in r["found"]] for r in rows]), 128)
    back = np.arange(len(rows)) % 4 == 0
    if not labels[back].any():
        return None
    network = Network()
    network.fit(codes[~back], labels[~back])
    network.calibrate(codes[back], labels[back])
    return network


def recall_on_unknown(findings: DataFrame, kind: str) -> float | None:
    """Share of the findings of one kind that a network trained on the other kinds alone takes for secrets.

    This tells how well it knows secrets for which there is no rule. None if it
    can't be trained or there is no such finding.
    """
    network = train(findings.where(~F.col("kind").eqNullSafe(kind)))
    rows = findings.where(F.col("kind") == kind).select("found").distinct().orderBy(F.xxhash64("found")).limit(TRAINING_FINDINGS).collect()
    return float((network.probability([r["found"] for r in rows]) >= network.threshold).mean()) if network and rows else None


def _batches(pieces: Iterable[tuple[tuple, str]]) -> Iterator[list[tuple[tuple, str]]]:
    """Pieces in lists of about READ characters."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[1])
        if size >= READ:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_secrets(docs: DataFrame, network: Network | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `secrets`: kind, begin and end (characters, end exclusive) of each finding, by begin and kind.

    Kinds are assign, access and hex for the rules, each without overlaps of its
    own, and network for other tokens that the network takes for secrets. Null
    and empty texts have none; without a network the rules alone count.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))

    def start():
        def scan(values):
            found, waiting = [], []
            for i, (value, runs) in enumerate(zip(values, long_tokens(values), strict=True)):
                found.append(rule_spans(value or "", bool(runs)))
                if network and runs:
                    waiting += [(i, a, b) for a, b in candidates(value, runs, found[i])]
            taken = set()
            for part in _batches((x, piece) for x in waiting for piece in stretches(values[x[0]], *x[1:])):
                scores = network.highest([piece for _, piece in part])
                taken |= {x for (x, _), score in zip(part, scores.tolist(), strict=True) if score >= network.threshold}
            for i, a, b in taken:
                found[i].append(("network", a, b))
            for spans in found:
                spans.sort(key=lambda x: (x[1], KINDS.index(x[0])))
            return (pa.array([[{"kind": k, "begin": a, "end": b} for k, a, b in spans] for spans in found], kind),)

        return scan

    return texts.map_texts(docs, text, "secrets array<struct<kind:string,begin:int,end:int>>", start, keep)


def without_secrets(found: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each finding in the texts by a mask; findings that overlap get one."""
    spans = (
        "aggregate(secrets, cast(array() as array<struct<begin:int,end:int>>), (s, x) -> if(size(s) > 0 and element_at(s, -1).end > x.begin,"
        " array_append(slice(s, 1, size(s) - 1), named_struct('begin', element_at(s, -1).begin, 'end', greatest(element_at(s, -1).end, x.end))),"
        " array_append(s, named_struct('begin', x.begin, 'end', x.end))))"
    )
    pieces = f"zip_with(array_append(_spans.begin, char_length({text})), array_prepend(_spans.end, 0), (b, e) -> substring({text}, e + 1, b - e))"
    return found.withColumn("_spans", F.expr(spans)).withColumn(text, F.when(F.size("_spans") > 0, F.array_join(F.expr(pieces), mask)).otherwise(F.col(text))).drop("_spans")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of what the rules find."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    network = train(labelled_findings(texts.sample_of(docs, "doc_id", TRAINING_TEXTS)))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.begin, x.end)), ',')"
    count = "cast(size(filter(secrets, x -> x.kind = '{}')) as bigint)"
    return find_secrets(docs, network, keep=["doc_id"]).select(
        "doc_id", *(F.expr(count.format(k)).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.expr(listed.format("filter(secrets, x -> x.kind <> 'network')")), 256).alias("base_sha256"), F.expr(listed.format("secrets")).alias("spans"),
    )
