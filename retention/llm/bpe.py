"""Byte-level BPE encoding and decoding over Arrow batches.

The split pattern of the vocabulary cuts a text into pieces that are encoded
separately, so equal pieces always get equal tokens. Each block of texts is cut
by array arithmetic, the tokenizers library encodes the pieces that the task
has not met yet, and the tokens are laid out again in text order. Every token
stands for a fixed string of bytes, which gives its offsets and turns tokens
back into text.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from retention.llm import texts

VOCABULARY = "byte_bpe_50k.json"
#: Pieces that a task remembers, at most; then it starts anew.
REMEMBERED = 100_000
LETTER, NUMBER, OTHER, SPACE, BREAK = range(5)


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point, as the tokenizers library classes it. Python's own Unicode tables may be of another version."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    found = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matches = np.ones(len(points), bool)
        for _, (begin, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(every):
            matches[begin:end] = False
        found[matches] = kind
    kinds = np.full(0x110000, OTHER, np.uint8)
    kinds[points] = found
    return kinds


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content, by default from the folder in TOKENIZER_DIR, for `BytePairs`."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class BytePairs:
    """Encoder and decoder of one task."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        table, special = character_bytes(), {x["content"] for x in json.loads(vocabulary)["added_tokens"]}
        vocab = self._tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.token_bytes[number] = token.encode() if token in special else bytes(table[c] for c in token)
        self.token_sizes = np.array([len(x) for x in self.token_bytes])
        self._kinds = character_kinds()
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._tokens, self._begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pieces(self, points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Begins of the split pattern's matches in code points; `breaks` are the ends of texts, which begin a piece too."""
        kinds = self._kinds[points]
        kinds[breaks] = BREAK
        before = np.concatenate([[BREAK], kinds[:-1]])
        blank = (points == 32) & (kinds == SPACE)
        after_blank = np.concatenate([[False], blank[:-1]])
        new = (kinds != before) & ~(after_blank & (kinds < SPACE))
        last = (kinds == SPACE) & (np.concatenate([kinds[1:], [BREAK]]) < SPACE)  # white space keeps its last character for what follows
        new |= last
        marks = np.flatnonzero((points == 39) & new)  # contractions: 's 't 'm 'd 're 've 'll
        padded = np.concatenate([points, np.zeros(2, np.uint32)])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        new[marks[short | long] + 1] = False
        new[marks[short] + 2] = True
        new[marks[long] + 3] = True
        return np.flatnonzero(new)

    def encode(self, values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the tokens before each text (one entry more than there are texts). Null is empty."""
        found, counts = [np.zeros(0, np.int32)], np.zeros(len(values), np.int64)
        for joined, owner, at, _ in texts.blocks(values):
            points = texts.code_points(joined)
            breaks = np.append(at[1:], len(points)) - 1
            begins = self.pieces(points, breaks)
            ends = np.append(begins[1:], len(points))
            real = ~np.isin(begins, breaks, assume_unique=True)
            begins, ends = begins[real], ends[real]
            _, first, which = np.unique(texts.run_hashes(points.astype(np.uint64) + np.uint64(1), begins, ends), return_index=True, return_inverse=True)
            rows = self._rows([joined[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)])[which]
            sizes = self._begins[rows + 1] - self._begins[rows]
            found.append(self._tokens[texts.ragged(self._begins[rows], sizes)])
            counts += np.bincount(owner[np.searchsorted(at, begins, "right") - 1], weights=sizes, minlength=len(values)).astype(np.int64)
        return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)])

    def _rows(self, pieces: list[str]) -> np.ndarray:
        """Where the tokens of each distinct piece are kept."""
        if len(self._known) > REMEMBERED:
            self._forget()
        if new := [x for x in pieces if x not in self._known]:
            made = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(made.word_ids, np.int64), minlength=len(new))
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._tokens = np.concatenate([self._tokens, np.array(made.ids, np.int32)])
            self._begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(sizes)])
        return np.fromiter((self._known[x] for x in pieces), np.int64, len(pieces))

    def decode(self, tokens: list[int]) -> bytes:
        """The bytes that tokens stand for. A character split over tokens is whole again once all of them are joined."""
        return b"".join(map(self.token_bytes.__getitem__, tokens))

    def character_spans(self, value: str, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end in characters of each token of a text; a token with part of a character covers the whole of it."""
        ends = np.cumsum(self.token_sizes[tokens])
        data = np.frombuffer(value.encode("utf-8", "surrogatepass"), np.uint8)
        leading = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to and with each byte
        return leading[ends - self.token_sizes[tokens]] - 1, leading[ends - 1]


def encode_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Add `tokens`, the ids of every whole text, and `intact`, whether decoding them gives its bytes back.

    Null and empty texts have no tokens; repeated rows are encoded alike.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def start():
        coder = BytePairs(vocabulary.value)

        def encode(values):
            tokens, before = coder.encode(values)
            intact = [coder.decode(tokens[a:b].tolist()) == (x or "").encode() for x, a, b in zip(values, before[:-1], before[1:], strict=True)]
            return pa.ListArray.from_arrays(before.astype(np.int32), tokens), intact

        return encode

    return texts.map_texts(docs, text, "tokens array<int>, intact boolean", start, keep)


def decode_tokens(coded: DataFrame, tokens: str = "tokens", keep: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Add `decoded`, the text that token ids stand for. Null ids give null; bytes that form no character become U+FFFD."""
    vocabulary = coded.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def start():
        coder = BytePairs(vocabulary.value)
        return lambda values: ([None if x is None else coder.decode(x).decode("utf-8", "replace") for x in values],)

    return texts.map_texts(coded, coded[tokens], "decoded string", start, keep)


def token_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Encode every whole text, decode it again, and return what identifies both.

    Per row: key, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 (of the decoded bytes). Null texts count as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def start():
        coder = BytePairs(vocabulary.value)
        numbers = [str(i).encode() for i in range(len(coder.token_bytes))]

        def digest(values):
            tokens, before = coder.encode(values)
            ids, decoded = [], []
            for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
                own = tokens[a:b].tolist()
                ids.append(hashlib.sha256(b" ".join(map(numbers.__getitem__, own))).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(own)).hexdigest())
            return np.diff(before), ids, decoded

        return digest

    return texts.map_texts(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, keep=[key])


def round_trip(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id"), "text"))
