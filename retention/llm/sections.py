"""Token counts of sections, from one encoding of the whole text.

A text is encoded once. Tokens and sections are both spans of characters in
order, so an interval join by position gives each token its section. A token
that crosses a boundary belongs to the section that holds most of its
characters, the earlier one if two hold as many.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import texts
from retention.llm.bpe import BytePairs, read_vocabulary

#: A section ends with its line breaks.
SECTION_END = r"\n+"


def tokens_by_section(begins: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Tokens of each section; section i reaches from edges[i] to edges[i + 1], and the sections cover all tokens."""
    first = np.searchsorted(edges, begins, "right") - 1
    last = np.searchsorted(edges, ends, "left") - 1
    owner = first.copy()
    for i in np.flatnonzero(first != last).tolist():
        cuts = np.clip(edges[first[i] : last[i] + 2], begins[i], ends[i])
        owner[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(edges) - 1)


def section_tokens(docs: DataFrame, text: str = "text", section_end: str = SECTION_END, keep: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Add n_tokens of the whole text and `sections`, its sections in order with begin, end (characters, end exclusive) and n_tokens.

    A section ends after each match of `section_end`; the sections of a text
    cover it, and their tokens add up to n_tokens. Null and empty texts have no
    section.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    pattern = re.compile(section_end)
    kind = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int32())])

    def start():
        coder = BytePairs(vocabulary.value)

        def count(values):
            tokens, before = coder.encode(values)
            parts, sizes = [], []
            for value, a, b in zip(values, before[:-1], before[1:], strict=True):
                if not value:
                    sizes.append(0)
                    continue
                edges = np.unique([0, *(m.end() for m in pattern.finditer(value)), len(value)])
                parts.append((edges[:-1], edges[1:], tokens_by_section(*coder.character_spans(value, tokens[a:b]), edges)))
                sizes.append(len(edges) - 1)
            flat = [np.concatenate(x).astype(np.int32) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int32)] * 3
            rows = pa.StructArray.from_arrays([pa.array(x) for x in flat], fields=list(kind))
            return np.diff(before), pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), rows)

        return count

    return texts.map_texts(docs, text, "n_tokens long, sections array<struct<begin:int,end:int,n_tokens:int>>", start, keep)


def document_sections(spark, data_dir: str) -> DataFrame:
    """Tokens of every section of every document: one row per document and section, and one without a section for a document without text."""
    counted = section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    return counted.select("doc_id", F.col("n_tokens").alias("document_tokens"), F.posexplode_outer("sections").alias("section", "span")).select("doc_id", "document_tokens", "section", "span.*")
