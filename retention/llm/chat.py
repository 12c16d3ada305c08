"""Format conversations for training, from a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn
becomes text segments with a flag that tells whether the loss counts them.
Control strings all hold the template's mark, which is escaped inside roles
and texts, so a formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Template:
    """`before`, the role, `between`, the text and `after` make a turn; `follows` has the roles that may come after each role, '' at the start."""

    before: str = "<|"
    between: str = "|>"
    after: str = "<|end|>\n"
    mark: str = "|"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, value: str) -> str:
        return value.replace("\\", "\\\\").replace(self.mark, "\\" + self.mark)

    def unescape(self, value: str) -> str:
        return re.sub(r"\\(.)", r"\1", value, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.before + self.escape(role) + self.between, False), (self.escape(text), role in self.learned), (self.after, False)]

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of formatted turns."""
        plain = rf"([^\\{re.escape(self.mark)}]*(?:\\.[^\\{re.escape(self.mark)}]*)*)"
        turn = re.compile(re.escape(self.before) + plain + re.escape(self.between) + plain + re.escape(self.after), re.DOTALL)
        return [(self.unescape(a), self.unescape(b)) for a, b in turn.findall(formatted)]


def format_turns(rows: DataFrame, template: Template, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: key, position (from 0), in_order and segments (text, loss).

    A conversation's turns come in one partition, in order, and rows of equal
    turn by role and text. in_order is false from the first turn on whose role may
    not follow the one before. Null roles and texts count as empty. Turns pass one
    by one, so a conversation may have any number of them.
    """
    schema = T.StructType([T.StructField("key", rows.schema[key].dataType), *T.StructType.fromDDL("position long, in_order boolean, segments array<struct<text:string,loss:boolean>>").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        last, before, position, good = object(), "", 0, True
        for batch in batches:
            out = []
            for own, said_by, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != last:
                    last, before, position, good = own, "", 0, True
                good = good and said_by in template.follows.get(before, ())
                out.append({"key": own, "position": position, "in_order": good, "segments": [{"text": a, "loss": b} for a, b in template.segments(said_by, said)]})
                before, position = said_by, position + 1
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    plain = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    ordered = plain.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
    return ordered.mapInArrow(run, schema)


def read_back(formatted: DataFrame, template: Template, key: str = "conv_id") -> DataFrame:
    """What each formatted conversation holds, read from its segments alone.

    Takes the rows of `format_turns` in their order. Returns key, in_order,
    n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (of the text that the loss counts) and
    formatted_chars.
    """
    schema = T.StructType([T.StructField(key, formatted.schema["key"].dataType), *T.StructType.fromDDL("in_order boolean, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        open_key, sums = None, None
        for batch in batches:
            done = []
            for own, position, good, segments in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if sums:
                        done.append(_row(open_key, sums))
                    open_key, sums = own, [True, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                whole = "".join(s["text"] for s in segments)
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                for said_by, said in template.turns(whole):
                    sums[1] += 1
                    sums[2].update(f"{said_by}\n{said}\n".encode())
                sums[0], sums[3], sums[5] = good, sums[3] + len(learned), sums[5] + len(whole)
                sums[4].update(learned.encode())
            if done:
                yield _batch(done, arrow)
        if sums:
            yield _batch([_row(open_key, sums)], arrow)

    return formatted.select("key", "position", "in_order", "segments").mapInArrow(run, schema)


def _row(key, sums: list) -> list:
    return [key, *(x.hexdigest() if hasattr(x, "hexdigest") else x for x in sums)]


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def conversation_digests(rows: DataFrame, template: Template | None = None) -> DataFrame:
    """Format all conversations and describe what can be read back from the output."""
    template = template or Template()
    return read_back(format_turns(rows, template), template)
