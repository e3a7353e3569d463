"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows in each becomes its completion, with the parts to learn marked:
the assistant's turns. Everything else is masked, as it is not the model's to
say.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def common_turns(chosen: list[dict], rejected: list[dict]) -> int:
    """How many turns both conversations begin with, by role and text."""
    same = 0
    for a, b in zip(chosen, rejected, strict=False):
        if (a["role"], a["text"]) != (b["role"], b["text"]):
            break
        same += 1
    return same


def render(turns: list[dict]) -> tuple[str, list[dict]]:
    """The turns as one text, and the spans of it that the model is to learn, end marks included.

    A marker inside a turn's own text is broken up, so that no text can pose as
    another turn.
    """
    parts, learned, length = [], [], 0
    for turn in turns:
        head, body = f"<|{turn['role'] or ''}|>\n", (turn["text"] or "").replace("<|", "< |") + "<|end|>\n"
        if turn["role"] == LEARNED_ROLE:
            learned.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body]
        length += len(head) + len(body)
    return "".join(parts), learned


def format_preferences(turns: DataFrame, pair_column: str = "pair_id") -> DataFrame:
    """One row per pair of conversations.

    ``turns`` has the pair's id, ``chosen`` (true for the better conversation),
    ``turn``, ``role`` and ``text``; other columns are ignored. The result has
    the id, ``prompt``, ``chosen`` and ``rejected`` (the texts), and
    ``chosen_learned`` and ``rejected_learned`` (spans of characters to learn).
    Equal turn numbers are ordered by role and text. A side without turns, or
    one that the other continues, has an empty completion. Null ids form one
    pair; null roles and texts count as empty.
    """
    turn = F.struct("turn", "role", "text")
    pairs = turns.groupBy(F.col(pair_column).alias("pair")).agg(
        F.array_sort(F.collect_list(F.when(F.col("chosen"), turn))).alias("chosen"),
        F.array_sort(F.collect_list(F.when(~F.col("chosen"), turn))).alias("rejected"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for chosen, rejected in zip(batch.column("chosen").to_pylist(), batch.column("rejected").to_pylist(), strict=True):
                same = common_turns(chosen, rejected)
                row = [render(chosen[:same])[0], *render(chosen[same:]), *render(rejected[same:])]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.string(), pa.string(), _SPANS, pa.string(), _SPANS]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("pair"), *arrays], names=["pair", "prompt", "chosen", "chosen_learned", "rejected", "rejected_learned"])

    kind = pairs.schema["pair"].dataType.simpleString()
    spans = "array<struct<start: int, end: int>>"
    rows = pairs.mapInArrow(run, f"pair {kind}, prompt string, chosen string, chosen_learned {spans}, rejected string, rejected_learned {spans}")
    return rows.withColumnRenamed("pair", pair_column)
