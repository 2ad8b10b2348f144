"""Chat formatting with templates of which only the output is known.

A template is any function from a list of turns to a string. It is called on
successive prefixes of a conversation, and consecutive outputs are compared:
what was appended is the turn's span. A template that changes what it said
before is detected the same way. Where the turn's own text lies in its span is
found by rendering the turn with two different one-letter texts.

Turns are sorted and streamed. A template may look back at any earlier turn, so it
gets the whole history. If the caller declares that a template only appends, a
few dozen turns are enough for a conversation of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]
WINDOW_TURNS = 32

FORMATTED = ("conv_id long, position long, role string, piece string, start long, end long, "
             "text_start long, text_end long, rewrites boolean")


def escape(text: str) -> str:
    """Mark characters that could form control strings."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turn_template(turns: list[Turn]) -> str:
    """``<turn role>``, the escaped text and ``</turn>``; no text can end a turn or start one."""
    return "".join(f"<turn {escape(t['role'])}>\n{escape(t['text'])}</turn>\n" for t in turns)


def read_turn(piece: str) -> Turn:
    """The turn that a piece made by ``turn_template`` stands for."""
    role, text = re.fullmatch(r"(?s)<turn ((?:[^\\<>]|\\.)*)>\n((?:[^\\<>]|\\.)*)</turn>\n", piece).groups()
    return {"role": unescape(role), "text": unescape(text)}


def turn_spans(turns: Iterable[Turn], render: Template, append_only: bool = False) -> Iterator[tuple[Turn, str, int, int, int, bool]]:
    """For each turn: the turn, the piece it appends, where the piece begins in the
    conversation's text at that time, where the turn's text lies in the piece, and
    whether the template rewrote earlier output for it. A turn that the template
    doesn't show has an empty text at the end of its piece.

    For templates that are ``append_only`` (they never change earlier output), the
    history is cut to its last turn whenever it has WINDOW_TURNS turns and the next
    turn looks the same after the short history; else it keeps growing."""
    history: list[Turn] = []
    shown, cut = render(history), 0
    for turn in turns:
        if append_only and len(history) >= WINDOW_TURNS:
            short = history[-1:]
            before = render(short)
            if render([*history, turn])[len(shown):] == render([*short, turn])[len(before):]:
                cut += len(shown) - len(before)
                history, shown = short, before
        full = render([*history, turn])
        rewrites = not full.startswith(shown)
        kept = len(commonprefix([shown, full])) if rewrites else len(shown)
        probes = [render([*history, turn | {"text": letter}]) for letter in "ab"]
        start = len(commonprefix(probes))
        if probes[0] == probes[1]:
            start = end = len(full)
        else:
            end = len(full) - (len(probes[0]) - start - 1)
            kept = min(kept, start)
        yield turn, full[kept:], cut + kept, start - kept, end - kept, rewrites
        history.append(turn)
        shown = full


def format_conversations(turns: DataFrame, template: Template = turn_template, append_only: bool = False) -> DataFrame:
    """Format the rows (conv_id, turn, role, text), one output row for each turn.

    ``piece`` is what the turn adds to its conversation's text, from character
    ``start`` to ``end`` as it reads after this turn; its own text lies from ``text_start`` to ``text_end``.
    ``rewrites`` marks turns for which the template changed earlier output; their
    piece starts at the first change, or at the turn's text if that comes before. ``append_only`` declares that the template never
    does so, which makes long conversations cheap; ``turn_template`` always counts as
    such. Null roles and texts are empty; rows with equal turn numbers are ordered by role and text, and repeated rows stay."""
    append_only = append_only or template is turn_template
    rows = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv_id, own in _grouped(_row_stream(batches)):
            spans = turn_spans(({"role": r["role"], "text": r["text"]} for r in own), template, append_only)
            for position, (turn, piece, start, low, high, rewrites) in enumerate(spans):
                made.append((conv_id, position, turn["role"], piece, start, start + len(piece),
                             start + low, start + high, rewrites))
                if len(made) == 1000:
                    yield _batch(made, FORMATTED)
                    made = []
        if made:
            yield _batch(made, FORMATTED)

    return rows.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row for each conversation, read back from the output of
    ``format_conversations`` with ``turn_template``: number of turns, a digest of all
    roles and texts, and length and digest of the texts that count for the loss."""
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv_id, own in _grouped(_row_stream(batches)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = end = 0
            for row in own:
                turn = read_turn(row["piece"])
                turns.update(f"{turn['role']}\n{turn['text']}\n".encode())
                if turn["role"] == loss_role:
                    text = unescape(row["piece"][row["text_start"] - row["start"]:row["text_end"] - row["start"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                n_turns, end = n_turns + 1, row["end"]
            made.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), end))
            if len(made) == 1000:
                yield _batch(made, schema)
                made = []
        if made:
            yield _batch(made, schema)

    # The rows still stand sorted by conversation in their partitions.
    return formatted.mapInArrow(run, schema)


def _row_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            yield from batch.slice(first, 500).to_pylist()


def _grouped(rows: Iterator[dict]) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(rows, key=lambda r: r["conv_id"])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])
