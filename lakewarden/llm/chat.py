"""Conversations as training text, checked by reading that text back.

A turn is rendered, parsed again and compared with its source. If the two differ, more of its
content is escaped, until they are identical. A text that imitates the template therefore cannot end
its turn, speak in another role or slip under the loss mask, and a harmless text is never touched.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.rows import text_or_empty
from lakewarden.operators.joins import lookup
from lakewarden.sources.storage import materialize

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, piece int, n_turns bigint, n_escaped bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
TURNS_PER_PART = 1024
CHARS_PER_ROW = 2**24
CHARS_PER_BATCH = 2**22
# An escaped character is its decimal code point, as in "&#60;" for "<".
ESCAPE_PATTERN = re.compile(r"&#([0-9]{1,6});")
ESCAPE_CHARACTERS = "&#0123456789;"


class Turn(NamedTuple):
    """A parsed turn. Its content, still escaped, lies from `start` up to `end` of the input."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(turn_start role role_end text turn_end separator)*``; ChatML by default."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    # Further control strings of the tokenizer, which no role or text may hold.
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for marker in (self.role_end, *self.control_strings):
            if (
                not marker
                or set(marker) & set(ESCAPE_CHARACTERS)
                or ord(max(marker)) >= 10**6
            ):
                raise ValueError(
                    f"The marker {marker!r} cannot be told from escaped text"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def parse(self, formatted: str) -> list[Turn]:
        """The turns of `formatted`, read from left to right. Anything else is a ValueError."""
        turns = []
        position = 0
        closing = self.turn_end + self.separator
        while position < len(formatted):
            role_start = position + len(self.turn_start)
            role_stop = formatted.index(self.role_end, role_start)
            start = role_stop + len(self.role_end)
            end = formatted.index(self.turn_end, start)
            role, text = formatted[role_start:role_stop], formatted[start:end]
            if (
                not formatted.startswith(self.turn_start, position)
                or not formatted.startswith(closing, end)
                or any(
                    marker in role or marker in text for marker in self.control_strings
                )
            ):
                raise ValueError(f"Malformed turn at character {position}")
            turns.append(Turn(unescape(role), unescape(text), start, end))
            position = end + len(closing)
        return turns

    def render(self, role: str, text: str) -> tuple[str, Turn, bool]:
        """The least escaped form that parses back, its parse, and whether it is escaped at all."""
        for attempt, (shown_role, shown_text) in enumerate(
            zip(
                _iter_escape_candidates(role, (self.role_end, *self.control_strings)),
                _iter_escape_candidates(text, self.control_strings),
            )
        ):
            parts = (
                self.turn_start,
                shown_role,
                self.role_end,
                shown_text,
                self.turn_end,
            )
            formatted = "".join(parts) + self.separator
            try:
                turns = self.parse(formatted)
            except ValueError:
                continue
            if [turn[:2] for turn in turns] == [(role, text)]:
                return formatted, turns[0], attempt > 0
        raise ValueError(f"{self} cannot express a turn of role {role!r}")


def unescape(text: str) -> str:
    return (
        ESCAPE_PATTERN.sub(lambda found: chr(int(found[1])), text)
        if "&#" in text
        else text
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    chars_per_row: int = CHARS_PER_ROW,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) into `FORMATTED` and `is_whole`.

    A conversation of up to `turns_per_part` turns and `chars_per_row` bytes is one whole row. A
    larger one is shared among tasks: each range of that many turn numbers is a `part`, which goes
    on in a new `piece` once it has that many characters. Rows end between turns, and joined by part
    (null last) and piece they give the whole. `loss_spans` are the code points of `text` that hold
    the texts of `loss_roles`.

    A null role or text is empty, rows without `conv_id` form one conversation, and a null turn
    comes last. Rows with the same turn are all kept, ordered by role and text. Other columns are
    ignored, and no turns give no rows.
    """
    turns = turns.select(
        xxhash64("conv_id").alias("conversation"),
        col("conv_id").cast("bigint"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    is_large = (
        f"count(*) > {turns_per_part} OR sum(octet_length(text)) > {chars_per_row}"
    )
    large = (
        turns.groupBy("conversation")
        .agg(expr(is_large).alias("is_large"))
        .where("is_large")
    )
    among_large = partial(lookup, turns, materialize(large), ["conversation"], ["turn"])

    def rendered(rows: DataFrame, part: Column, most_chars: float) -> DataFrame:
        ordered = (
            rows.withColumn("part", part)
            .repartition("conv_id", "part")
            .sortWithinPartitions(
                "conv_id", "part", asc_nulls_last("turn"), "role", "text"
            )
        )
        render = partial(_render_parts, template, frozenset(loss_roles), most_chars)
        return _map_rows(
            ordered.select("conv_id", "part", "role", "text"), render, FORMATTED_SCHEMA
        )

    part = floor(col("turn") / turns_per_part)
    whole = rendered(among_large("left_anti"), lit(0), math.inf)
    parts = rendered(among_large("left_semi"), part, chars_per_row)
    return whole.selectExpr("*", "true AS is_whole").union(
        parts.selectExpr("*", "false")
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """What formatted text alone says of each conversation, in the columns of `DIGESTS`.

    `turns_sha256` covers role, line feed, text and line feed of each parsed turn. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss spans. Whole conversations are read where
    they are. A hash cannot be split, so the rows of a larger one stream through one task.
    """
    parts = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"), "piece")
    )
    digest = partial(_digest_conversations, template)
    of_whole, of_parts = (
        _map_rows(rows.select("conv_id", "text", "loss_spans"), digest, DIGEST_SCHEMA)
        for rows in (formatted.where("is_whole"), parts)
    )
    return of_whole.union(of_parts)


def _iter_escape_candidates(content: str, markers: Sequence[str]) -> Iterator[str]:
    """`content` as it is; with its markers and look-alike escapes broken; and with every character
    escaped that could help to form one together with the template's own text."""
    yield content
    conflicts = "|".join([ESCAPE_PATTERN.pattern, *map(re.escape, markers)])
    for pattern in f"(?s)(?={conflicts}).", f"[&{re.escape(''.join(markers))}]":
        yield re.sub(pattern, lambda found: f"&#{ord(found[0])};", content)


def _render_parts(
    template: ChatTemplate,
    loss_roles: frozenset[str],
    chars_per_row: int,
    rows: Iterable[tuple],
) -> Iterator[tuple]:
    for key, turns in groupby(rows, itemgetter(0, 1)):
        piece = 0
        fragments = []
        spans = []
        length = 0
        escaped = 0
        for _, _, role, text in turns:
            if length >= chars_per_row:
                yield *key, piece, len(fragments), escaped, "".join(fragments), spans
                piece = piece + 1
                fragments = []
                spans = []
                length = 0
                escaped = 0
            fragment, turn, is_escaped = template.render(role, text)
            if role in loss_roles:
                spans.append({"start": length + turn.start, "end": length + turn.end})
            fragments.append(fragment)
            length += len(fragment)
            escaped += is_escaped
        yield *key, piece, len(fragments), escaped, "".join(fragments), spans


def _digest_conversations(
    template: ChatTemplate, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in pieces:
            formatted_chars += len(formatted)
            for turn in template.parse(formatted):
                turns += 1
                turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in spans:
                learned = unescape(formatted[span["start"] : span["end"]])
                loss_chars += len(learned)
                loss_digest.update(learned.encode())
        digests = turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest()
        yield conv_id, turns, *digests, formatted_chars


def _map_rows(rows: DataFrame, function, schema: str) -> DataFrame:
    """Stream each partition's rows through `function`, in Arrow batches of bounded size."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in function(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            pending.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if size >= CHARS_PER_BATCH:
                yield pa.record_batch(list(zip(*pending)), schema=arrow_schema)
                pending, size = [], 0
        if pending:
            yield pa.record_batch(list(zip(*pending)), schema=arrow_schema)

    return rows.mapInArrow(run, fields)
