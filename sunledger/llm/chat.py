"""Format conversations for training using a chat template, with round-trip validation.

Each turn is rendered, parsed with the template's grammar and compared with its source. Content that does not
round-trip is escaped until it does, so text cannot inject a turn or terminate one early.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from sunledger.llm.batches import MAX_BATCH_BYTES, Batches, map_batches

ESCAPE_CHAR = "\\"

# Turns with a null turn number go in the last section.
_LAST_SECTION = (1 << 63) - 1

_PART_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, whole boolean, "
    "text string, loss_mask array<struct<start: bigint, end: bigint>>"
)
_PART_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """A grammar in which each turn is an opening marker, content without control strings, and a closing marker.

    Roles in ``markers`` have dedicated opening and closing markers. Any other role is written by name, with the three
    ``other_role`` markers placed before the name, after the name and after the text. ``reserved`` strings are not
    markers but are also escaped in content. Escaping inserts a backslash after a control string's first character.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]],
        other_role: tuple[str, str, str],
        reserved: Iterable[str] = (),
        trained_role: str = "assistant",
    ) -> None:
        self.markers = dict(markers)
        self.other_role = other_role
        self.trained_role = trained_role
        self._role_opened_by = {opening: role for role, (opening, _) in markers.items()}
        self.control_strings = sorted(
            {*(s for pair in markers.values() for s in pair), *other_role, *reserved}
        )
        self._require_unambiguous()
        self._control = re.compile(
            "({})".format("|".join(map(re.escape, self.control_strings)))
        )
        head_tail_pairs = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self.control_strings
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in head_tail_pairs)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in head_tail_pairs)
        )

    def escape(self, content: str) -> str:
        """Insert a backslash into each control string, including any that already appear escaped."""
        return self._to_escape.sub(lambda match: match.group() + ESCAPE_CHAR, content)

    def unescape(self, content: str) -> str:
        return self._escaped.sub(lambda match: match.group()[0], content)

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse rendered text into turns in one pass, without backtracking. Return None if it is malformed."""
        leading_text, *lexemes = self._control.split(rendered)
        controls, contents = lexemes[::2], lexemes[1::2]
        turns, pos = [], 0
        while pos < len(controls):
            role = self._role_opened_by.get(controls[pos])
            expected = self.other_role if role is None else self.markers[role]
            end = pos + len(expected)
            if controls[pos:end] != list(expected) or contents[end - 1]:
                return None
            turns.append(
                Turn(
                    self.unescape(contents[pos]) if role is None else role,
                    self.unescape(contents[end - 2]),
                )
            )
            pos = end
        return None if leading_text else turns

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Return a turn's opening marker, content and closing marker, escaping only as needed to round-trip."""
        for role, text in self._spellings(turn):
            prefix, separator, suffix = self.other_role
            opening, closing = self.markers.get(
                turn.role, (prefix + role + separator, suffix)
            )
            if self.parse(opening + text + closing) == [turn]:
                return opening, text, closing
        raise ValueError(f"the template cannot express a turn of {turn.role!r}")

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        yield turn
        yield Turn(turn.role, self.escape(turn.text))
        yield Turn(self.escape(turn.role), self.escape(turn.text))

    def _require_unambiguous(self) -> None:
        if len({*self._role_opened_by, self.other_role[0]}) <= len(self.markers):
            raise ValueError("each role needs an opening string of its own")
        for control in self.control_strings:
            if len(control) < 2 or ESCAPE_CHAR in control:
                raise ValueError(
                    f"{control!r} must have two characters or more, and no backslash"
                )
            suffixes = tuple(control[start:] for start in range(1, len(control)))
            for other in self.control_strings:
                if other.startswith(suffixes) or (
                    other != control and other in control
                ):
                    raise ValueError(
                        f"the control strings {control!r} and {other!r} can overlap"
                    )


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/TEXT]"),
    reserved=["<s>"],
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``section``, ``part``, ``whole``, ``text`` and ``loss_mask``, the code-point ranges of
    ``text`` that contain the trained role's content. A conversation with turn numbers below ``section_turns`` and
    fewer than ``part_chars`` characters produces a single row with ``whole`` set to true. Other conversations are
    partitioned into sections of ``section_turns`` turn numbers and split at turn boundaries once a part reaches
    ``part_chars`` characters. Concatenate ``text`` ordered by ``section`` and ``part`` to reconstruct them.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept. Individual turns are never split. Other
    columns are ignored, and empty input produces no rows.
    """
    section = coalesce(expr(f"turn div {int(section_turns)}"), lit(_LAST_SECTION))
    turn_rows = turns.select(
        col("conv_id").cast("long"),
        section.alias("section"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in Turn._fields),
    )
    # A sentinel row (null turn and role) sorts first in section 0 and signals that the conversation has other sections.
    sentinels = (
        turn_rows.where(col("section") != 0)
        .select("conv_id")
        .distinct()
        .withColumn("section", lit(0))
    )
    partitioned = turn_rows.unionByName(
        sentinels, allowMissingColumns=True
    ).repartition("conv_id", "section")
    sorted_rows = partitioned.sortWithinPartitions(*turn_rows.columns)
    return map_batches(
        sorted_rows, partial(_format_sections, template, part_chars), _PART_SCHEMA
    )


def _format_sections(
    template: ChatTemplate, part_chars: int, batches: Batches
) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffered_chars = [], 0
    for (conv_id, section), group in groupby(rows, itemgetter("conv_id", "section")):
        first_row = next(group)
        is_only_section = section == 0 and first_row["role"] is not None
        turns = (
            Turn(row["role"], row["text"])
            for row in chain([first_row], group)
            if row["role"] is not None
        )
        for part, (text, loss_mask) in enumerate(
            _render_parts(template, turns, part_chars)
        ):
            is_whole = is_only_section and part == 0 and len(text) < part_chars
            buffer.append(
                dict(
                    zip(
                        _PART_ARROW_SCHEMA.names,
                        (conv_id, section, part, is_whole, text, loss_mask),
                    )
                )
            )
            buffered_chars += len(text)
            if buffered_chars >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PART_ARROW_SCHEMA)
                buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PART_ARROW_SCHEMA)


def _render_parts(
    template: ChatTemplate, turns: Iterable[Turn], part_chars: int
) -> Iterator[tuple[str, list]]:
    fragments, loss_mask, offset = [], [], 0
    for turn in turns:
        opening, content, closing = template.render(turn)
        if turn.role == template.trained_role:
            loss_mask.append(
                (offset + len(opening), offset + len(opening) + len(content))
            )
        fragments += [opening, content, closing]
        offset += len(opening) + len(content) + len(closing)
        if offset >= part_chars:
            yield "".join(fragments), loss_mask
            fragments, loss_mask, offset = [], [], 0
    if fragments:
        yield "".join(fragments), loss_mask
