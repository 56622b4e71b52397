"""Render conversations with a chat template, with round-trip validation of every turn.

The template's grammar is::

    transcript = { "<|im_start|>" role "\\n" text "<|im_end|>" "\\n" }

where neither field contains ``<|`` and the role contains no newline. In both, ``&lt;``, ``&#10;`` and ``&amp;`` encode
``<``, a newline and ``&``. Each turn is first rendered as is, parsed, and compared with its source. Stricter escaping
is applied until the two match, so ordinary text is left unchanged and no text can inject another turn.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, make_valid_utf8

from tractwise.functions.arrow import map_partition_rows, apply_scalar_udf
from tractwise.llm.frames import text_or_empty

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL_TOKEN_PREFIX = "<|"
_ESCAPES = {"<": "&lt;", "\n": "&#10;", "&": "&amp;"}
_UNESCAPES = {escape: character for character, escape in _ESCAPES.items()}
_ESCAPE_PATTERN = re.compile("|".join(_UNESCAPES))
# Escaping levels, tried in order: nothing, control tokens, then control tokens and literal escape sequences.
_CONFLICT_PATTERNS = [
    re.compile(pattern)
    for pattern in (r"(?!)", r"<(?=\|)", r"<(?=\|)|&(?=lt;|#10;|amp;)")
]

_LAST_SECTION = (1 << 63) - 1
_PART_SCHEMA = "section long, part int, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its escaped text in the transcript."""

    role: str
    text: str
    start: int
    end: int


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    section_turns: int | None = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, section, part, text, loss_spans)`` transcripts.

    ``loss_spans`` are the code point ranges of the ``loss_role`` messages in ``text``. A typical conversation produces
    one row. Long ones are never loaded into memory whole: turn numbers are bucketed into independently processed
    sections of ``section_turns``, and a section starts a new part once the current one reaches ``part_chars``. With
    ``section_turns=None``, each conversation is a single section.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows produce duplicate turns. Rows with a null id form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    role, text = (make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    section = expr(
        f"coalesce(bigint(turn) DIV {section_turns}, {_LAST_SECTION})"
        if section_turns
        else "0L"
    )
    rendered = apply_scalar_udf(render_turn, "string", role, text).alias("rendered")
    sections = turns.select(
        "conv_id", section.alias("section"), "turn", rendered
    ).repartition("conv_id", "section")
    sorted_turns = sections.sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "rendered"
    ).drop("turn")
    return map_partition_rows(
        sorted_turns,
        partial(_assemble_parts, loss_role, part_chars),
        f"{_conv_id_ddl(turns)}, {_PART_SCHEMA}",
    )


def compute_transcript_digests(parts: DataFrame, in_order: bool = False) -> DataFrame:
    """Parse formatted parts and compute per-conversation counts and checksums for validation against the source.

    ``turns_sha256`` covers each role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the
    unescaped text in the loss spans. Partial SHA-256 digests can't be merged, so all parts of a conversation stream
    through one task. Set ``in_order`` to skip the shuffle and sort when the parts come directly from
    ``format_conversations`` with one section per conversation.
    """
    if not in_order:
        parts = parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    return map_partition_rows(
        parts.select("conv_id", "text", "loss_spans"),
        _digest_conversations,
        f"{_conv_id_ddl(parts)}, {_DIGEST_SCHEMA}",
    )


def render_turn(role: str, text: str) -> str:
    """Render a turn with the lowest escaping level that round-trips exactly."""
    for pattern in _CONFLICT_PATTERNS:
        escaped_role, escaped_text = (
            pattern.sub(lambda match: _ESCAPES[match[0]], field)
            for field in (role, text)
        )
        rendered = (
            START
            + escaped_role.replace("\n", _ESCAPES["\n"])
            + "\n"
            + escaped_text
            + END
        )
        try:
            if [turn[:2] for turn in parse_transcript(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise AssertionError("A fully escaped turn always reads back.")


def parse_transcript(transcript: str) -> Iterator[Turn]:
    """Parse a transcript into turns in a single pass. Raises ``ValueError`` at the first malformed turn."""
    position = 0
    while position < len(transcript):
        role_start = position + len(START)
        start = transcript.find("\n", role_start) + 1
        end = transcript.find(_CONTROL_TOKEN_PREFIX, role_start)
        if not (
            transcript.startswith(START, position)
            and 0 < start <= end
            and transcript.startswith(END, end)
        ):
            raise ValueError(f"No well-formed turn starts at character {position}.")
        yield Turn(
            unescape(transcript[role_start : start - 1]),
            unescape(transcript[start:end]),
            start,
            end,
        )
        position = end + len(END)


def unescape(field: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], field)


def _conv_id_ddl(rows: DataFrame) -> str:
    return f"conv_id {dict(rows.dtypes)['conv_id']}"


def _assemble_parts(
    loss_role: str, part_chars: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for section_key, turns in groupby(rows, itemgetter(0, 1)):
        for part, text in enumerate(
            _concat_turns(map(itemgetter(2), turns), part_chars)
        ):
            yield *section_key, part, text, [
                turn[2:] for turn in parse_transcript(text) if turn.role == loss_role
            ]


def _concat_turns(turns: Iterable[str], part_chars: int) -> Iterator[str]:
    buffer, size = [], 0
    for turn in turns:
        if size >= part_chars:
            yield "".join(buffer)
            buffer, size = [], 0
        buffer.append(turn)
        size += len(turn)
    yield "".join(buffer)


def _digest_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in parts:
            for turn in parse_transcript(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
