"""Strict, positional reader for plain or gzipped CSV files with one record per line.

Spark's CSV source has no line numbers, always skips empty lines and fails the whole job on one truncated
archive. Loads must report errors by file and line number, so Python only decompresses the files into
blocks of lines, and native Spark expressions split, validate and cast them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    zeroifnull,
)

from tractwise.functions.arrow import flat_map_rows
from tractwise.functions.numbers import parse_as_sql
from tractwise.operators.partitioning import repartition_evenly
from tractwise.sources.landing import DECODE_ERRORS, open_decompressed
from tractwise.storage.declared import Field

GOOD = "good"
BAD = "bad"
SKIPPED = "skipped"
UNREADABLE = "unreadable"

_BLOCK_SCHEMA = (
    "relative_path string, modified_at timestamp, first_line bigint, lines string"
)
# Matches a quoted or unquoted field and its trailing comma. Matching stops at the first malformed field.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Sentinel appended after the last field. A line feed is safe because it cannot occur within a line.
_END_MARKER = "\n"


@dataclass(frozen=True)
class CsvFormat:
    """A named, reusable CSV dialect. The first line of a file is always its header."""

    quoted: bool = False
    null_texts: tuple[str, ...] = ("",)
    skip_empty_lines: bool = False


def read_lines(
    files: DataFrame,
    fields: tuple[Field, ...],
    csv_format: CsvFormat,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``(relative_path, modified_at, line_no, status, *fields)`` for every line of the files.

    The status is ``GOOD`` or ``BAD`` for a record and ``SKIPPED`` for any other line. A file that cannot be
    fully decoded yields an extra row with the status ``UNREADABLE``. Blocks are repartitioned before
    parsing so that a very large file is parsed in parallel.
    """
    decode = partial(_split_into_blocks, block_bytes=block_bytes)
    blocks = flat_map_rows(
        files.select("relative_path", "modified_at", "content"), decode, _BLOCK_SCHEMA
    )
    lines = repartition_evenly(blocks, "relative_path", "first_line").select(
        "relative_path",
        "modified_at",
        "first_line",
        posexplode_outer(split("lines", "\n")).alias("pos", "line"),
    )
    line = col("line")
    line_no = col("first_line") + zeroifnull("pos")
    is_skipped = (line_no == 1) | ((line == "") & lit(csv_format.skip_empty_lines))
    lines = lines.select(
        "relative_path",
        "modified_at",
        line_no.alias("line_no"),
        when(line.isNull(), UNREADABLE).when(is_skipped, SKIPPED).alias("status"),
        _parse_fields(line, csv_format).alias("texts"),
    )
    return _typed(lines, fields)


def _parse_fields(line: Column, csv_format: CsvFormat) -> Column:
    """Split a line into unquoted values or nulls, followed by ``_END_MARKER`` unless the quoting is malformed."""
    terminated_line = concat(line, lit(f",{_END_MARKER},"))
    tokens = split(terminated_line, ",")
    if csv_format.quoted:
        unquoted_tokens = transform(
            regexp_extract_all(terminated_line, lit(_FIELD_PATTERN)), _unquote
        )
        tokens = when(line.contains('"'), unquoted_tokens).otherwise(tokens)
    return transform(
        tokens, lambda token: when(~token.isin(*csv_format.null_texts), token)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _typed(lines: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Replace ``texts`` with a typed column per field, and set each record's status to ``GOOD`` or ``BAD``.

    Fields of the same type are parsed in one ``transform``, and records are validated by counting parsed values.
    With per-field expressions, a wide record's generated method is too large for the JVM to compile, and the
    constraints that the optimizer infers from the validation predicate double with every field.
    """
    column_by_type = {
        data_type: f"parsed_{i}"
        for i, data_type in enumerate(sorted({f.data_type for f in fields}))
    }
    for data_type, name in column_by_type.items():
        field_indices = ", ".join(
            str(i) for i, field in enumerate(fields) if field.data_type == data_type
        )
        parse_expr = f"CASE WHEN at IN ({field_indices}) THEN {parse_as_sql('text', data_type)} END"
        lines = lines.withColumn(
            name, expr(f"transform(texts, (text, at) -> {parse_expr})")
        )

    parsed_count_expr = " + ".join(
        f"size(array_compact({name}))" for name in column_by_type.values()
    )
    is_invalid = ~get("texts", len(fields)).eqNullSafe(_END_MARKER)
    is_invalid |= expr(
        f"{parsed_count_expr} < size(array_compact(slice(texts, 1, {len(fields)})))"
    )
    for i, field in enumerate(fields):
        if field.max_length is not None:
            is_invalid |= length(get("texts", i)) > field.max_length
    field_exprs = (
        f"get({column_by_type[field.data_type]}, {i}) AS `{field.name}`"
        for i, field in enumerate(fields)
    )
    validated_lines = lines.withColumn(
        "status", coalesce("status", when(is_invalid, BAD).otherwise(GOOD))
    )
    return validated_lines.selectExpr(
        "relative_path", "modified_at", "line_no", "status", *field_exprs
    )


def _split_into_blocks(
    relative_path: str, modified_at: datetime, content: bytes, block_bytes: int
) -> Iterator[tuple]:
    """Yield blocks of complete, newline-separated lines. An empty file still yields one block."""
    stream, line_no = open_decompressed(content), 1
    try:
        while (block := stream.read(block_bytes) + stream.readline()) or line_no == 1:
            lines = block.decode().replace("\r\n", "\n").removesuffix("\n")
            yield relative_path, modified_at, line_no, lines
            line_no += lines.count("\n") + 1
    except DECODE_ERRORS:
        yield relative_path, modified_at, line_no, None
