"""Extract the main text of web pages by removing content repeated across pages of the same host.

Each page is split into token streams, one per run of consecutive blocks with the same layout path. A suffix array over
all streams of a host finds long substrings shared between pages. Blocks covered by those substrings are dropped as the
host's template, and unique blocks are kept. The suffix array is sharded by content (see ``repeats``), so the search is
exhaustive for a host of any size.

Markup corrects two failure modes of repeat detection. An article may be republished or quoted on other pages, so the
body text of an ``article`` or ``main`` element is never treated as template. Ads and user comments are often unique,
so a final filter drops blocks that are marked as boilerplate or lie outside such an element.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    concat_ws,
    flatten,
    lower,
    make_valid_utf8,
    md5,
    regexp_extract,
    unhex,
    xxhash64,
)

from tractwise.functions.arrow import flat_map_rows, apply_scalar_udf
from tractwise.llm.frames import (
    materialize,
    join_lookup,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    working_tables,
)
from tractwise.llm.html_blocks import PAGE, Block, split_blocks
from tractwise.llm.repeats import SHARD_PASSAGES, RepeatSearch, merged

# A block is template if at least this fraction of its bytes is repeated. Body text is treated as republished if at
# least this fraction of it lies in template blocks.
_REPEATED_FRACTION_THRESHOLD = 0.8
_STREAM_SCHEMA = "page binary, first_block int, scope long, owner long, data binary"
_RESULT_TYPES = {"text": "string", "n_repeated_blocks": "int", "n_marked_blocks": "int"}


def extract_main_text(
    pages: DataFrame, min_repeat_bytes: int = 60, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Add ``text`` to rows with ``url`` and ``html``: the content blocks in page order, separated by blank lines.

    ``n_repeated_blocks`` counts the blocks dropped as template, and ``n_marked_blocks`` those then dropped based on
    markup. A stream shorter than ``min_repeat_bytes`` counts as repeated only if another page has the entire stream.

    Null HTML is treated as empty, and a page without main text yields an empty string. Pages with a null or unparseable
    URL are grouped under one host. Duplicate rows, and pages with identical body text, count as one page. If layout
    paths tie for the most text, the first is used as the body. Otherwise the conventions of ``tractwise.llm`` apply.
    """
    page_key = unhex(md5(concat_ws(" ", _extract_host(), text_or_empty("html"))))
    keyed_pages = pages.select(page_key, xxhash64(_extract_host()), _valid_utf8_html())
    with working_tables() as store:
        streams = store(
            flat_map_rows(
                keyed_pages,
                partial(_iter_stream_rows, min_repeat_bytes),
                _STREAM_SCHEMA,
            )
        )
        search = RepeatSearch(
            min_repeat_bytes, across_owners=True, shard_passages=shard_passages
        )
        spans = search.spans(streams, ["page", "first_block"], store)
        repeats_column = unique_column_name(pages, "repeats")
        flattened_spans = flatten(
            collect_set(array("first_block", "start", "end").cast("array<int>"))
        )
        page_repeats = materialize(
            spans.groupBy("page").agg(flattened_spans.alias(repeats_column))
        )
    schema = ", ".join(map(" ".join, _RESULT_TYPES.items()))
    result = apply_scalar_udf(
        _extract_page_text, schema, _valid_utf8_html(), repeats_column
    )
    return with_struct_fields(
        join_lookup(pages, page_repeats, {"page": page_key}, "left"),
        result,
        _RESULT_TYPES,
    ).drop(repeats_column)


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            text_or_empty("url"), r"^\s*(?:[^/:]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _iter_stream_rows(
    min_bytes: int, page_key: bytes, host: int, html: str
) -> Iterator[tuple]:
    blocks = split_blocks(html)
    region, body_indices = _find_main_content(blocks)
    content_hash = xxhash.xxh3_64_intdigest(
        (
            "\n".join(blocks[index].text for index in sorted(body_indices)) or html
        ).encode()
    )
    for indices, data in _iter_block_streams(blocks, region, body_indices):
        yield page_key, indices[0], host, content_hash >> 1, _pad_stream(
            data, min_bytes
        )


def _extract_page_text(html: str, repeats: list[int] | None) -> tuple[str, int, int]:
    blocks = split_blocks(html)
    region, body_indices = _find_main_content(blocks)
    template_indices = set(
        _find_template_blocks(
            blocks, _iter_block_streams(blocks, region, body_indices), repeats or []
        )
    )
    if _total_text_length(
        blocks, body_indices & template_indices
    ) >= _REPEATED_FRACTION_THRESHOLD * _total_text_length(blocks, body_indices):
        template_indices -= body_indices
    else:
        # Keep repeated prose between unique body paragraphs: it is a quotation within the article.
        inner_range = range(
            min(body_indices - template_indices), max(body_indices - template_indices)
        )
        template_indices -= {
            index
            for index in body_indices
            if index in inner_range and blocks[index].prose
        }
    unique_blocks = [
        block for index, block in enumerate(blocks) if index not in template_indices
    ]
    content_texts = [
        block.text for block in unique_blocks if _is_content_candidate(block, region)
    ]
    return (
        "\n\n".join(content_texts),
        len(template_indices),
        len(unique_blocks) - len(content_texts),
    )


def _is_content_candidate(block: Block, region: int) -> bool:
    return (
        not block.furniture
        and block.region == region
        and not (block.only_links and region == PAGE)
    )


def _find_main_content(blocks: list[Block]) -> tuple[int, set[int]]:
    """Return the page's most specific region and the block indices of the layout path with the most text in it."""
    region = max(
        (block.region for block in blocks if not block.furniture), default=PAGE
    )
    candidate_indices = [
        index
        for index, block in enumerate(blocks)
        if _is_content_candidate(block, region)
    ]
    length_by_slot = Counter()
    for index in candidate_indices:
        length_by_slot[blocks[index].slot] += len(blocks[index].text)
    body_slot = max(length_by_slot, key=length_by_slot.get, default=None)
    return region, {
        index for index in candidate_indices if blocks[index].slot == body_slot
    }


def _iter_block_streams(
    blocks: list[Block], region: int, body_indices: set[int]
) -> Iterator[tuple[list[int], bytes]]:
    def stream_key(index: int) -> tuple:
        block = blocks[index]
        return (
            region != PAGE and index in body_indices,
            block.slot,
            block.region,
            block.furniture,
            block.prose,
        )

    for (is_protected, *_), group in groupby(range(len(blocks)), stream_key):
        if not is_protected:
            indices = list(group)
            yield indices, "\n".join(blocks[index].text for index in indices).encode()


def _pad_stream(data: bytes, min_bytes: int) -> bytes:
    """Pad a short stream with its own digest so that it fills one window and shares no anchor with different streams."""
    return (
        data
        + (xxhash.xxh3_128_digest(data) * min_bytes)[: max(0, min_bytes - len(data))]
    )


def _find_template_blocks(
    blocks: list[Block], streams: Iterator[tuple], repeats: list[int]
) -> Iterator[int]:
    """Yield the indices of template blocks. ``repeats`` is a flattened list of ``(first_block, start, end)`` spans."""
    spans_by_stream: dict[int, list] = {}
    for first_block, start, end in zip(repeats[::3], repeats[1::3], repeats[2::3]):
        spans_by_stream.setdefault(first_block, []).append((start, end))
    for indices, data in streams:
        repeat_mask, position = bytearray(len(data)), 0
        for start, end in merged(spans_by_stream.get(indices[0], [])):
            repeat_mask[start:end] = b"\1" * (end - start)
        for index in indices:
            size = len(blocks[index].text.encode())
            if (
                repeat_mask.count(1, position, position + size)
                >= _REPEATED_FRACTION_THRESHOLD * size
            ):
                yield index
            position += size + 1


def _total_text_length(blocks: list[Block], indices: set[int]) -> int:
    return sum(len(blocks[index].text) for index in indices)
