"""Extract word positions and layout-preserving text from a folder of PDF reports, using a pluggable PDF library."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lag,
    lit,
    repeat,
    sort_array,
    struct,
    when,
)

from tractwise.functions.arrow import flat_map_rows
from tractwise.operators.page_tables import PAGE_KEY, assign_row_indexes
from tractwise.operators.partitioning import repartition_evenly
from tractwise.sources.landing import list_files, path_matches
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

# The width of one character of the output text, in points.
CHARACTER_POINTS = 4.0

_PAGE_RANGE_SCHEMA = "file_name string, first_page int, last_page int"
_DECODED_PAGE_SCHEMA = (
    "file_name string, page_number int, words array<struct<x0: double, x1: double, top: double, text: string>>, "
    "message string"
)


class PdfDocument(Protocol):
    """Interface for an open PDF file. Any PDF library can implement it with a thin adapter."""

    def __len__(self) -> int:
        """Return the number of pages."""

    def words(self, page_number: int) -> Iterable[tuple[float, float, float, str]]:
        """Return ``(x0, x1, top, text)`` for each word on a page. Coordinates are in points; pages are 1-based."""


OpenPdf = Callable[[bytes], PdfDocument]


def decode_reports(
    folder: FileStore, warehouse: Warehouse, open_pdf: OpenPdf, pages_per_task: int = 50
) -> DataFrame:
    """Decode every PDF in a folder, and return one row per page: ``outcome``, ``n_words``, ``text``, ``message``.

    Long reports are split into page ranges that are decoded in parallel. A failed page is logged without
    affecting the others; a file that can't be opened yields one row with a null page number. The result is
    written to ``report_pages``, and the words to ``report_words`` for table extraction.
    """
    files = (
        list_files(warehouse.spark, folder)
        .where(path_matches(r"(?i).*\.pdf"))
        .select("relative_path")
    )
    plan_ranges = partial(
        _page_ranges, folder=folder, open_pdf=open_pdf, size=pages_per_task
    )
    ranges = repartition_evenly(
        flat_map_rows(
            repartition_evenly(files, "relative_path"), plan_ranges, _PAGE_RANGE_SCHEMA
        ),
        "file_name",
        "first_page",
    )
    decode = partial(_decode_range, folder=folder, open_pdf=open_pdf)
    pages = materialize(flat_map_rows(ranges, decode, _DECODED_PAGE_SCHEMA))
    words = pages.select(*PAGE_KEY, inline("words"))
    outcomes = pages.join(layout_text(words), PAGE_KEY, "left").select(
        *PAGE_KEY,
        when(col("message").isNull(), "decoded").otherwise("error").alias("outcome"),
        array_size("words").alias("n_words"),
        "text",
        "message",
    )
    stored_pages, _ = warehouse.replace_all(
        {"report_pages": outcomes, "report_words": words}
    )
    return stored_pages


def layout_text(words: DataFrame) -> DataFrame:
    """Build each page's ``text``, using line breaks and spaces to approximate the original layout."""
    char_offset_sql = f"int(word.x0 / {CHARACTER_POINTS})"
    line = expr(
        f"""
        aggregate(sort_array(collect_list(struct(x0, text))), '', (line, word) ->
            rpad(line, greatest({char_offset_sql}, if(line = '', 0, length(line) + 1))) || word.text)"""
    )
    n_line_breaks = col("row_idx") - lag("row_idx", 1, 0).over(
        Window.partitionBy(*PAGE_KEY).orderBy("row_idx")
    )
    return (
        assign_row_indexes(words)
        .where(~col("failed"))
        .groupBy(*PAGE_KEY, "row_idx")
        .agg(line.alias("line"))
        .withColumn("line", concat(repeat(lit("\n"), n_line_breaks), "line"))
        .groupBy(*PAGE_KEY)
        .agg(
            array_join(
                sort_array(collect_list(struct("row_idx", "line"))).line, ""
            ).alias("text")
        )
    )


def _page_ranges(
    file_name: str, folder: FileStore, open_pdf: OpenPdf, size: int
) -> Iterator[tuple]:
    content = folder.read(file_name)
    try:
        n_pages = len(open_pdf(content))
    except Exception:
        # Emit a placeholder range so that the decode step hits the same error and logs it.
        n_pages = 1
    for first_page in range(1, n_pages + 1, size):
        yield file_name, first_page, min(first_page + size - 1, n_pages)


def _decode_range(
    file_name: str,
    first_page: int,
    last_page: int,
    folder: FileStore,
    open_pdf: OpenPdf,
) -> Iterator[tuple]:
    content = folder.read(file_name)
    try:
        document = open_pdf(content)
    except Exception as error:
        yield file_name, None, None, repr(error)
        return
    for page_number in range(first_page, last_page + 1):
        try:
            yield file_name, page_number, list(document.words(page_number)), None
        except Exception as error:
            yield file_name, page_number, None, repr(error)
