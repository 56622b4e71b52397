"""Table extraction from the positions of words on a page.

Words have the schema ``(file_name, page_number, x0, x1, top, text)``. After deduplication they are shuffled once,
by page, and every window and aggregation here reuses that partitioning. Group size is bounded by a single page,
regardless of report length. Where a function takes ``keys``, they identify the unit it treats as a page:
pass ``STACKED_TABLE_KEY`` to process each indexed table on a page separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    first,
    format_string,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    lower,
    median,
    posexplode,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from tractwise.functions.evaluation import evaluate_once
from tractwise.functions.text import has_text, strip
from tractwise.operators.partitioning import repartition_evenly

PAGE_KEY = ["file_name", "page_number"]
STACKED_TABLE_KEY = [*PAGE_KEY, "table_index"]
# Words at most this many points apart belong to the same line or column.
SNAP_POINTS = 4
# Minimum row count for a page to contain a table. Also the number of rows searched for the title and header.
MIN_ROWS = 10
# Gaps larger than these multiples of the median line spacing indicate a blank row and a new table, respectively.
BLANK_GAP, TABLE_GAP = 1.5, 3
MAX_NAME_LENGTH = 80


def has_invalid_coordinates() -> Column:
    """Return whether a word's coordinates are invalid, which marks its whole page as failed."""
    x0 = col("x0")
    x1 = col("x1")
    top = col("top")
    return ~((x0 <= x1) & _is_finite(x0) & _is_finite(x1) & _is_finite(top)).eqNullSafe(
        True
    )


def assign_table_indexes(words: DataFrame) -> DataFrame:
    """Add a 1-based ``table_index`` that increments at each large vertical gap, and drop failed pages."""
    page_window = Window.partitionBy(*PAGE_KEY)
    return (
        _with_line_gaps(words, PAGE_KEY)
        .withColumn(
            "starts_table", col("gap") > TABLE_GAP * median("gap").over(page_window)
        )
        .withColumn(
            "table_index",
            (count_if("starts_table").over(page_window.orderBy("top")) + 1).cast("int"),
        )
        .withColumn("failed", bool_or(has_invalid_coordinates()).over(page_window))
        .where(~col("failed"))
    )


def assign_row_indexes(words: DataFrame, keys: list[str] = PAGE_KEY) -> DataFrame:
    """Return the distinct, non-blank words with their ``row_idx`` and page-level metadata.

    The metadata columns are ``failed`` (any word has invalid coordinates), ``n_rows`` (text lines plus blank rows)
    and ``header_start`` (the row after the blank row that ends the title, or 0).
    """
    page_window = Window.partitionBy(*keys)
    vertical_window = Window.partitionBy(*keys).orderBy("top")
    ends_title = col("after_blank") & (col("row_idx") <= MIN_ROWS)
    return (
        _with_line_gaps(words, keys)
        .withColumn(
            "after_blank", col("gap") > BLANK_GAP * median("gap").over(page_window)
        )
        .withColumn(
            "row_idx",
            count("line_top").over(vertical_window)
            + count_if("after_blank").over(vertical_window)
            - 1,
        )
        .select(
            *keys,
            "x0",
            "x1",
            "top",
            "text",
            col("row_idx").cast("int"),
            bool_or(has_invalid_coordinates()).over(page_window).alias("failed"),
            (F.max("row_idx").over(page_window) + 1).cast("int").alias("n_rows"),
            zeroifnull(F.min(when(ends_title, col("row_idx"))).over(page_window))
            .cast("int")
            .alias("header_start"),
        )
    )


def table_grid(
    words: DataFrame, keys: list[str] = PAGE_KEY, keep_failed: bool = False
) -> DataFrame:
    """Return the non-empty cells ``(row_idx, col_idx, value)`` of each page's table, with its ``header_start``.

    A column starts where a gap separates a word from all words to its left. The title would span those gaps,
    so it is excluded from column detection and assigned to column 0. ``keep_failed`` adds a ``failed`` column
    and retains each failed page as a single header cell.
    """
    is_failed = col("failed")
    flag_cols = ["failed"] if keep_failed else []
    horizontal_window = Window.partitionBy(*keys).orderBy("x0")
    in_table = col("row_idx") >= col("header_start")
    preceding_max_x1 = F.max(when(in_table, col("x1"))).over(
        horizontal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    col_idx = when(
        in_table, count_if("starts_column").over(horizontal_window)
    ).otherwise(0)
    failed_page_overrides = {
        "row_idx": expr("if(failed, header_start, row_idx)"),
        "col_idx": expr("if(failed, 0, col_idx)"),
    }
    return (
        assign_row_indexes(words, keys)
        .where(when(is_failed, keep_failed).otherwise(col("n_rows") >= MIN_ROWS))
        .withColumn(
            "starts_column", in_table & (col("x0") - preceding_max_x1 > SNAP_POINTS)
        )
        .withColumn("col_idx", col_idx.cast("int"))
        .withColumns(failed_page_overrides if keep_failed else {})
        .groupBy(*keys, *flag_cols, "header_start", "row_idx", "col_idx")
        .agg(
            array_join(_collect_sorted(struct("x0", "top", "text")).text, " ").alias(
                "value"
            )
        )
    )


def page_tables(
    words: DataFrame, keys: list[str] = PAGE_KEY, keep_failed: bool = False
) -> DataFrame:
    """Return one row per page table, with ``last_header_row``, ``headers``, ``column_names`` and body ``rows``.

    The header ends at its first row with a cell in column 0. Each body row is an array with one string per
    column, empty for missing cells. ``keep_failed`` adds a ``failed`` column and retains each failed page
    as a table with no body rows.
    """
    flag_cols = ["failed"] if keep_failed else []
    page_window = Window.partitionBy(*keys)
    row_idx = col("row_idx")
    header_start = col("header_start")
    first_label_row = F.min(when(array_contains("filled", 0), row_idx)).over(
        page_window
    )
    cell_texts = expr(
        "transform(sequence(0, last_column), col -> coalesce(get(texts, int(array_position(filled, col)) - 1), ''))"
    )
    in_body = row_idx > col("last_header_row")
    header_lines = col("header_lines.texts")

    def build_header(_: Column, col_idx: Column) -> Column:
        return array_join(
            array_remove(transform(header_lines, lambda line: line[col_idx]), ""), " "
        )

    return (
        table_grid(words, keys, keep_failed)
        .where(row_idx >= header_start)
        .groupBy(*keys, *flag_cols, header_start, row_idx)
        # Neither column has nulls, so the two lists stay aligned.
        .agg(
            collect_list("col_idx").alias("filled"),
            collect_list("value").alias("texts"),
        )
        .withColumn("last_column", F.max(array_max("filled")).over(page_window))
        .withColumn(
            "last_header_row",
            greatest(header_start, least(first_label_row, lit(MIN_ROWS - 1))),
        )
        .withColumn("line", struct(row_idx, cell_texts.alias("texts")))
        .groupBy(*keys, *flag_cols, "last_header_row")
        .agg(
            _collect_sorted(when(~in_body, col("line"))).alias("header_lines"),
            _collect_sorted(when(in_body, col("line"))).texts.alias("rows"),
        )
        .select(
            *keys,
            *flag_cols,
            "last_header_row",
            "rows",
            evaluate_once(transform(header_lines[0], build_header)).alias("headers"),
        )
        .withColumn("names", transform("headers", _sanitize_column_name))
        .withColumn("column_names", _deduplicate_names(col("names")))
        .drop("names")
    )


def table_cells(tables: DataFrame) -> DataFrame:
    """Return page tables in long format (``row_no``, ``col_idx``, ``column_name``, ``value``), including empty cells."""
    passthrough_cols = tables.drop(
        "last_header_row", "headers", "column_names", "rows"
    ).columns
    cells = table_rows(tables).select(
        "*", posexplode("cells").alias("col_idx", "value")
    )
    column_name = get("column_names", "col_idx").alias("column_name")
    return cells.select(
        *passthrough_cols,
        "row_no",
        "col_idx",
        column_name,
        replace_newlines(col("value")).alias("value"),
    )


def table_rows(tables: DataFrame) -> DataFrame:
    """Explode page tables into one row per body row, with its ``row_no`` and ``cells``."""
    exploded_df = tables.select(
        "*", posexplode_outer("rows").alias("row_no", "cells")
    ).drop("rows")
    return exploded_df.where(col("row_no").isNotNull())


def replace_newlines(text: Column) -> Column:
    return replace(text, lit("\n"), lit(" "))


def pivot_cells(cells: DataFrame) -> DataFrame:
    """Pivot the cells of a single table from long to wide format, using its column names."""
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    columns = sorted(
        cells.select("col_idx", "column_name").distinct().limit(limit + 1).collect()
    )
    if (
        not columns
        or len(columns) > limit
        or [index for index, _ in columns] != list(range(len(columns)))
    ):
        raise ValueError("The cells must be those of exactly one table.")
    wide_df = (
        cells.groupBy("row_no")
        .pivot("col_idx", list(range(len(columns))))
        .agg(first("value"))
    )
    return wide_df.orderBy("row_no").drop("row_no").toDF(*(name for _, name in columns))


def _with_line_gaps(words: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct, non-blank words. Each line's first word gets ``line_top`` and the ``gap`` to the line above."""
    top = col("top")
    vertical_window = Window.partitionBy(*keys).orderBy("top")
    starts_line = coalesce(
        top - lag(top).over(vertical_window) > SNAP_POINTS, lit(True)
    )
    previous_line_top = last("line_top", ignorenulls=True).over(
        vertical_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_evenly(
            words.where(has_text(col("text")))
            .select(*keys, "x0", "x1", "top", "text")
            .distinct(),
            *keys,
        )
        .withColumn("line_top", when(starts_line, top))
        .withColumn("gap", col("line_top") - previous_line_top)
    )


def _sanitize_column_name(header: Column, col_idx: Column) -> Column:
    cleaned = substring(strip(replace_newlines(header)), 1, MAX_NAME_LENGTH)
    return when(has_text(header), cleaned).otherwise(format_string("COL%03d", col_idx))


def _deduplicate_names(names: Column) -> Column:
    """Deduplicate names case-insensitively, keeping the last occurrence and renaming the others by position."""

    def rename_if_duplicate(name: Column, col_idx: Column) -> Column:
        later_names = F.slice(names, col_idx + 2, array_size(names))
        is_duplicate = exists(later_names, lambda other: lower(other) == lower(name))
        return when(is_duplicate, format_string("c_%03d", col_idx)).otherwise(name)

    return transform(names, rename_if_duplicate)


def _collect_sorted(column: Column) -> Column:
    return sort_array(collect_list(column))


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")
