"""Extract appendix tables from site reports using word positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tractwise.functions.text import has_text
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.ordered import OrderedGroups
from tractwise.operators.page_tables import (
    MIN_ROWS,
    PAGE_KEY,
    STACKED_TABLE_KEY,
    has_invalid_coordinates,
    assign_table_indexes,
    replace_newlines,
    page_tables,
    assign_row_indexes,
    table_cells,
    table_grid,
    table_rows,
    pivot_cells,
)
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

APPENDIX_PAGES = range(262, 502)
# Maps measurement table headers to output column names.
SAMPLE_COLUMNS = {
    "Site": "site",
    "Sample Date": "sample_date",
    "Analyte": "analyte",
    "Result": "result",
    "Units": "units",
}
PAGE_ERROR = "A word on the page has a missing, infinite or reversed coordinate."


def report_words(
    spark: SparkSession, data_dir: str, pages: Sequence[int] = ()
) -> DataFrame:
    """Read the words on the listed pages of every report. An empty list means all pages."""
    words = read_input(spark, data_dir, "report_words")
    page = col("page_number")
    if not pages:
        return words
    words = words.where(page.between(min(pages), max(pages)))
    return (
        words
        if len(set(pages)) > max(pages) - min(pages)
        else words.where(page.isin(*pages))
    )


@job
def report_table_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each page's table, with their row and column indexes."""
    return table_grid(report_words(spark, data_dir)).drop("header_start")


@job
def report_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged header and a sanitized, unique name for each column of every page table."""
    tables = page_tables(report_words(spark, data_dir))
    columns = tables.select("*", posexplode("headers").alias("col_idx", "header"))
    column_name = get("column_names", "col_idx").alias("column_name")
    return columns.select(
        *PAGE_KEY, "col_idx", "last_header_row", "header", column_name
    )


@job
def report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages: Sequence[int] = APPENDIX_PAGES,
) -> DataFrame:
    """Extract the table on each listed page into ``report_cells``, and log failed pages in ``report_errors``.

    All page tables are stored together in long format; use ``read_report_table`` to read one in wide format.
    """
    words = report_words(spark, data_dir, pages)
    # Materialize one row per page for both the cells and the error log, so the words are scanned only once.
    tables = materialize(page_tables(words, keep_failed=True))
    return _store_cells(
        tables,
        tables.where("failed"),
        PAGE_KEY,
        _table_name(),
        Warehouse(spark, output_dir),
    )


def extract_stacked_tables(words: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Like ``report_tables``, but accepts any positioned words and supports vertically stacked tables on a page.

    Each has its own ``table_index``, title, header and columns. Short tables yield no cells but consume an index.
    """
    tables = page_tables(assign_table_indexes(words), STACKED_TABLE_KEY)
    failed_pages = (
        words.where(has_invalid_coordinates() & has_text(col("text")))
        .select(*PAGE_KEY)
        .distinct()
    )
    return _store_cells(
        tables,
        failed_pages,
        STACKED_TABLE_KEY,
        _table_name(col("table_index")),
        warehouse,
    )


def read_report_table(
    warehouse: Warehouse, file_name: str, table_name: str
) -> DataFrame:
    """Read one stored page table and pivot it to wide format with its own column names."""
    cells = warehouse.table("report_cells").read()
    return pivot_cells(
        cells.where((col("file_name") == file_name) & (col("table_name") == table_name))
    )


def page_outcomes(words: DataFrame) -> DataFrame:
    """Return each page's ``outcome`` (extracted, skipped or error), ``n_words``, ``n_rows`` and ``message``."""
    page_stats = assign_row_indexes(words).groupBy(*PAGE_KEY)
    page_stats = page_stats.agg(
        count("*").alias("n_words"),
        F.max("n_rows").alias("n_rows"),
        bool_or("failed").alias("failed"),
    )
    failed = col("failed")
    n_rows = zeroifnull("n_rows")
    return (
        words.select(*PAGE_KEY)
        .distinct()
        .join(page_stats, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            when(failed, "error")
            .when(n_rows < MIN_ROWS, "skipped")
            .otherwise("extracted")
            .alias("outcome"),
            zeroifnull("n_words").alias("n_words"),
            when(failed, None).otherwise(n_rows).alias("n_rows"),
            when(failed, PAGE_ERROR).alias("message"),
        )
    )


@job
def report_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table extraction outcome for every report page: extracted, skipped as too short, or failed."""
    return page_outcomes(report_words(spark, data_dir))


@job
def report_import_summary(
    spark: SparkSession, data_dir: str, pages: range = APPENDIX_PAGES
) -> DataFrame:
    """For each report, list the tables extracted from a page range and count the pages that yielded no table."""
    if not pages:
        raise ValueError("The range of pages is empty.")
    extracted = page_outcomes(report_words(spark, data_dir, pages)).where(
        col("outcome") == "extracted"
    )
    # The collected list is bounded: a report has at most one entry per requested page.
    tables = sort_array(
        collect_list(struct("page_number", _table_name().alias("name")))
    )
    tables_by_report = extracted.groupBy("file_name").agg(tables.alias("tables"))
    extracted_pages = coalesce("tables.page_number", array())
    pages_without_table = array_except(
        sequence(lit(pages[0]), lit(pages[-1]), lit(pages.step)), extracted_pages
    )
    reports = report_words(spark, data_dir).select("file_name").distinct()
    return reports.join(tables_by_report, "file_name", "left").select(
        "file_name",
        array_size(extracted_pages).alias("n_tables"),
        array_size(pages_without_table).alias("n_without"),
        array_min(pages_without_table).alias("first_without"),
        coalesce(array_join("tables.name", ", "), lit("none")).alias("tables_created"),
    )


@job
def report_tables_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all tables, concatenating consecutive pages with identical column names into one table."""
    page = col("page_number")
    column_names = col("column_names")
    n_rows = col("n_rows")
    tables = page_tables(report_words(spark, data_dir)).select(
        *PAGE_KEY, column_names, "rows", array_size("rows").alias("n_rows")
    )
    tables = materialize(tables).where(n_rows > 0)
    pages = (
        OrderedGroups.of(tables.drop("rows"), ["file_name"], ["page_number"])
        .with_run_numbers(
            struct((page - 1).alias("page_number"), column_names),
            struct(page, column_names),
            "table_no",
        )
        .with_running_total(n_rows, "rows_before")
        .rows.select(*PAGE_KEY, "table_no", "rows_before")
    )
    pages = materialize(pages)
    page_ranges = pages.groupBy("file_name", "table_no").agg(
        F.min(page).alias("first_page"),
        F.max(page).alias("last_page"),
        F.min("rows_before").alias("first_row"),
    )
    cells = table_cells(
        tables.join(
            skew_aware_join(pages, page_ranges, ["file_name", "table_no"]), PAGE_KEY
        )
    )
    row_no = (col("rows_before") - col("first_row") + col("row_no")).cast("int")
    return cells.select(
        "file_name",
        "first_page",
        "last_page",
        page,
        row_no.alias("row_no"),
        "col_idx",
        "column_name",
        "value",
    )


@job
def report_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per measurement from all page tables with Analyte, Result and Units columns.

    Columns are matched by name, so different table layouts map to one schema. The ``finding`` is ``detected``
    for a number, ``not_detected`` for ``ND`` or a detection limit like ``<0.50``, and otherwise ``unreadable``.
    """

    def get_cell(header: str) -> Column:
        return replace_newlines(
            get("cells", (array_position("column_names", header) - 1).cast("int"))
        )

    def parse_result(prefix_pattern: str) -> Column:
        numeric_text = regexp_extract(
            replace("result", lit(",")),
            rf"\A{prefix_pattern}(-?[0-9]+(\.[0-9]+)?)\z",
            1,
        )
        return nullif(numeric_text, lit("")).cast("double")

    finding = (
        when(col("amount").isNotNull(), "detected")
        .when((col("result") == "ND") | col("result").startswith("<"), "not_detected")
        .otherwise("unreadable")
    )
    return (
        table_rows(page_tables(report_words(spark, data_dir)))
        .select(
            *PAGE_KEY,
            "row_no",
            *(
                get_cell(header).alias(column)
                for header, column in SAMPLE_COLUMNS.items()
            ),
        )
        .where(
            (col("analyte") != "")
            & col("result").isNotNull()
            & col("units").isNotNull()
        )
        .withColumns(
            {"amount": parse_result(""), "detection_limit": parse_result("< ?")}
        )
        .withColumns(
            {"finding": finding, "sample_date": col("sample_date").try_cast("date")}
        )
    )


@job
def report_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the contaminant measurements in each report's tables by analyte and unit."""
    findings = ("detected", "not_detected", "unreadable")
    samples_by_analyte = report_samples(spark, data_dir).groupBy(
        "file_name", "analyte", "units"
    )
    return samples_by_analyte.agg(
        *(
            count_if(col("finding") == finding).alias(f"n_{finding}")
            for finding in findings
        ),
        avg("amount").alias("mean_result"),
        F.max("amount").alias("max_result"),
    )


def _store_cells(
    tables: DataFrame,
    failed_pages: DataFrame,
    keys: list[str],
    table_name: Column,
    warehouse: Warehouse,
) -> DataFrame:
    cells = table_cells(tables.withColumn("table_name", table_name))
    cells = cells.select(
        keys[0], "table_name", *keys[1:], "row_no", "col_idx", "column_name", "value"
    )
    errors = failed_pages.select(*PAGE_KEY, lit(PAGE_ERROR).alias("message"))
    stored_cells, _ = warehouse.replace_all(
        {"report_cells": cells, "report_errors": errors}
    )
    return stored_cells


def _table_name(table_index: Column | int = 1) -> Column:
    return format_string("TABLE_%03d_%03d", "page_number", lit(table_index))
