"""Python worker batches stay bounded in size regardless of how many wide rows a partition contains."""

import gzip
from types import SimpleNamespace

import pyarrow as pa

from tests.support import collect_sorted_tuples
from tractwise.functions import arrow
from tractwise.operators import retrieval
from tractwise.operators.chunking import chunk_texts
from tractwise.operators.clustered_search import approximate_matches, build_shards
from tractwise.plans.report_index import DEFAULT_EMBEDDER, with_vectors
from tractwise.sources import landing
from tractwise.sources.downloads import download
from tractwise.sources.inputs import create_literal_df

MAX_BATCH_BYTES = 2 << 20


def assert_complete_in_bounded_batches(df, column, expected):
    actual = collect_sorted_tuples(df.select("id", column, "batch_bytes"))
    assert [row[:2] for row in actual] == [(row_id, expected) for row_id in range(120)]
    assert max(row[2] for row in actual) < MAX_BATCH_BYTES


def test_scalar_udf_receives_bounded_batches(wide_rows):
    lengths_df = wide_rows.withColumn(
        "length", arrow.apply_scalar_udf(len, "int", "text")
    )
    assert_complete_in_bounded_batches(lengths_df, "length", 100_000)


def test_flat_map_rows_receives_bounded_batches(wide_rows):
    schema = "id long, length int, batch_bytes long"
    lengths_df = arrow.flat_map_rows(
        wide_rows, lambda row_id, text, size: [(row_id, len(text), size)], schema
    )
    assert_complete_in_bounded_batches(lengths_df, "length", 100_000)


def test_configured_batch_size_is_not_overridden(spark, wide_rows):
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    actual = collect_sorted_tuples(
        wide_rows.select("batch_bytes", arrow.apply_scalar_udf(len, "int", "text"))
    )
    assert min(size for size, _ in actual) > 12_000_000


def test_wide_output_rows_are_split_into_bounded_batches():
    rows = [(row_id, b"x" * 100_000) for row_id in range(120)]
    batches = list(arrow._iter_bounded_batches(rows))
    assert [row for batch in batches for row in batch] == rows
    assert (
        max(sum(len(content) for _, content in batch) for batch in batches)
        < MAX_BATCH_BYTES
    )


def test_write_files_uses_bounded_batches(spark, wide_rows, warehouse):
    store = warehouse.files("pages")
    pages_df = wide_rows.selectExpr(
        "concat(batch_bytes, '/', id) AS relative_path", "binary(text) AS content"
    )
    landing.write_files(pages_df, store)
    written_files = collect_sorted_tuples(
        landing.list_files(spark, store).select("relative_path", "size_bytes")
    )
    assert [size for _, size in written_files] == [100_000] * 120
    assert (
        max(int(path.partition("/")[0]) for path, _ in written_files) < MAX_BATCH_BYTES
    )


def test_write_files_uses_bounded_batches_in_any_session(
    spark, wide_rows_elsewhere, warehouse
):
    store = warehouse.files("pages")
    path_expr = "concat(batch_bytes, '/', id) AS relative_path"
    landing.write_files(
        wide_rows_elsewhere.selectExpr(path_expr, "binary(text) AS content"), store
    )
    written_files = collect_sorted_tuples(
        landing.list_files(spark, store).select("relative_path", "size_bytes")
    )
    assert [size for _, size in written_files] == [100_000] * 120
    assert (
        max(int(path.partition("/")[0]) for path, _ in written_files) < MAX_BATCH_BYTES
    )


def test_download_uses_bounded_batches_in_any_session(wide_rows_elsewhere, warehouse):
    response_exprs = "200 AS http_status", "binary(text) AS body", "'' AS error_text"
    transport = SimpleNamespace(
        get=lambda requests, timeout: requests.selectExpr("*", *response_exprs)
    )
    requests_df = wide_rows_elsewhere.selectExpr(
        "*", "string(id) AS url", "string(id) AS relative_path"
    )
    saved_files = collect_sorted_tuples(
        download(requests_df, transport, warehouse.files("downloads")).select(
            "size_bytes", "batch_bytes"
        )
    )
    assert [size for size, _ in saved_files] == [100_000] * 120
    assert max(size for _, size in saved_files) < MAX_BATCH_BYTES


def test_write_texts_compresses_files_with_gz_extension(spark, warehouse):
    store = warehouse.files("pages")
    texts = [("a.json", "Peña"), ("b.json.gz", "Peña"), ("c.json.gz", "")]
    landing.write_texts(
        create_literal_df(spark, texts, "relative_path string, body string"), store
    )
    assert (
        store.read("a.json")
        == gzip.decompress(store.read("b.json.gz"))
        == "Peña".encode()
    )
    assert store.read("c.json.gz") == gzip.compress(b"", compresslevel=1, mtime=0)


def test_read_texts_uses_bounded_batches_and_reads_oversized_file_in_full(
    wide_rows, warehouse
):
    store = warehouse.files("json")
    store.write("small.json", b"[]")
    store.write("large.json", b"[" + b" " * 3 * MAX_BATCH_BYTES + b"]")
    listing_df = wide_rows.selectExpr(
        "*", "if(id = 60, 'large.json', 'small.json') AS relative_path"
    )
    actual = collect_sorted_tuples(
        landing.read_texts(listing_df, store).selectExpr("length(body)", "batch_bytes")
    )
    assert [length for length, _ in actual] == [2] * 119 + [3 * MAX_BATCH_BYTES + 2]
    assert max(size for _, size in actual) < MAX_BATCH_BYTES


def test_chunk_texts_uses_bounded_batches_in_any_session(wide_rows_elsewhere):
    chunks_df = chunk_texts(wide_rows_elsewhere, size=100_000)
    assert_complete_in_bounded_batches(chunks_df, "pos", 0)


def test_embedding_uses_bounded_batches(wide_rows):
    assert_complete_in_bounded_batches(
        with_vectors(wide_rows, "text", DEFAULT_EMBEDDER), "weights", [1.0]
    )


def test_index_search_uses_bounded_batches(spark, wide_rows):
    vector_exprs = "array(0) AS dimensions", "array(1D) AS weights"
    chunks_df = spark.range(3).selectExpr(
        "'a.pdf' AS file_name", "int(id) AS pos", *vector_exprs
    )
    requests_df = spark.range(1).selectExpr(
        "id AS request_id", "'' AS path_prefix", "1 AS max_hits", *vector_exprs
    )
    assert collect_sorted_tuples(
        approximate_matches(build_shards(chunks_df), requests_df)
    ) == [(0, 1, "a.pdf", 0, 1.0)]
    assert max(collect_sorted_tuples(wide_rows.select("batch_bytes"))) < (
        MAX_BATCH_BYTES,
    )


def test_small_batches_are_packed_into_full_blocks():
    batches = pa.table({"pos": range(25)}).to_batches(3)
    blocks = [
        pa.ipc.open_stream(row["block"][0].as_py()).read_all()
        for row in retrieval._serialize_blocks(10, batches)
    ]
    assert [block["pos"].to_pylist() for block in blocks] == [
        [*range(10)],
        [*range(10, 20)],
        [*range(20, 25)],
    ]
