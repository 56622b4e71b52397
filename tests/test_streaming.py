import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import deliveries, report_search, services, storms
from tests.samples.builders import at, make_page_body, make_radon_feature
from tests.support import assert_same_rows, collect_sorted_tuples, write_table
from tractwise.models.embedding import HashingEmbedder
from tractwise.sources.inputs import SCHEMAS
from tractwise.storage.tables import Table
from tractwise.streaming import (
    damage_alerts,
    fetch_runs,
    needs_totals,
    radon_totals,
    search_index,
    storm_days,
)

STREAMS = {
    radon_totals.radon_page_stream: (services, "feature_pages"),
    damage_alerts.damage_alert_stream: (services, "feature_pages"),
    fetch_runs.fetch_health_stream: (services, "feature_pages"),
    needs_totals.needs_arrival_stream: (deliveries, "staged_files"),
    storm_days.storm_daily_stream: (storms, "storm_files"),
    search_index.search_index_refresh: (report_search, "report_texts"),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds rows to a folder as one more file and returns the folder as a stream."""
    folder = tmp_path / "arrivals"
    folder.mkdir()

    def add(table, *rows):
        write_table(tmp_path / "unfinished", table, list(rows))
        (tmp_path / "unfinished").rename(
            folder / f"{len(list(folder.iterdir()))}.parquet"
        )
        return spark.readStream.schema(SCHEMAS[table]).parquet(str(folder))

    return add


@pytest.mark.parametrize("job", STREAMS)
def test_stream_follows_a_growing_input_and_survives_a_stop(
    spark, data_dir, tmp_path, warehouse, monkeypatch, job
):
    (brute_force, name), write = STREAMS[job], Table._write
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    live = tmp_path / "live"

    def write_then_stop(self, *arguments):
        write(self, *arguments)
        raise InterruptedError

    for number, arrived in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(rows)), 4)
    ):
        so_far = tmp_path / f"after {number}"
        if not number:
            shutil.copytree(
                data_dir, live, ignore=shutil.ignore_patterns(f"{name}.parquet")
            )
            (live / f"{name}.parquet").mkdir()
        pq.write_table(rows.take(arrived), live / f"{name}.parquet/{number}.parquet")
        if number == 2:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patched.setattr(Table, "_write", write_then_stop)
                job(spark, str(live), warehouse.root)
        # The brute-force versions remember their results by folder.
        so_far.symlink_to(live)
        assert_same_rows(
            job(spark, str(live), warehouse.root),
            getattr(brute_force, job.__name__)(str(so_far)),
        )


def test_refused_needs_files_are_quarantined_once(spark, awkward_dir, warehouse):
    for _ in range(2):
        needs_totals.needs_arrival_stream(spark, awkward_dir, warehouse.root)
    quarantined = (
        warehouse.table("needs_quarantine")
        .read()
        .select("relative_path", "readable", "first_bad_line")
    )
    assert collect_sorted_tuples(quarantined) == [
        ("d2/needs/bad.csv", True, 3),
        ("d4/needs/latin.csv", False, None),
    ]


def test_index_embeds_only_newer_uploads_and_forgets_removed_files(
    spark, warehouse, arrive
):
    embedded = spark.sparkContext.accumulator(0)

    def embedder(texts):
        embedded.add(sum(map(bool, texts)))
        return HashingEmbedder()(texts)

    def refresh(*uploads):
        search_index.start_index_refresh(
            arrive("report_texts", *uploads), warehouse, None, embedder
        ).awaitTermination()
        return [
            text
            for (text,) in collect_sorted_tuples(
                search_index.read_live_index(warehouse).select("chunk_text")
            )
        ]

    first = (1, "reports/a", at(5), "first")
    others = (2, "reports/b", at(5), "second"), (3, "reports/c", at(5), "third")
    assert refresh(first, *others) == ["first", "second", "third"]
    assert refresh(
        (4, "reports/b", at(6), "newer"), (5, "reports/c", at(7), None), first
    ) == ["first", "newer"]
    assert refresh(
        (6, "reports/a", at(4), "late"), (7, "reports/c", at(6), "late")
    ) == ["first", "newer"]
    assert embedded.value == 4


def test_the_timed_stream_rewrites_only_the_bucket_of_a_new_upload(warehouse, arrive):
    uploads = arrive(
        "report_texts",
        *((number, f"reports/{number}", at(), "soil") for number in range(40)),
    )
    index = warehouse.table(search_index.INDEX_TABLE)
    query = search_index.start_index_refresh(uploads, warehouse, "1 second")
    try:
        query.processAllAvailable()
        before = set(index.folders())
        arrive("report_texts", (99, "reports/7", at(1), "creek"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len(before) > 10
        and len(before - set(index.folders()))
        == len(set(index.folders()) - before)
        == 1
    )
    assert collect_sorted_tuples(index.read().groupBy("chunk_text").count()) == [
        ("creek", 1),
        ("soil", 39),
    ]


def test_storm_reports_are_remembered_on_disk_and_the_session_is_left_alone(
    spark, warehouse, arrive
):
    query = storm_days.start_daily_counts(arrive("storm_files"), warehouse)
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_correction_takes_the_old_reading_back_exactly(warehouse, arrive):
    def totals(fetch_id, day, *tests):
        log = arrive(
            "feature_pages",
            (fetch_id, "radon", "s", 0, at(day), make_page_body(list(tests))),
        )
        radon_totals.start_radon_totals(log, warehouse).awaitTermination()
        return collect_sorted_tuples(warehouse.table(radon_totals.TOTALS_TABLE).read())

    totals(
        1,
        1,
        make_radon_feature(1, 1e300),
        make_radon_feature(2, 0.25),
        make_radon_feature(3, Zip="00102"),
    )
    assert totals(
        2, 2, make_radon_feature(1, 4.25), make_radon_feature(3, Valid_Test="N")
    ) == [("00101", 2, 1, 2.25)]


def test_a_late_request_unites_two_runs(warehouse, arrive):
    def runs(*minutes):
        log = arrive(
            "feature_pages",
            *((minute, "radon", "s", 0, at(0, minute), None) for minute in minutes),
        )
        fetch_runs.start_fetch_slots(log, warehouse).awaitTermination()
        return collect_sorted_tuples(
            fetch_runs.build_fetch_runs(
                fetch_runs.slots_table(warehouse).read()
            ).select("run_start", "n_requests")
        )

    assert runs(0, 60) == [(at(0, 0), 1), (at(0, 60), 1)]
    assert runs(30) == [(at(0, 0), 3)]


def test_a_table_of_many_files_is_streamed_where_it_lies(spark, tmp_path, warehouse):
    folder = tmp_path / "feature_pages.parquet"
    folder.mkdir()
    for number in range(4):
        write_table(
            folder / f"{number}.parquet",
            "feature_pages",
            [(number, "radon", "s", 0, at(number), None)],
        )
    runs = fetch_runs.fetch_health_stream(spark, str(tmp_path), warehouse.root)
    assert_same_rows(runs, services.fetch_health_stream(str(tmp_path)))
    assert warehouse.table_names() == ["fetch_slots"]
