import gzip
import re
from urllib.request import urlopen

import numpy as np
import pytest

from tests.brute_force import deliveries as brute_force
from tests.brute_force.common import table
from tests.samples.builders import at, make_csv_bytes
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tractwise.plans import deliveries, floodplain, landing, life, needs
from tractwise.sources.delimited import CsvFormat, read_lines
from tractwise.sources.inputs import SCHEMAS, create_literal_df, read_input
from tractwise.sources.landing import list_files
from tractwise.storage.declared import DeclaredTable, Field

JOBS = [
    life.life_expectancy_load,
    life.life_table_details,
    life.life_expectancy_merge,
    life.life_expectancy_by_tract,
    life.county_life_expectancy,
    life.life_table_audit,
    life.life_expectancy_gap_fill,
    floodplain.floodplain_load,
    floodplain.floodplain_merge,
    floodplain.flood_exposure_rollup,
    needs.neighborhood_needs,
    needs.needs_ranking,
    landing.csv_load_validation,
    landing.geo_code_coverage,
]


def make_life_expectancy_csv(*life_expectancies):
    return make_csv_bytes(
        *(f"01001000100,01,001,000100,{value},0.5,1" for value in life_expectancies)
    )


def read_life_expectancies(warehouse):
    rows = collect_dicts(
        deliveries.load_folder(
            life.LIFE_EXPECTANCY, warehouse.files("landing"), warehouse
        )
    )
    return sorted(row["life_expectancy"] for row in rows)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_matches_reference(job, brute_force, spark, data_dir)


def test_floodplain_with_geography_matches_brute_force_and_is_sorted(spark, data_dir):
    codes = [
        row["bgrp"]
        for row in assert_matches_reference(
            floodplain.floodplain_with_geography, brute_force, spark, data_dir
        )
    ]
    assert codes == sorted(codes)


def test_stage_listing_includes_every_file_with_readable_url(spark, data_dir):
    files_by_path = {
        file["relative_path"]: file for file in table(data_dir, "staged_files")
    }
    expected = [
        file
        | {
            "size_bytes": len(file["content"]),
            "matches_pattern": bool(re.fullmatch(".*A.CSV.*", path)),
        }
        for path, file in files_by_path.items()
    ]
    for row in assert_same_rows(
        landing.stage_listing(spark, data_dir), expected, ignore=["file_url"]
    ):
        with urlopen(row["file_url"]) as stream:
            assert stream.read() == files_by_path[row["relative_path"]]["content"]


def test_list_files_is_complete_across_multiple_passes(spark, warehouse):
    store = warehouse.files("landing")
    paths = [f"{a}/{b}/.{c}" for a in "xy" for b in "xyz" for c in "xy"]
    for path in paths:
        store.write(path, b"")
    assert (
        sorted(
            row["relative_path"]
            for row in collect_dicts(list_files(spark, store, entries_per_task=1))
        )
        == paths
    )


def test_line_numbers_are_preserved_across_blocks(spark):
    content = gzip.compress(
        make_csv_bytes(
            *(f"é{number},{number}" for number in range(2, 500)), ending="\r\n"
        )
    )
    files_df = create_literal_df(
        spark, [("d/a.csv.gz", at(), content)], SCHEMAS["staged_files"]
    )
    fields = (Field("name", "string", ""), Field("number", "bigint", ""))
    lines_df = read_lines(files_df, fields, CsvFormat(), block_bytes=37).where(
        "status = 'good'"
    )
    assert collect_sorted_tuples(lines_df.select("line_no", "name", "number")) == [
        (n, f"é{n}", n) for n in range(2, 500)
    ]


def test_optimizer_constraints_stay_bounded_for_wide_records(spark, awkward_dir):
    lines_df = floodplain.FLOODPLAIN.lines(
        read_input(spark, awkward_dir, "staged_files")
    )
    assert lines_df._jdf.queryExecution().optimizedPlan().constraints().size() < 100


def test_load_appends_new_files_once_and_retries_corrected_delivery(warehouse):
    store = warehouse.files("landing")
    store.write("d1/x_A.CSV", make_life_expectancy_csv(71))
    store.write("d2/x_A.CSV", make_life_expectancy_csv(72))
    store.write("d2/y_A.CSV", make_life_expectancy_csv(73, "n/a"))
    assert read_life_expectancies(warehouse) == [71]
    aborted_df = warehouse.table("life_expectancy_log").read().where("load_aborts")
    assert collect_sorted_tuples(
        aborted_df.select("relative_path", "first_bad_line")
    ) == [("d2/x_A.CSV", None), ("d2/y_A.CSV", 3)]

    store.write("d2/y_A.CSV", make_life_expectancy_csv(73, 74))
    assert (
        read_life_expectancies(warehouse)
        == read_life_expectancies(warehouse)
        == [71, 72, 73, 74]
    )


def test_load_interrupted_after_logging_recovers_without_data_loss(
    warehouse, monkeypatch
):
    def failing_append(*_):
        raise InterruptedError

    warehouse.files("landing").write("d1/x_A.CSV", make_life_expectancy_csv(71))
    assert read_life_expectancies(warehouse) == [71]
    warehouse.files("landing").write("d2/x_A.CSV", make_life_expectancy_csv(72))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DeclaredTable, "append", failing_append)
        read_life_expectancies(warehouse)
    assert read_life_expectancies(warehouse) == [71, 72]


def test_loaded_table_is_registered_in_catalog_with_comments_and_primary_key(
    spark, awkward_dir, warehouse
):
    loaded_df = floodplain.floodplain_load(spark, awkward_dir, warehouse.root)
    table_name = f"{warehouse.database}.floodplain"
    assert collect_sorted_tuples(
        spark.table(table_name).drop("write_id")
    ) == collect_sorted_tuples(loaded_df)
    assert (
        spark.catalog.getTable(table_name).description == floodplain.FLOODPLAIN.comment
    )
    assert all(column.description for column in spark.catalog.listColumns(table_name))
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} ('primary_key')").first().value
        == "bgrp"
    )


def test_replaying_deliveries_is_idempotent(spark, awkward_dir, warehouse):
    expected = brute_force.life_expectancy_merge(awkward_dir)
    for num_batches in (2, 1):
        assert_same_rows(
            life.life_expectancy_merge(spark, awkward_dir, warehouse.root, num_batches),
            expected,
        )


@pytest.mark.also_larger
def test_needs_clusters_converge_with_low_inertia(spark, data_dir):
    counts = {
        key: list(row.values())
        for key, row in brute_force.count_needs_by_neighborhood(data_dir).items()
        if sum(row.values()) >= 20
    }
    rows = collect_dicts(needs.needs_clusters(spark, data_dir))
    keys = [(row["relative_path"], row["neighborhood"]) for row in rows]
    assert sorted(keys) == sorted(counts)
    assert [row["requests"] for row in rows] == [sum(counts[key]) for key in keys]

    proportions = np.array([np.divide(counts[key], sum(counts[key])) for key in keys])

    def compute_centroid_distances(labels):
        centroids = np.array(
            [proportions[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(proportions[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(labels):
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    labels = np.array([row["cluster_no"] for row in rows])
    actual_distances = np.array([row["distance"] for row in rows])
    assert actual_distances == pytest.approx(
        compute_centroid_distances(labels)[np.arange(len(rows)), labels]
    )
    assert (compute_centroid_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    random_starts = np.random.default_rng(0).integers(4, size=(20, len(rows)))
    assert (actual_distances**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, random_starts)
    )
