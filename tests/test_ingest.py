import gzip
import json

import pytest

from tests.brute_force import services, storms
from tests.brute_force.common import key_getter, group_by, get_nested, parse_json, table
from tests.brute_force.shapes import wkb_hex
from tests.samples.builders import (
    at,
    make_csv_bytes,
    make_page_body,
    make_radon_feature,
    make_square_ring,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tractwise.cli import main
from tractwise.plans import buildings, features, ingest, landing, radon
from tractwise.plans import storms as storm_jobs
from tractwise.sources.downloads import HttpDownloads
from tractwise.sources.http import Response
from tractwise.sources.inputs import create_literal_df, read_input


def simulate_pagination_with_retries(data_dir):
    attempts = group_by(
        services.log(data_dir), key_getter("service_url", "result_offset")
    )
    for url in {url for url, _ in attempts}:
        offset, page_no = 0, 0
        while successful_attempts := [
            pair
            for pair in enumerate(attempts[url, offset][:3], 1)
            if pair[1]["features"] is not None
        ]:
            attempt_no, page = successful_attempts[0]
            for pos, feature in enumerate(page["features"]):
                yield {
                    "service_url": url,
                    "page_no": page_no,
                    "pos": pos,
                    "attempts": attempt_no,
                    "feature": feature,
                }
            if (
                not page["features"]
                or parse_json(page["body"]).get("exceededTransferLimit") is not True
            ):
                break
            offset, page_no = offset + len(page["features"]), page_no + 1


@pytest.mark.also_larger
def test_service_ingest_paginates_with_retries_and_preserves_attributes(
    spark, data_dir
):
    get_feature_key = key_getter("service_url", "page_no", "pos")
    expected = {
        get_feature_key(row): row for row in simulate_pagination_with_retries(data_dir)
    }
    result_df = ingest.service_layer_ingest(spark, data_dir)
    for row in assert_same_rows(
        result_df, expected.values(), ignore=["attributes", "wkb_hex"]
    ):
        attributes = get_nested(expected[get_feature_key(row)]["feature"], "attributes")
        assert parse_json(row["attributes"]) == (
            attributes if isinstance(attributes, dict) else None
        )


def test_service_geometries_convert_to_wkb_or_null_if_invalid(spark, make_data):
    outer = make_square_ring(0, 0, 4)
    hole = make_square_ring(1, 1, 1)[::-1]
    island = make_square_ring(9, 9, 1)
    cases = [
        ({"x": 1, "y": 2e-7}, wkb_hex("Point", (1, 2e-7))),
        ({"rings": [[(*point, 5) for point in outer]]}, wkb_hex("Polygon", [outer])),
        (
            {"rings": [hole, island, outer]},
            wkb_hex("MultiPolygon", [[island], [outer, hole]]),
        ),
        *(({"rings": rings}, None) for rings in ([], [island, hole], [outer[:-1]])),
        ({"rings": [[["0", 0], *outer[1:-1], ["0", 0]]]}, None),
        *((geometry, None) for geometry in ({"x": "1", "y": 2}, None, 7)),
    ]
    input_dir = make_data(
        feature_pages=[
            (
                1,
                "any",
                "s",
                0,
                at(),
                make_page_body([{"geometry": geometry} for geometry, _ in cases]),
            )
        ]
    )
    actual = collect_sorted_tuples(
        ingest.service_layer_ingest(spark, input_dir).select("pos", "wkb_hex")
    )
    assert actual == [(pos, expected) for pos, (_, expected) in enumerate(cases)]


def test_linked_files_are_loaded_once_from_seed_urls(spark, warehouse):
    def make_html_response(*names):
        return Response(
            200,
            "".join(f"<a href=/LIFETAB{name}>x</a>" for name in names).encode(),
            None,
            "text/html",
        )

    format_record = "01001000100,01,001,000100,{},1,1".format
    responses_by_url = {
        "http://h/a": make_html_response(
            "1_A.CSV", "1_A.CSV#top", "1_B.CSV", "gone_A.CSV"
        ),
        "http://h/b": make_html_response("1_A.CSV", "2_A.CSV", "bad_A.CSV"),
        "http://h/LIFETAB1_A.CSV": Response(200, make_csv_bytes("", format_record(71))),
        "http://h/LIFETAB1_B.CSV": Response(200, b"another layout"),
        "http://h/LIFETAB2_A.CSV": Response(200, make_csv_bytes(format_record(72))),
        "http://h/LIFETABbad_A.CSV": Response(
            200, make_csv_bytes(format_record("old"))
        ),
    }

    def run_ingest():
        seed_urls_df = create_literal_df(
            spark, [(f"http://h/{name}",) for name in "abc"], "url string"
        )
        transport = HttpDownloads(
            2, lambda url, _: responses_by_url.get(url, Response(404))
        )
        loaded_df = ingest.ingest_linked_files(seed_urls_df, transport, warehouse)
        return collect_sorted_tuples(
            loaded_df.select("page_url", "line_no", "life_expectancy")
        )

    assert run_ingest() == [("http://h/a", 3, 71)]
    failed_df = (
        warehouse.table("download_audit").read().where("upload_status = 'FAILED'")
    )
    assert collect_sorted_tuples(failed_df.select("url")) == [
        ("http://h/LIFETABgone_A.CSV",),
        ("http://h/c",),
    ]
    responses_by_url["http://h/LIFETABbad_A.CSV"] = Response(
        200, make_csv_bytes(format_record(73))
    )
    assert run_ingest() == [
        ("http://h/a", 3, 71),
        ("http://h/b", 2, 72),
        ("http://h/b", 2, 73),
    ]


def test_load_json_folder_reports_every_matching_file(
    spark, awkward_dir, warehouse, capsys
):
    store = warehouse.files("given")
    body = make_page_body(
        [make_radon_feature(1), make_radon_feature(2, "high")]
    ).encode()
    for name, content in {
        "a.json": body,
        "deep/b.json.gz": gzip.compress(body),
        "c.json": b"{",
        "d.txt": body,
    }.items():
        store.write(f"radon/{name}", content)
    store.write("radon/e.json", json.dumps({"features": []}).encode())
    assert collect_sorted_tuples(
        ingest.load_json_folder(store, r"radon/.*\.json.*", "radon", warehouse).drop(
            "dataset"
        )
    ) == [
        ("radon/a.json", True, 2, 1, 1),
        ("radon/c.json", False, None, None, None),
        ("radon/deep/b.json.gz", True, 2, 1, 1),
        ("radon/e.json", True, 0, 0, 0),
    ]
    reason_counts_df = (
        warehouse.table("radon_quarantine").read().groupBy("reason").count()
    )
    assert collect_sorted_tuples(reason_counts_df) == [
        ("not_a_number", 2),
        ("not_a_page", 1),
    ]

    for file in table(awkward_dir, "storm_files"):
        store.write(f"storm/{file['relative_path']}", file["body"].encode())
    main(
        [
            "load",
            "--output",
            warehouse.root,
            "--pattern",
            "storm/.*",
            "storm",
            store.root,
        ]
    )
    assert "n_loaded" in capsys.readouterr().out
    assert warehouse.table("storm_points").read().count() == len(
        storms.storm_survey(awkward_dir)
    )


@pytest.mark.parametrize(
    ("job", "module"),
    [
        (radon.radon_merge, features),
        (buildings.building_merge, features),
        (storm_jobs.storm_point_merge, storm_jobs),
        (landing.csv_load_validation, landing),
    ],
)
def test_job_reads_each_input_row_once(spark, awkward_dir, monkeypatch, job, module):
    rows_scanned = spark.sparkContext.accumulator(0)
    input_row_counts = []

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_instrumented_input(*args):
        df = read_input(*args)
        input_row_counts.append(df.count())
        return df.mapInArrow(count_scanned_rows, df.schema)

    monkeypatch.setattr(module, "read_input", read_instrumented_input)
    collect_sorted_tuples(job(spark, awkward_dir))
    assert [rows_scanned.value] == input_row_counts
