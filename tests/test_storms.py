import gzip
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, expr, length, lit, repeat

from tests.brute_force import storms as brute_force
from tests.brute_force.common import key_getter, mean, table
from tests.samples.builders import storm_feature
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tractwise.models.completion import complete
from tractwise.models.severity import INSTRUCTION, with_severity
from tractwise.plans import storm_analysis, storms
from tractwise.sources.inputs import create_literal_df
from tractwise.sources.landing import list_files, read_texts

JOBS = [
    storms.storm_features,
    storms.storm_properties,
    storms.storm_rejects,
    storms.storm_survey,
    storms.storm_point_merge,
    storm_analysis.storm_event_summary,
    storm_analysis.storm_rating_history,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_matches_reference(job, brute_force, spark, data_dir)


def test_swaths_match_convex_hulls(spark, data_dir):
    rows = assert_matches_reference(
        storm_analysis.storm_swaths,
        brute_force,
        spark,
        data_dir,
        ignore=["outline_wkt"],
    )
    hulls = {
        (row["event_id"], row["min_ef"]): row["hull"]
        for row in brute_force.storm_swaths(data_dir)
    }
    for row in rows:
        hull = hulls[row["event_id"], row["min_ef"]]
        geom_type, coords = re.fullmatch(
            r"(\w+) \(+([^()]*)\)+", row["outline_wkt"]
        ).groups()
        assert geom_type == {1: "POINT", 2: "LINESTRING"}.get(len(hull), "POLYGON")
        assert [
            tuple(map(float, vertex.split())) for vertex in coords.split(",")
        ] == hull + hull[: geom_type == "POLYGON"]


def test_load_persists_properties_rejects_and_unreadable_files(
    spark, awkward_dir, warehouse
):
    storms.storm_survey(spark, awkward_dir, warehouse.root)
    stored_properties = {
        row["item_number"]: row["properties"]
        for row in collect_dicts(warehouse.table("storm_points").read())
    }
    assert stored_properties == {
        row["item_number"]: row["pairs"]
        for row in brute_force.storm_survey(awkward_dir)
    }
    assert_same_rows(
        warehouse.table("storm_quarantine").read(),
        brute_force.storm_rejects(awkward_dir),
    )
    assert collect_sorted_tuples(
        warehouse.table("storm_unreadable_files").read().select("relative_path")
    ) == [("s/cut.json",)]


def test_replaying_exports_is_idempotent(spark, awkward_dir, warehouse):
    for n_batches in (2, 1):
        merged_df = storms.storm_point_merge(
            spark, awkward_dir, warehouse.root, n_batches
        )
        assert_same_rows(merged_df, brute_force.storm_point_merge(awkward_dir))


def test_markup_is_parsed_once_and_row_numbering_avoids_single_partition(
    spark, awkward_dir
):
    plan = get_executed_plan(
        storms.point_versions(storms.storm_files(spark, awkward_dir))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "SinglePartition" not in get_executed_plan(
        storms.storm_rejects(spark, awkward_dir)
    )


def test_export_exceeding_variant_size_limit_yields_all_features(spark):
    feature = lit(json.dumps(storm_feature("x" * 9700)) + ",")
    body = concat(
        lit('{"features": ['), repeat(feature, col("id").cast("int")), lit("null]}")
    )
    files_df = (
        spark.range(14_000, 14_001, numPartitions=1)
        .select(lit("large"), body)
        .toDF("relative_path", "body")
    )
    assert (
        storms.export_features(files_df)
        .where(length("description_str") == 9700)
        .count()
        == 14_000
    )


@pytest.mark.also_larger
def test_higher_ef_ratings_have_higher_mean_severity(spark, data_dir):
    rows = assert_matches_reference(
        storm_analysis.damage_severity,
        brute_force,
        spark,
        data_dir,
        ignore=["damage_estimate"],
    )
    damage_key = key_getter("degree_of_damage", "comments")
    estimates = {
        damage_key(row): row["damage_estimate"]
        for row in rows
        if row["degree_of_damage"]
    }
    assert None not in estimates.values()

    def compute_mean_severity(*ratings):
        matching_rows = (
            row
            for row in brute_force.damage_severity(data_dir)
            if row["ratings"].intersection(ratings)
        )
        return mean(
            [
                estimates[damage_key(row)]
                for row in matching_rows
                if row["degree_of_damage"]
            ]
        )

    assert (
        compute_mean_severity("EF3", "EF4", "EF5") > compute_mean_severity("EF0") + 0.3
    )


def test_severity_accepts_only_numeric_responses_in_range(spark):
    def echo_model(prompts):
        responses = [prompt.removeprefix(INSTRUCTION) for prompt in prompts]
        if "fail" in responses:
            raise ConnectionError
        return responses

    expected = {"0.755": Decimal("0.76"), " 1\n": Decimal(1), "0": Decimal(0)}
    expected |= dict.fromkeys(("1.004", "-0.001", "5", "about 0.7", "", "fail"))
    responses_df = create_literal_df(
        spark, [(response,) for response in expected], "reply string"
    )
    assert (
        dict(
            collect_sorted_tuples(with_severity(responses_df, col("reply"), echo_model))
        )
        == expected
    )


def test_model_is_prompted_once_per_distinct_degree_and_comment(spark, awkward_dir):
    prompt_count = spark.sparkContext.accumulator(0)

    def counting_model(prompts):
        prompt_count.add(len(prompts))
        return ["0.5"] * len(prompts)

    assert (
        len(
            collect_dicts(
                storm_analysis.damage_severity(spark, awkward_dir, model=counting_model)
            )
        )
        == prompt_count.value
    )


def test_prompts_are_batched_and_transient_failure_is_retried(spark):
    calls = []

    def flaky_model(prompts):
        calls.append(prompts)
        if len(calls) == 1:
            raise ConnectionError
        return [len(prompts)] * len(prompts)

    responses_df = spark.range(71, numPartitions=1).select(
        complete(expr("string(nullif(id, 3))"), flaky_model)
    )
    assert (
        collect_sorted_tuples(responses_df) == [(None,)] + [("6",)] * 6 + [("64",)] * 64
    )


def test_damage_degrees_are_scored_without_comments(spark, awkward_dir):
    rows = collect_dicts(storm_analysis.damage_degree_severity(spark, awkward_dir))
    estimates = {row["degree_of_damage"]: row["damage_estimate"] for row in rows}
    assert sum(row["n_points"] for row in rows) == len(
        brute_force.storm_survey(awkward_dir)
    )
    assert len(rows) == len(estimates) and estimates[None] is None
    assert (
        estimates["Small limbs down"]
        < estimates["Walls collapsed"]
        < estimates["House swept away"]
    )


def test_exports_load_from_plain_and_gzipped_files(spark, awkward_dir, warehouse):
    file_store = warehouse.files("exports")
    for i, file in enumerate(table(awkward_dir, "storm_files")):
        file_store.write(
            file["relative_path"],
            (gzip.compress if i % 2 else bytes)(file["body"].encode()),
        )
    file_store.write("s/cut.json.gz", gzip.compress(b"{}")[:-4])
    points_df, _ = storms.load_exports(
        read_texts(list_files(spark, file_store), file_store), warehouse
    )
    assert_same_rows(
        points_df,
        brute_force.storm_survey(awkward_dir),
        ignore=["location", "properties"],
    )
    assert warehouse.table("storm_unreadable_files").read().count() == 2
