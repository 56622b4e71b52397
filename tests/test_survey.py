import re
from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pytest

from tests.brute_force.common import key_getter, distinct, group_by, known, table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tractwise.operators import partitioning
from tractwise.plans import survey, survey_checks
from tractwise.sources.inputs import read_input

JOBS = [
    survey.survey_region_extract,
    survey.employment_rate,
    survey.category_breakdown,
    survey.survey_place_profile,
    survey.category_shares,
    survey.survey_yearly_change,
    survey.zip_population,
    survey_checks.survey_rollup_check,
    survey_checks.survey_label_check,
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.also_larger
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_reference_sql(data_dir, job.__name__))


def test_employment_rate_reproduces_published_percentages_in_date_order(
    spark, make_data
):
    published = {
        2024: (234852, 149323),
        2022: (239897, 153877),
        2023: (237461, 155864),
        2025: (0, 0),
    }
    labels = {
        survey.WORKING_AGE_1YR: "Work | Total",
        survey.EMPLOYED_1YR: "Work | Employed",
    }
    series = [
        ("geoId/12345", f"retired {code}", label, date(year, 12, 31), value)
        for year, values in published.items()
        for (code, label), value in zip(labels.items(), values)
    ]
    input_dir = make_data(survey_series=series, survey_attributes=list(labels.items()))
    rates = [
        row["pct_employed"]
        for row in collect_dicts(survey.employment_rate(spark, input_dir, "12345"))
    ]
    assert rates == pytest.approx(
        [64.14294468, 65.637725774, 63.581745099, None], abs=1e-9
    )


def test_wide_table_has_a_column_per_category_and_is_sorted_by_date(spark, awkward_dir):
    wide_df = survey.build_category_table(
        read_input(spark, awkward_dir, "survey_series")
    )
    categories = [
        " (2)",
        "HILL",
        "Hill (2)",
        "Mixed",
        "St. `Coast`",
        "Total",
        "date (2)",
        "null",
    ]
    assert wide_df.columns == ["geo_id", "date", *categories]
    dates = [row["date"] for row in collect_dicts(wide_df)]
    assert dates == sorted(dates)


def test_wide_table_rejects_too_many_categories(spark, awkward_dir, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="pivotMaxValues"):
        survey.build_category_table(read_input(spark, awkward_dir, "survey_series"))


def test_region_extract_writes_a_table_per_county_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    first_run_rows = collect_sorted_tuples(
        survey.survey_region_extract(spark, awkward_dir, warehouse.root)
    )
    assert (
        collect_sorted_tuples(
            survey.survey_region_extract(spark, awkward_dir, warehouse.root)
        )
        == first_run_rows
    )
    assert warehouse.table_names() == ["survey_03901", "survey_03903"]


def test_region_extract_scans_once_and_preserves_duplicates_and_nulls(
    spark, make_data, warehouse, files_scanned
):
    geo_ids = [
        "geoId/01001",
        "geoId/01001",
        "censusBlockGroup/010030001001",
        "geoId/02001",
        "zip/01001",
        None,
    ]
    series = [
        (geo_id, survey.POPULATION, None, date(2020, 12, 31), None)
        for geo_id in geo_ids
    ]
    expected = {
        "01001": series[:2],
        "01003": series[2:3],
        "01": series[:3],
        "09999": [],
    }
    extract_df = survey.survey_region_extract(
        spark, make_data(survey_series=series), warehouse.root, list(expected)
    )
    assert collect_sorted_tuples(extract_df) == sorted(
        (county, *row) for county, rows in expected.items() for row in rows
    )
    assert warehouse.table("survey_09999").read().columns == extract_df.columns[1:]
    assert files_scanned.count("survey_series.parquet") == 1


@pytest.mark.also_larger
def test_approx_coverage_is_within_tolerance(spark, data_dir):
    non_null_rows = [
        row for row in table(data_dir, "survey_series") if row["value"] is not None
    ]
    groups = group_by(
        non_null_rows, lambda row: (row["variable"], str(row["date"].year))
    )
    groups |= group_by(non_null_rows, lambda row: (row["variable"], "all"))
    result = collect_dicts(survey_checks.survey_coverage_approx(spark, data_dir))
    assert sorted(map(key_getter("variable", "period"), result)) == sorted(groups)
    for row in result:
        geo_ids = known(groups[row["variable"], row["period"]], "geo_id")
        assert row["n_rows"] == len(geo_ids)
        assert row["approx_places"] == pytest.approx(len(set(geo_ids)), rel=0.05, abs=2)


@pytest.mark.also_larger
def test_class_breaks_are_approximate_quintiles(spark, data_dir):
    series = distinct(
        row for row in table(data_dir, "survey_series") if row["value"] is not None
    )
    groups = group_by(
        (row for row in series if row["geo_id"].startswith("censusBlockGroup/")),
        key_getter("variable", "date"),
    )
    result = collect_dicts(survey_checks.survey_class_breaks(spark, data_dir))
    assert len(result) == 4 * len(groups)
    for row in result:
        values = sorted(known(groups[row["variable"], row["date"]], "value"))
        quantile = row["break_no"] / 5
        assert row["n_places"] == len(values) and row["break_value"] in values
        assert (
            bisect_left(values, row["break_value"])
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            bisect_right(values, row["break_value"])
            >= (quantile - 0.01) * len(values) - 1
        )


def test_county_filter_is_pushed_down(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "StringStartsWith(geo_id,geoId/03901)" in get_executed_plan(
        survey.employment_rate(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        survey.survey_place_profile,
        survey.category_shares,
        survey.survey_yearly_change,
        survey_checks.survey_rollup_check,
        survey_checks.survey_label_check,
    ],
)
def test_job_shuffles_estimates_once(spark, awkward_dir, job):
    assert get_executed_plan(job(spark, awkward_dir)).count(" Exchange") == 1


def test_jobs_match_hand_computed_results(spark, make_data):
    old_date = date(2020, 12, 31)
    new_date = date(2023, 12, 31)
    tract = "geoId/01001000100"
    group_prefix = "censusBlockGroup/01001000100"
    labels = {
        "B02001_1_5YR": "Total",
        "B02001_2_5YR": "Hill",
        "B02001_3_5YR": "Coast",
        "B02001_4_5YR": "Hill | North",
    }
    labels = {
        code: f"Heritage | {levels}, 5yr Estimate" for code, levels in labels.items()
    }
    series = [
        ("geoId/01", *attribute, new_date, value)
        for attribute, value in zip(labels.items(), (100.0, 60.0, 20.0, 60.0))
    ]
    populations = [
        (tract, old_date, 200.0),
        (tract, date(2021, 12, 31), None),
        (tract, new_date, 250.0),
    ]
    populations += [
        (f"{group_prefix}1", new_date, 100.0),
        (f"{group_prefix}2", new_date, 140.0),
        (f"{group_prefix}1", old_date, 200.5),
    ]
    series += [
        (geo_id, survey.POPULATION, None, day, value)
        for geo_id, day, value in populations
    ]
    relationships = [
        ("zip/00001", tract, "Overlaps"),
        (tract, "zip/00001", "Overlaps"),
        (tract, "zip/00002", "Overlaps"),
    ]
    input_dir = make_data(
        survey_series=series * 2,
        survey_attributes=list(labels.items()),
        geography_relationships=relationships,
    )
    expected = {
        survey_checks.survey_label_check: [
            ("geoId/01", "B02001_1_5YR", new_date, 100, 80, 2)
        ],
        survey_checks.survey_rollup_check: [
            (tract, survey.POPULATION, new_date, 250, 240, 2)
        ],
        survey.category_shares: [("geoId/01", new_date, 2, 80, "hill", 0.75)],
        survey.survey_yearly_change: [
            (
                f"{group_prefix}1",
                survey.POPULATION,
                new_date,
                100,
                old_date,
                200.5,
                -100.5,
                pytest.approx(-50.1247, abs=1e-4),
            ),
            (tract, survey.POPULATION, new_date, 250, old_date, 200, 50, 25),
        ],
        survey.zip_population: [
            (f"zip/0000{n}", *rest)
            for n in (1, 2)
            for rest in ((old_date, 1, 100), (new_date, 1, 125))
        ],
    }
    assert {
        job: collect_sorted_tuples(job(spark, input_dir)) for job in expected
    } == expected


@pytest.fixture
def many_tracts(make_data, monkeypatch):
    """Simulate a large input with every row duplicated. Only the first tract differs from its block group total."""
    monkeypatch.setattr(partitioning, "_GROUPING_BYTES", 100, raising=False)
    populations = [
        (f"geoId/{tract:011d}", 4.0 * tract + 1 + (tract == 0)) for tract in range(50)
    ]
    populations += [
        (f"censusBlockGroup/{i // 2:011d}{i % 2}", float(i)) for i in range(100)
    ]
    series = [
        (geo_id, survey.POPULATION, None, date(2020, 12, 31), value)
        for geo_id, value in populations
    ]
    return make_data(survey_series=series * 2)


def assert_groups_in_bounded_tasks(df, data_dir):
    first_shuffle_subplan = get_executed_plan(df).rpartition(" Exchange")[2]
    assert "Aggregate" not in first_shuffle_subplan
    num_partitions = int(re.search(r", (\d+)\)", first_shuffle_subplan)[1])
    assert (
        num_partitions >= Path(data_dir, "survey_series.parquet").stat().st_size / 100
    )


def test_class_breaks_deduplicate_large_input_in_bounded_tasks(spark, many_tracts):
    breaks_df = survey_checks.survey_class_breaks(spark, many_tracts)
    assert_groups_in_bounded_tasks(breaks_df, many_tracts)
    assert [row[2:] for row in collect_sorted_tuples(breaks_df)] == [
        (1, 100, 19),
        (2, 100, 39),
        (3, 100, 59),
        (4, 100, 79),
    ]


def test_rollup_aggregates_large_input_in_bounded_tasks_after_one_shuffle(
    spark, many_tracts
):
    mismatches_df = survey_checks.survey_rollup_check(spark, many_tracts)
    assert_groups_in_bounded_tasks(mismatches_df, many_tracts)
    assert get_executed_plan(mismatches_df).count(" Exchange") == 1
    assert (
        len(
            assert_same_rows(
                mismatches_df, run_reference_sql(many_tracts, "survey_rollup_check")
            )
        )
        == 1
    )


def test_yearly_change_sorts_large_input_once_in_bounded_tasks(
    spark, many_tracts, monkeypatch
):
    monkeypatch.setattr(partitioning, "_MAX_SORTING_BYTES", 100, raising=False)
    changes_df = survey.survey_yearly_change(spark, many_tracts)
    assert_groups_in_bounded_tasks(changes_df, many_tracts)
    plan = get_executed_plan(changes_df)
    assert (
        plan.count(" Exchange") == plan.count(" Sort ") == 1
        and "ObjectHashAggregate" not in plan
    )


def test_yearly_change_deduplicates_and_keeps_null_keys(spark, make_data):
    date_2020, date_2021, date_2022 = (
        date(year, 12, 31) for year in (2020, 2021, 2022)
    )
    keys = [(None, None), (None, "a"), ("geoId/01", None), ("geoId/01", "a")]
    series = [
        (*key, None, day, value)
        for key in keys
        for day, value in ((date_2022, 5.0), (date_2021, None), (date_2020, 0.0))
    ]
    series += [
        ("geoId/02", "a", None, date_2020, 1.0),
        ("geoId/02", "a", None, None, 2.0),
    ]
    changes_df = survey.survey_yearly_change(
        spark, make_data(survey_series=series * 500)
    )
    assert collect_sorted_tuples(changes_df) == [
        (*key, date_2022, 5, date_2020, 0, 5, None) for key in keys
    ]
    assert collect_sorted_tuples(survey.survey_yearly_change(spark, make_data())) == []
