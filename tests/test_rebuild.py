import re
from configparser import ConfigParser
from functools import partial
from pathlib import Path

import pytest

from tests.brute_force import (
    deliveries,
    flood_zones,
    report_search,
    report_tables,
    services,
    storms,
    web,
)
from tests.brute_force.common import table
from tests.support import collect_dicts, run_reference_sql, collect_sorted_tuples
from tractwise.cli import main
from tractwise.concurrency import run_concurrently
from tractwise.jobs import all_jobs
from tractwise.plans.dictionary import PROFILED_DATASETS
from tractwise.plans import rebuild
from tractwise.plans.geography import GEOGRAPHY_TABLES

EXAMPLES = sorted((Path(__file__).parents[1] / "examples").glob("*.sql"))


@pytest.fixture(scope="module")
def rebuilt(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("rebuilt"))
    assert main(["rebuild", "--input", awkward_dir, "--output", output_dir]) == 0
    return output_dir


def test_rebuilt_row_counts_match_reference(spark, awkward_dir, rebuilt):
    expected = {name: table(awkward_dir, name) for name in GEOGRAPHY_TABLES}
    expected["survey_region_extract"] = run_reference_sql(
        awkward_dir, "survey_region_extract"
    )
    for module in (
        deliveries,
        flood_zones,
        report_search,
        report_tables,
        services,
        storms,
        web,
    ):
        expected |= {
            name: list(getattr(module, name)(awkward_dir))
            for name in rebuild.DATASETS
            if hasattr(module, name)
        }
    counts = dict(
        collect_sorted_tuples(rebuild.rebuild_all_datasets(spark, awkward_dir, rebuilt))
    )
    assert len(counts) == 15 and counts == {
        name: len(rows) for name, rows in expected.items()
    }


def test_failure_preserves_table_and_restart_rebuilds_only_failed_dataset(
    spark, make_data, warehouse
):
    def run_rebuild(run_id, n_rows, corrupt_table=None):
        input_dir = make_data(
            geography_index=[("a", None, "Zip")] * n_rows,
            geography_relationships=[("a", None, "Contains")] * n_rows,
        )
        if corrupt_table:
            Path(input_dir, f"{corrupt_table}.parquet").write_text(
                "made up for the test: not Parquet"
            )
        datasets = ["geography_index", "geography_relationships"]
        exit_code = main(
            [
                "rebuild",
                "--input",
                input_dir,
                "--output",
                warehouse.root,
                "--run-id",
                run_id,
                "--datasets",
                *datasets,
            ]
        )
        return exit_code, *(warehouse.table(name).read().count() for name in datasets)

    assert run_rebuild("monday", 1) == (0, 1, 1)
    assert run_rebuild("tuesday", 2, corrupt_table="geography_index") == (1, 1, 2)
    assert run_rebuild("tuesday", 3) == (0, 3, 2)
    log_df = (
        warehouse.table("run_log")
        .read()
        .where("run_id = 'tuesday' AND dataset = 'geography_index'")
    )
    assert collect_sorted_tuples(log_df.select("outcome", "row_count")) == [
        ("failed", None),
        ("finished", 3),
    ]


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda path: path.stem)
def test_example_query_returns_rows_from_rebuilt_tables(rebuilt, capsys, example):
    assert main(["sql", "--output", rebuilt, "--", example.read_text()]) == 0
    assert capsys.readouterr().out.count("\n|") > 1


def test_cli_lists_jobs_builds_index_and_searches(spark, awkward_dir, rebuilt, capsys):
    main(["jobs"])
    assert "report_search_index" in capsys.readouterr().out
    main(["run", "report_search_index", "--input", awkward_dir, "--output", rebuilt])
    capsys.readouterr()
    main(["search", "--output", rebuilt, "--limit", "1", "So?"])
    assert "reports/b/fits.pdf" in capsys.readouterr().out


def test_all_jobs_handle_empty_input_and_return_declared_schema(spark, make_data):
    input_dir = make_data()
    jobs = all_jobs()
    schemas = ConfigParser()
    schemas.read(Path(__file__).with_name("result_columns.ini"))

    def check_schema_and_count_rows(name):
        try:
            result_df = jobs[name](spark, input_dir)
            assert ", ".join(map(" ".join, result_df.dtypes)) == schemas["columns"][
                name
            ].replace("\n", " ")
            return len(collect_dicts(result_df))
        except Exception as error:
            return str(error)

    counts = dict(
        zip(
            jobs,
            run_concurrently(
                spark, (partial(check_schema_and_count_rows, name) for name in jobs)
            ),
        )
    )
    nonzero_counts = {name: count for name, count in counts.items() if count}
    profiled_columns = [
        column
        for name in PROFILED_DATASETS
        for column in re.split(r",\s", schemas["columns"][name])
    ]
    raw_columns = ("geometry_data", "raw_metadata")
    assert nonzero_counts.pop("dataset_dictionary") == sum(
        not column.startswith(raw_columns) for column in profiled_columns
    )
    assert nonzero_counts == {"eligible_zip_radon": 21, "rebuild_all_datasets": 15}
