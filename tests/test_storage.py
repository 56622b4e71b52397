from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import collect_sorted_tuples
from tractwise.cli import main
from tractwise.operators.ranking import latest_per_key
from tractwise.storage.declared import check_key
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize, shared_folder
from tractwise.storage.tables import MergedTable, Table, UnmergedChangesError


def ids(df):
    return [row[0] for row in collect_sorted_tuples(df)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(
                spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
            )
        assert ids(warehouse.table("numbers").read()) == [0, 1]
    table.append(spark.range(5, 6))
    assert ids(warehouse.table("numbers").read()) == [0, 1, 5]


def test_rewriting_version_supersedes_previous_write(spark, warehouse):
    table = warehouse.table("numbers")
    for version, row_id in ((0, 0), (1, 1), (1, 2)):
        table.append(spark.range(row_id, row_id + 1), version)
    assert (ids(table.read()), ids(table.read(before=1)), table.next_version()) == (
        [0, 2],
        [0],
        2,
    )


def test_superseded_folders_exclude_those_needed_for_replay(spark, warehouse, capsys):
    table = warehouse.table("numbers")
    for write in (table.replace, table.append, table.replace):
        write(spark.range(1))
    assert table.superseded_folders() == []
    table.append(spark.range(1))
    main(["superseded", "--output", warehouse.root])
    assert capsys.readouterr().out.split() == [
        f"{table.path}/00000000-1-full",
        f"{table.path}/00000001-1-appended",
    ]


def test_upserts_are_merged_on_read_and_periodically_compacted(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        lambda df: latest_per_key(df, ["key"], ["id"]),
        max_pending=2,
    )
    for row_id, n_folders in enumerate([1, 2, 1, 2]):
        table.upsert(spark.range(row_id, row_id + 1).selectExpr("id", "id % 2 AS key"))
        assert (
            ids(table.read()) == list(range(row_id + 1))[-2:]
            and len(table.folders()) == n_folders
        )
    with pytest.raises(UnmergedChangesError):
        Table(spark, str(tmp_path)).read()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


@pytest.mark.parametrize("key", ["id % 2", "nullif(id, 1)"])
def test_check_key_rejects_duplicate_or_null_keys(spark, key):
    with pytest.raises(ValueError, match="is no key"):
        check_key(spark.range(3).selectExpr(f"{key} AS code"), "code")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/here"},
                sparkContext=spark_context,
            )
        )


@pytest.mark.parametrize("path", ["../outside", "a/../../outside", "/absolute", ""])
def test_file_store_rejects_paths_outside_root(warehouse, path):
    with pytest.raises(ValueError, match="inside the folder"):
        warehouse.files("landing").write(path, b"")


def test_hadoop_paths_are_converted_to_percent_encoded_urls():
    assert (
        FileStore("s3a://bucket/a b/").url("é%.csv")
        == "s3://bucket/a%20b/%C3%A9%25.csv"
    )
    with pytest.raises(ValueError, match="fully qualified"):
        FileStore("relative/folder")
