import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.samples.awkward import build_edge_case_tables
from tests.support import write_tables
from tractwise.session import build_session
from tractwise.storage.warehouse import Warehouse

EDGE_CASES = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help=f"A folder under TEST_DATA_DIR to run the jobs on, or '{EDGE_CASES}' for the tables that the tests build.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        defaults = (
            [EDGE_CASES, "sf0.01"]
            if metafunc.definition.get_closest_marker("also_larger")
            else [EDGE_CASES]
        )
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data", None) or defaults,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # The tests run many short tasks, which do not benefit from large memory pages.
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp(EDGE_CASES), **build_edge_case_tables())


@pytest.fixture
def data_dir(request):
    if request.param == EDGE_CASES:
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes the given rows as input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def files_scanned(monkeypatch):
    """Record the input file names of each Parquet write in a test. A file is listed once per write that reads it."""
    filenames = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        filenames.extend(Path(file).name for file in writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return filenames


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def wide_rows(spark):
    """Yield a single-partition DataFrame with 12 MB of ``text``. ``batch_bytes`` is each row's Arrow batch size."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(key, None)
    spark.conf.unset(key)
    yield _wide_rows(spark)
    (
        spark.conf.unset(key)
        if original_value is None
        else spark.conf.set(key, original_value)
    )


@pytest.fixture
def wide_rows_elsewhere(spark):
    """Return the ``wide_rows`` DataFrame in a new SparkSession that is not the active session."""
    return _wide_rows(spark.newSession())


def _wide_rows(spark):
    def add_batch_bytes(batches):
        return (
            batch.append_column("batch_bytes", pa.array([batch.nbytes] * len(batch)))
            for batch in batches
        )

    text_df = spark.range(120, numPartitions=1).selectExpr(
        "id", "repeat('soil ', 20000) AS text"
    )
    return text_df.mapInArrow(add_batch_bytes, "id long, text string, batch_bytes long")
