import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallymill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    """Parametrize a test over the generated, edge-case and empty dataset directories."""
    data_dirs = {
        "generated": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(
        awkward.arrow_table(rows, schema), schema
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even in tiny shuffles."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
