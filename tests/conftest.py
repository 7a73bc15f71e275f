import os

import pytest

from obsflow.session import get_session
from obsflow.warehouse.layout import Warehouse
from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over the synthetic edge-case dataset, the shared sample and an empty dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in awkward.SCHEMAS}
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), tables)
