import os
from pathlib import Path

import pytest

from loanloom.session import build_session
from tests import datasets
from tests.helpers import LARGE_DATA_CONF, settings

# Use only the C1 JIT compiler, which suits thousands of short jobs. Hadoop spawns a process for each
# local file it creates, so use vfork for faster launches. Its checksum files are disabled below.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={folder}",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.local.dir": str(folder / "local"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a large, fractional UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def _get_sample_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    return datasets.write_dirty_copy(tiny_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return datasets.write_empty_copy(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_dir(tmp_path):
    return datasets.write_worked_example(tmp_path / "source")


@pytest.fixture(params=["sample", "rough"])
def data_dir(request):
    """Provide the unmodified sample tables, or a dirty, skewed copy with the large-data config."""
    if request.param == "rough":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
