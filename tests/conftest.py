import os
from pathlib import Path

import pytest

from policylens.operators.ordered import BLOCK_ROWS_SETTING
from policylens.runtime import build_session, generate_run_name, session_settings
from policylens.streaming.claim_states import STATE_PARTITIONS_SETTING
from tests import books

_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            STATE_PARTITIONS_SETTING: "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return books.write_adversarial_dataset(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return books.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def book(tmp_path_factory):
    """Return a factory that writes rows to a temporary data directory and returns its path."""
    return lambda **rows: books.write_dataset(tmp_path_factory.mktemp("book"), **rows)


@pytest.fixture
def prefix():
    """Return a unique schema prefix to isolate each test's published views."""
    return f"{generate_run_name('test')}_"


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that any key with more than a few rows is treated as a hot key."""
    with session_settings(spark, {BLOCK_ROWS_SETTING: 3}):
        yield
