import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from starloom.session import configure

    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-ckpt-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def small():
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(data_dir() / "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="starloom-test-")
