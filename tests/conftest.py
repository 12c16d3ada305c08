import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, name)


def data_dirs() -> list[str]:
    """The mid-size scale and, when present, the copy with odd rows."""
    dirs = [data_dir("sf0.01")]
    if os.path.isdir(data_dir("odd")):
        dirs.append(data_dir("odd"))
    return dirs


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("retention-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retention-test-"))
    # Each test session writes its lake tables and stream state apart.
    session.conf.set("spark.retention.namespace", f"test-{uuid.uuid4().hex[:12]}")
    yield session


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]
