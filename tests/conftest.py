import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.plans import loading
from shoplake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="shoplake-tests", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def versions(spark, data_root, tmp_path_factory):
    """The rows of `customers` after each batch, from a whole build over the files landed so far."""
    lines, found = spark.read.parquet(f"{data_root}/sf0.01/batch_lines.parquet"), {}
    for batch in ["b0001", "b0002", "b0003", "b0004"]:
        folder = str(tmp_path_factory.mktemp(batch))
        lines.where(F.split("path", "/")[1] <= batch).write.parquet(f"{folder}/csv_lines.parquet")
        found[batch] = [r.asDict() for r in loading.build_customers(spark, folder).collect()]
    return found
