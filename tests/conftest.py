import os
import tempfile

import pytest

from shelfmark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfmark-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
