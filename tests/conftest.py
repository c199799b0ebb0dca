import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from geomarts.session import build_session

    scratch = tempfile.mkdtemp(prefix="geomarts-tests-")
    session = build_session(
        "local[*]",
        app_name="geomarts-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
