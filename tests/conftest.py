import os
from pathlib import Path

import pytest

from voltmart.session import build_session
from voltmart.sources.store import TableStore

pytest.register_assert_rewrite("tests.support", "tests.promises")

MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so the tests use one with a large UTC offset.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session(
        "voltmart-tests", f"local[*,{MAX_TASK_ATTEMPTS}]", spark_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
