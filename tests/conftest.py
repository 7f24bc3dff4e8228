import os
import time

import pytest

# Python-side timestamp conversion follows the process time zone; pin it to UTC
# so collected timestamps compare with the UTC results computed by DuckDB.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    from logwell.session import build_session

    active = SparkSession.getActiveSession()
    logs = tmp_path_factory.mktemp("logs")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        # Keep the embedded JDBC database's log out of the working folder.
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={logs}/derby.log",
    }
    if active is None or not active.conf.get("spark.checkpoint.dir", None):
        conf["spark.checkpoint.dir"] = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[*]", "logwell-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(spark, tmp_path):
    """A fresh folder for one test's outputs and checkpoints."""
    return str(tmp_path)
