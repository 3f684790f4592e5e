"""What the tests share: the folder of the test tables and a local session."""

import os
import tempfile

from pyspark.sql import SparkSession


def data_folder(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def local_session() -> SparkSession:
    """The session that all tests of a run use."""
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sortiekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="sortiekit-tests-"), "checkpoints"))
    return session
