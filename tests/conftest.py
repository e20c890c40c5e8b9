import pytest
from pyspark.sql import SparkSession

from tests import datasets

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs; these settings reduce the per-job startup overhead.
FAST_STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)
# Recovery tests track individual tasks and lose shuffle output more often than a real cluster.
FAULT_TOLERANCE_CONF = {
    "spark.stage.maxConsecutiveAttempts": "100",
    "spark.ui.liveUpdate.period": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=FAST_STARTUP_CONF | FAULT_TOLERANCE_CONF)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(base_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("odd"), **datasets.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "odd", "empty"])
def any_dataset(request) -> str:
    if request.param == "generated":
        return datasets.generated("sf0.01")
    return request.getfixturevalue(f"{request.param}_dataset")
