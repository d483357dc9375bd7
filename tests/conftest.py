import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str | None]], None]]:
    """Override Spark session settings for the duration of one test. A value of ``None`` unsets the key."""
    original_settings = {}

    def set_conf(settings: dict[str, str | None]) -> None:
        for key, value in settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    def override_conf(settings: dict[str, str | None]) -> None:
        for key in settings:
            original_settings.setdefault(key, spark.conf.get(key, None))
        set_conf(settings)

    yield override_conf
    set_conf(original_settings)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force large-data code paths on small inputs: salted joins, many partitions and no broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
