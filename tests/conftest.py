import os
from pathlib import Path

import pytest

from sunledger import build_session, settings
from tests.awkward_fleet import write_edge_case_fleet
from tests.rows import write_fleet

# Force small tables through the large-scale code paths: no broadcast joins, and many blocks, splits, tiles and ranges.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    settings.BROADCAST_LIMIT_BYTES.key: 0,
    settings.DENSE_DAY_ROWS.key: 30,
    settings.FILE_SPLIT_BYTES.key: 97,
    settings.OVERLAP_TILE_SIZE.key: 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)
