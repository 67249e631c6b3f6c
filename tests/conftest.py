from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelkin import build_session, settings
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local session with implicit cross joins disabled and a non-UTC time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Skip the optimising JIT compiler; its overhead outweighs the gain on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def salted(spark: SparkSession) -> SparkSession:
    """Session that forces salting by disabling lookup broadcasts and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set(settings.HOT_KEY_ROWS.key, 24)
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 25)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return session


@pytest.fixture(scope="session")
def tiled(spark: SparkSession) -> SparkSession:
    """Session that forces the large-catalog search path (posting lists and tiling) on small catalogs."""
    session = spark.newSession()
    session.conf.set(settings.BLOCK_CELLS.key, 500)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def lone_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("lone"), samples.create_single_movie_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
