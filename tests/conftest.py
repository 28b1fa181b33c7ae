import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartera.operators.skew import HOT_KEY_ROWS
from cartera.session import build_session
from cartera.sources.schemas import SCHEMAS
from cartera.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import arrow_table, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "cartera tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short for the C2 JIT compiler to pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST skips midnight once a year in this zone; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Force large-data plans: no broadcast joins, no AQE coalescing and a low hot-key threshold."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS: "20",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Build an input table from dictionaries; omitted columns are null."""
    return lambda name, *rows: spark.createDataFrame(
        arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def open_warehouse(spark, tmp_path) -> Callable[[], Warehouse]:
    """Open the same directory under a new namespace on each call, simulating a fresh catalog."""
    return lambda: Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(open_warehouse) -> Warehouse:
    return open_warehouse()
