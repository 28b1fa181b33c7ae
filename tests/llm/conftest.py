from collections.abc import Iterator

import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def few_tasks(spark) -> Iterator[None]:
    """Use fewer shuffle partitions, since Python task startup dominates on these small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield
