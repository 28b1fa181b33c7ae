"""Staging of intermediate results in the cluster's shared checkpoint directory.

Staged data survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics.
"""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cartera.storage.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartera-"))
    return sc.getCheckpointDir()


class Scratch:
    """A staging directory, deleted at the end of its ``with`` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self.folder = ManagedFolder(spark, get_checkpoint_dir(spark))
        self.folder.remove_at_exit()
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.folder.remove()

    def stage(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize ``df`` to shared storage and return a DataFrame that reads it back."""
        location = f"{self.folder.location}/{next(self._numbers)}"
        df.write.partitionBy(*partition_cols).parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)


def stage(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that must stay readable for the lifetime of the application."""
    return Scratch(df.sparkSession).stage(df)
