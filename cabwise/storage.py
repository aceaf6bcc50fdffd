"""Where jobs put the tables they write.

Jobs that write (samples, deduplicated tables, quarantines, stream state) put
their output under a folder the caller names. When the caller names none, they
use a fresh sub-folder of the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is on shared storage that every
executor can reach. The library never sets that option itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or an error when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/cabwise-{name}-{uuid.uuid4().hex[:12]}"


def saved(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared folder and read back.

    Later steps start from files that every executor can reach, also after an
    executor is lost. The files' size is known when a join is planned, so a
    small table is broadcast and a large one is not.
    """
    spark = table.sparkSession
    path = fresh_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
