"""Tables that are replaced as a whole, while others read them.

Each version is written to a folder of its own. It becomes the current one when
a one-row entry in the table's log names it, and not before: a run that fails
leaves the log, and with it the version that readers see, as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabwise.streaming.tables import exists

_LOG = "number long, folder string, inputs string"


def current_version(spark: SparkSession, table_path: str) -> Row | None:
    """(number, folder, inputs) of the version that readers should see; None before the first one."""
    if not exists(spark, f"{table_path}/log"):
        return None
    return spark.read.schema(_LOG).parquet(f"{table_path}/log").orderBy(F.desc("number"), F.desc("folder")).first()


def publish(spark: SparkSession, table_path: str, write: Callable[[str], None], inputs: str | None = None) -> str:
    """Let `write` fill a new folder and make it the current version; return the folder.

    If `inputs` (a digest of what the table is made from) is that of the
    current version, nothing is written.
    """
    known = current_version(spark, table_path)
    if known and inputs and known["inputs"] == inputs:
        return known["folder"]
    folder = f"{table_path}/versions/{uuid.uuid4().hex[:12]}"
    write(folder)
    entry = (known["number"] + 1 if known else 1, folder, inputs)
    spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{table_path}/log")
    return folder


def rows_digest(*tables: DataFrame) -> str:
    """A text that is equal for tables with equal rows, in whatever order."""
    sums = [table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first() for table in tables]
    return ",".join(f"{rows}:{total}" for rows, total in sums)
