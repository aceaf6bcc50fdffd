"""Folder-backed tables written batch by batch, exactly once.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition, which
appears as a whole when the write is committed. A batch replayed after a restart
finds its partition and leaves it as it is: streams that have read its files
don't meet the same rows again under new names. Upsert tables are read
merge-on-read: the newest version of each key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def arriving_files(spark: SparkSession, schema, folder: str, bytes_per_batch: int) -> DataFrame:
    """Parquet files as they arrive in a folder, oldest first, in batches of about ``bytes_per_batch``."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Publish one micro-batch's rows as partition ``batch_id``, unless that has been done."""
    if exists(df.sparkSession, f"{path}/batch_id={int(batch_id)}"):
        return
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All written batches (optionally only those before ``before``); None if none yet."""
    if not exists(spark, path):
        return None
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(int(before)))
    return df


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """Merge-on-read: the row of each key from its newest batch."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def row_key(cols) -> F.Column:
    """A 256-bit digest of whole rows (NULLs and exact double values included)."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
