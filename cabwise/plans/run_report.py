"""Run the seven trip analyses over one trip table, each into its own folder.

An analysis whose folder already holds a completed result (Spark's
``_SUCCESS`` marker) is not run again, so a rerun after a stop redoes only the
unfinished ones. A failing analysis is reported, its cause is logged, and it
does not stop the others.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from cabwise.plans import reference_analyses as ra
from cabwise.sources.tables import read_trips
from cabwise.storage import fresh_folder

log = logging.getLogger(__name__)

ANALYSES = [
    "export_sample",
    "activity_map",
    "segment_trips",
    "screen_numeric",
    "tip_model",
    "screen_categorical",
    "payment_classifier",
]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _result(name: str, trips: DataFrame, folder: str, seed: int) -> DataFrame:
    """The DataFrame an analysis produces (export_sample writes a folder of its own for each attempt and reads it back)."""
    if name == "export_sample":
        return ra.export_trip_sample(trips, f"{folder}/rows-{uuid.uuid4().hex[:12]}", seed=seed)
    if name == "activity_map":
        return ra.activity_points(trips)
    if name == "segment_trips":
        _, scored, rows = ra.segment(trips, seed=seed)
        return ra.materialise(ra.segment_profile(scored), rows)
    if name == "screen_numeric":
        return ra.screen(ra.screen_numeric_rows(trips), ra.NUMERIC_COLUMNS, "tips")
    if name == "tip_model":
        from cabwise.operators.regression import coefficient_table

        return coefficient_table(ra.tip_fit(trips), "trip_miles", "trip_seconds")
    if name == "screen_categorical":
        coded, _, _ = ra.coded_complete_rows(trips)
        return ra.screen(coded.select(*ra.CATEGORICAL_FEATURES), ra.CATEGORICAL_FEATURES, "company_code")
    if name == "payment_classifier":
        _, report, _ = ra.train_payment_classifier(trips, seed=seed)
        return report
    raise ValueError(name)


def run_analyses(spark: SparkSession, trips_path: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Run each analysis into ``out_dir/<name>`` and report status and size."""
    trips = read_trips(spark, trips_path)
    report = []
    for name in ANALYSES:
        folder = f"{out_dir.rstrip('/')}/{name}"
        done = f"{folder}/result/_SUCCESS"
        try:
            if not _exists(spark, done):
                result = _result(name, trips, folder, seed)
                result.write.mode("overwrite").parquet(f"{folder}/result")
            rows = spark.read.parquet(f"{folder}/result").count()
            report.append((name, "ok", rows))
        except Exception:
            log.exception("analysis %s failed", name)
            report.append((name, "failed", None))
    return spark.createDataFrame(report, "analysis string, status string, output_rows long")


def analysis_run_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, "analyses")
    return run_analyses(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet", out_dir, seed)
