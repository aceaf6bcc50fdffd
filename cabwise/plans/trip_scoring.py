"""Scoring new trips with saved models: expected tip, payment type and segment."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators import clustering, regression
from cabwise.plans.reference_analyses import CLASSIFIER_FEATURES, fit_tip_model, segment, train_payment_classifier
from cabwise.sources import export_lines as ex
from cabwise.sources import tables
from cabwise.sources.tables import CLUSTER_FEATURES
from cabwise.storage import fresh_folder


def fit_trip_models(trips: DataFrame, models_path: str) -> None:
    """Fit the tip, payment and segment models and save them, with scaling and label codes, under one folder."""
    fit_tip_model(trips, f"{models_path}/tips")
    train_payment_classifier(trips, out_path=f"{models_path}/payment")
    _, _, rows = segment(trips, model_path=f"{models_path}/segments")
    rows.unpersist()


def _all_known(names) -> Column:
    """No value is null or NaN. The values are those of the column `row`."""
    return ~F.exists(F.array(*(F.col(f"row.{name}").cast("double") for name in names)), lambda value: value.isNull() | F.isnan(value))


def score_trips(rows: DataFrame, models_path: str) -> DataFrame:
    """`rows` with predicted_tips, predicted_payment_type and cluster, from the models saved at `models_path`.

    A prediction is null where one of its inputs is null or NaN. It depends on
    the row and the models only. Columns with the names of predictions are replaced.
    """
    spark = rows.sparkSession
    tips = spark.read.parquet(f"{models_path}/tips").first()
    codes = spark.read.parquet(f"{models_path}/payment/codes")
    features = dict.fromkeys([*CLASSIFIER_FEATURES, *CLUSTER_FEATURES])
    # The models drop rows with missing numbers; these are filled here and their predictions set to null below.
    filled = [F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(name) for name in features]
    kept = [c for c in rows.columns if c not in ("predicted_tips", "predicted_payment_type", "cluster")]
    scored = PipelineModel.load(f"{models_path}/payment/model").transform(rows.select(F.struct(*kept).alias("row"), *filled))
    scored = clustering.score_kmeans(scored.select("row", *features, "prediction"), PipelineModel.load(f"{models_path}/segments"))
    scored = regression.predict(scored, tips, "trip_miles", "trip_seconds", "predicted_tips")
    names = codes.select(F.col("code").cast("double").alias("prediction"), F.col("value").alias("predicted_payment_type"))
    return scored.join(names, "prediction", "left").select(
        "row.*",
        F.when(_all_known(["trip_miles", "trip_seconds"]), F.col("predicted_tips")).cast("double").alias("predicted_tips"),
        F.when(_all_known(CLASSIFIER_FEATURES), F.col("predicted_payment_type")).alias("predicted_payment_type"),
        F.when(_all_known(CLUSTER_FEATURES), F.col("cluster")).cast("int").alias("cluster"),
    )


def score_new_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit and save the models on the trip records, then score every delivered export row with them."""
    out_path = out_path or fresh_folder(spark, "scored-trips")
    fit_trip_models(tables.trips(spark, tables_dir), f"{out_path}/models")
    scored = score_trips(ex.parse_lines(tables.export_lines(spark, tables_dir)), f"{out_path}/models")
    scored.select("file_name", "line_no", "trip_id", "predicted_tips", "predicted_payment_type", "cluster").write.parquet(f"{out_path}/scored")
    return spark.read.parquet(f"{out_path}/scored")
