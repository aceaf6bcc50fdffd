"""The seven trip analyses: sample, heat map, segments, two screens, tip model,
payment classifier -- plus the chart tables that go with them.

Each returns a DataFrame; charts are returned as one row per mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.scalar import activity_gradient, label_palette, max_scale, round_doubles
from cabwise.operators import classification, clustering, regression, stats
from cabwise.operators.cleaning import all_present, complete_cases, geo_filter, upper_bound_filter
from cabwise.operators.sampling import random_sample, split_sides
from cabwise.operators.spatial import DROPOFF_POINT, PICKUP_POINT, dominant_label, location_counts, stack_endpoints
from cabwise.sources import tables
from cabwise.sources.csv_io import csv_scan, csv_sink
from cabwise.sources.tables import CLUSTER_FEATURES, NUMERIC_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from cabwise.storage import fresh_folder

SEED = 42


# --------------------------------------------------------------------------- heat map


def activity_points(trips: DataFrame) -> DataFrame:
    """Trip ends per exact coordinate pair, with marker size and intensity.

    Both ends of every trip are stacked from one scan, implausible points
    (lat <= 35 or lon >= -80, or NULL) dropped, and ends counted per point
    with a partial aggregate. The maximum count is a scalar subquery over the
    (small, per-location) aggregate.
    """
    ends = stack_endpoints(
        trips,
        {
            "pickup": {"lat": PICKUP_POINT[0], "lon": PICKUP_POINT[1]},
            "dropoff": {"lat": DROPOFF_POINT[0], "lon": DROPOFF_POINT[1]},
        },
    )
    counts = location_counts(geo_filter(ends.select("lat", "lon")))
    peak = counts.agg(F.max("n")).scalar()
    return counts.select(
        "lat", "lon", "n", max_scale("n", peak).alias("size"), activity_gradient("n", peak).alias("intensity")
    )


def activity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = activity_points(tables.trips(spark, tables_dir))
    return round_doubles(out, 6, exclude=("lat", "lon"))


ACTIVITY_MAP_SQL = """
WITH ends AS (
    SELECT pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon FROM trip_records
    UNION ALL
    SELECT dropoff_centroid_latitude, dropoff_centroid_longitude FROM trip_records
), counts AS (
    SELECT lat, lon, count(*) AS n FROM ends WHERE lat > 35 AND lon < -80 GROUP BY lat, lon
), stops AS (
    SELECT c.lat, c.lon, c.n, m.mx,
           1.0 AS lo,
           greatest(1.0, 0.01 * m.mx) AS mid,
           greatest(greatest(1.0, 0.01 * m.mx), 0.97 * m.mx) AS hi
    FROM counts c, (SELECT max(n) AS mx FROM counts) m
)
SELECT lat, lon, n,
       round(n * 20.0 / mx + 4, 6) AS size,
       round(CASE WHEN n <= lo THEN 0.0
                  WHEN n >= hi THEN 2.0
                  WHEN n <= mid THEN (n - lo) / (mid - lo)
                  ELSE 1.0 + (n - mid) / (hi - mid) END, 6) AS intensity
FROM stops
"""


# --------------------------------------------------------------------------- sample export


def export_trip_sample(trips: DataFrame, out_path: str, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """Write a seeded Bernoulli sample as a CSV folder with a header and read it back.

    Refuses to overwrite an existing folder. The read-back binds the declared
    trip schema by header name.
    """
    csv_sink(random_sample(trips, fraction, seed), out_path, header=True)
    return csv_scan(trips.sparkSession, out_path, schema=TRIP_SCHEMA, line_breaks=True)


def export_sample(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or fresh_folder(spark, "trip-sample")
    return export_trip_sample(tables.trips(spark, tables_dir), out_path)


# --------------------------------------------------------------------------- segmentation


def segment(trips: DataFrame, k: int = 5, seed: int = SEED, keep=(), model_path: str | None = None):
    """Fit scaler + k-means on eligible trips; return (model, scored rows, cached input).

    The three features and the columns in ``keep`` stay on the scored rows; the
    features are persisted for the iterative fit. Cluster ids are renumbered by
    ascending centre (miles, then fare, then seconds) so that ids are stable
    across runs with equal centres. The model is saved to ``model_path``.
    """
    rows = clustering.persist(clustering.eligible(trips.select(*CLUSTER_FEATURES, *keep), CLUSTER_FEATURES))
    model = clustering.fit_kmeans(rows, CLUSTER_FEATURES, k=k, seed=seed)
    model.write().save(model_path or fresh_folder(trips.sparkSession, "segments-model"))
    return model, clustering.score_kmeans(rows, model), rows


def segment_profile(scored: DataFrame) -> DataFrame:
    names = [f"s_{c}" for c in CLUSTER_FEATURES]
    score = clustering.silhouette(scored, names, "cluster")
    prof = clustering.cluster_profile(scored, "cluster", ["trip_seconds", "fare", "trip_miles"])
    return prof.select(
        F.col("cluster").cast("int"),
        F.col("trips").cast("long"),
        "avg_trip_seconds",
        "avg_fare",
        "avg_trip_miles",
        F.lit(score).cast("double").alias("silhouette"),
    )


def segment_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, scored, rows = segment(tables.trips(spark, tables_dir))
    out = round_doubles(segment_profile(scored), 6)
    return materialise(out, rows)


def materialise(out: DataFrame, cached: DataFrame) -> DataFrame:
    """Compute a model-sized result (a few rows) now, then release the cached input."""
    result = out.sparkSession.createDataFrame(out.collect(), out.schema)
    cached.unpersist()
    return result


# --------------------------------------------------------------------------- dominant cluster map


def cluster_map(assigned: DataFrame) -> DataFrame:
    """Dominant cluster per exact pickup point (ties kept), sized by the point's total."""
    points = assigned.select(
        F.col(PICKUP_POINT[0]).alias("lat"), F.col(PICKUP_POINT[1]).alias("lon"), "cluster"
    )
    winners = dominant_label(points, ["lat", "lon"], "cluster")
    peak = winners.agg(F.max("total")).scalar()
    return winners.select(
        "lat",
        "lon",
        F.col("cluster").cast("int"),
        F.col("n").cast("long"),
        F.col("total").cast("long"),
        max_scale("total", peak).alias("size"),
        label_palette("cluster").alias("color"),
    )


def dominant_cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = tables.trips(spark, tables_dir).select(*CLUSTER_FEATURES, *PICKUP_POINT)
    _, assigned = clustering.fixed_centre_assignment(trips)
    return round_doubles(cluster_map(assigned), 6, exclude=("lat", "lon"))


DOMINANT_CLUSTER_MAP_SQL = (
    "WITH"
    + clustering.fixed_centre_sql()
    + """,
counts AS (
    SELECT pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon, cluster, count(*) AS n
    FROM assigned
    WHERE pickup_centroid_latitude IS NOT NULL AND pickup_centroid_longitude IS NOT NULL
    GROUP BY 1, 2, 3
), maxima AS (
    SELECT lat, lon, max(n) AS mx, sum(n) AS total FROM counts GROUP BY lat, lon
), winners AS (
    SELECT c.lat, c.lon, c.cluster, c.n, m.total
    FROM counts c JOIN maxima m ON c.lat = m.lat AND c.lon = m.lon
    WHERE c.n = m.mx
)
SELECT lat, lon, cluster, n, total,
       round(total * 20.0 / (SELECT max(total) FROM winners) + 4, 6) AS size,
       ['yellow', 'green', 'red', 'blue', 'magenta'][cluster + 1] AS color
FROM winners
"""
)


def fitted_cluster_map(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The map of the clusters that k-means finds.

    ``out_path`` holds the fitted ``model``, each eligible trip with its
    cluster and pickup point (``trips``) and the scatter marks (``marks``).
    """
    out_path = out_path or fresh_folder(spark, "fitted-clusters")
    _, scored, rows = segment(tables.trips(spark, tables_dir), keep=PICKUP_POINT, model_path=f"{out_path}/model")
    scored.select(*CLUSTER_FEATURES, *PICKUP_POINT, "cluster").write.parquet(f"{out_path}/trips")
    rows.unpersist()
    assigned = spark.read.parquet(f"{out_path}/trips")
    cluster_scatter_points(assigned).write.parquet(f"{out_path}/marks")
    return cluster_map(assigned)


# --------------------------------------------------------------------------- cluster scatter


def cluster_scatter_points(assigned: DataFrame, fraction: float = 0.95, seed: int = SEED, bounds=None) -> DataFrame:
    """A seeded share of trimmed trips with cluster colour and fare-sized markers.

    The largest plotted fare is a scalar subquery over the same seeded sample;
    sampling is per partition and deterministic, so both see the same rows.
    """
    bounds = bounds or {"trip_miles": 300, "trip_seconds": 12000}
    kept = upper_bound_filter(random_sample(assigned, fraction, seed), bounds).select(
        "trip_miles", "trip_seconds", "cluster", "fare"
    )
    peak = kept.agg(F.max("fare")).scalar()
    return kept.select(
        "trip_miles",
        F.col("trip_seconds").cast("int"),
        F.col("cluster").cast("int"),
        "fare",
        max_scale("fare", peak).alias("size"),
        label_palette("cluster").alias("color"),
    )


def cluster_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = tables.trips(spark, tables_dir).select(*CLUSTER_FEATURES)
    _, assigned = clustering.fixed_centre_assignment(trips)
    return cluster_scatter_points(assigned)


# --------------------------------------------------------------------------- correlation screens


def _screen_sql(rows_cte: str, target: str, features: list) -> str:
    aggs = []
    for i, f in enumerate(features):
        if f == target:
            aggs.append(f"CASE WHEN stddev_samp({f}) > 0 THEN 1.0 END AS r{i}")
        else:
            aggs.append(
                f"covar_samp({f}, {target}) / nullif(stddev_samp({f}) * stddev_samp({target}), 0) AS r{i}"
            )
    unions = "\n    UNION ALL ".join(f"SELECT '{f}' AS feature, {i} AS position, r{i} AS r FROM agg" for i, f in enumerate(features))
    return f"""
WITH {rows_cte},
agg AS (SELECT {", ".join(aggs)} FROM screened),
long AS (
    {unions}
), ranked AS (
    SELECT feature, position, r, abs(r) AS abs_r,
           row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, position) AS rank
    FROM long
)
SELECT CAST(rank AS INTEGER) AS rank, feature, CAST(position AS INTEGER) AS position,
       round(r, 6) AS r, round(abs_r, 6) AS abs_r
FROM ranked WHERE rank <= 4
"""


def _present_sql(cols, doubles) -> str:
    return " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "") for c in cols)


_DOUBLE_COLUMNS = [f.name for f in TRIP_SCHEMA.fields if f.dataType.typeName() == "double"]


def screen(rows: DataFrame, features, target: str, k: int = 4) -> DataFrame:
    """Top-k features by |Pearson r| with the target (target included at r = 1)."""
    corr = stats.target_correlations(rows, features, target)
    return stats.top_correlates(corr, k=k)


def screen_numeric_rows(trips: DataFrame) -> DataFrame:
    return trips.select(*NUMERIC_COLUMNS).where(all_present(NUMERIC_COLUMNS, trips.select(*NUMERIC_COLUMNS)))


def screen_numeric(spark: SparkSession, tables_dir: str, target: str = "tips") -> DataFrame:
    rows = screen_numeric_rows(tables.trips(spark, tables_dir))
    return round_doubles(screen(rows, NUMERIC_COLUMNS, target), 6)


SCREEN_NUMERIC_SQL = _screen_sql(
    f"screened AS (SELECT * FROM trip_records WHERE {_present_sql(NUMERIC_COLUMNS, _DOUBLE_COLUMNS)})",
    "tips",
    NUMERIC_COLUMNS,
)


def coded_complete_rows(trips: DataFrame):
    """Complete rows (no NULL or NaN anywhere) with payment_code and company_code.

    Codes are frequency ranks over these rows. Returns (rows, payment codes,
    company codes).
    """
    rows = complete_cases(trips)
    pay = stats.frequency_codes(rows, "payment_type")
    comp = stats.frequency_codes(rows, "company")
    coded = stats.encode(stats.encode(rows, "payment_type", pay, "payment_code"), "company", comp, "company_code")
    return coded, pay, comp


CATEGORICAL_FEATURES = NUMERIC_COLUMNS + ["payment_code", "company_code"]


def screen_categorical(spark: SparkSession, tables_dir: str, target: str = "company_code") -> DataFrame:
    coded, _, _ = coded_complete_rows(tables.trips(spark, tables_dir))
    return round_doubles(screen(coded.select(*CATEGORICAL_FEATURES), CATEGORICAL_FEATURES, target), 6)


SCREEN_CATEGORICAL_SQL = _screen_sql(
    f"""complete AS (SELECT * FROM trip_records WHERE {_present_sql(TRIP_COLUMNS, _DOUBLE_COLUMNS)}),
pay AS (SELECT payment_type AS v, row_number() OVER (ORDER BY count(*) DESC, payment_type) - 1 AS code
        FROM complete GROUP BY payment_type),
comp AS (SELECT company AS v, row_number() OVER (ORDER BY count(*) DESC, company) - 1 AS code
         FROM complete GROUP BY company),
screened AS (
    SELECT c.*, CAST(p.code AS DOUBLE) AS payment_code, CAST(k.code AS DOUBLE) AS company_code
    FROM complete c JOIN pay p ON c.payment_type = p.v JOIN comp k ON c.company = k.v
)""",
    "company_code",
    CATEGORICAL_FEATURES,
)


# --------------------------------------------------------------------------- tip regression


def tip_fit(trips: DataFrame) -> DataFrame:
    """The fitted tip model: one row of coefficients, errors, R squared and n."""
    rows = regression.ols_rows(trips.select("tips", "trip_miles", "trip_seconds"), "trip_miles", "trip_seconds", "tips")
    return regression.fit_two_feature_ols(rows, "trip_miles", "trip_seconds", "tips")


def fit_tip_model(trips: DataFrame, model_path: str | None = None) -> DataFrame:
    """The fitted tip model (see ``tip_fit``), also written to ``model_path``."""
    spark = trips.sparkSession
    fit = tip_fit(trips)
    first = fit.first()
    if first is None or first["n"] == 0:
        raise ValueError("tip model: no rows to fit")
    fitted = spark.createDataFrame([first], fit.schema)
    fitted.write.parquet(model_path or fresh_folder(spark, "tip-model"))
    return fitted


def tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = fit_tip_model(tables.trips(spark, tables_dir))
    return round_doubles(regression.coefficient_table(fitted, "trip_miles", "trip_seconds"), 9)


_OLS_MOMENTS = """
    count(*) AS n, avg(trip_miles) AS m1, avg(trip_seconds) AS m2, avg(tips) AS my,
    covar_pop(trip_miles, trip_miles) AS s11, covar_pop(trip_seconds, trip_seconds) AS s22,
    covar_pop(trip_miles, trip_seconds) AS s12, covar_pop(trip_miles, tips) AS s1y,
    covar_pop(trip_seconds, tips) AS s2y, covar_pop(tips, tips) AS syy"""

_OLS_TERMS = """
b AS (
    SELECT *, s11 * s22 - s12 * s12 AS det,
           CASE WHEN s11 * s22 - s12 * s12 > 0 THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS b1,
           CASE WHEN s11 * s22 - s12 * s12 > 0 THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS b2
    FROM m
), f AS (
    SELECT *, my - b1 * m1 - b2 * m2 AS b0,
           CASE WHEN syy > 0 THEN (b1 * s1y + b2 * s2y) / syy END AS r2,
           CASE WHEN n > 3 THEN greatest(0.0, syy - b1 * s1y - b2 * s2y) / (n - 3) END AS u
    FROM b
)"""

TIP_MODEL_SQL = f"""
WITH m AS (
    SELECT {_OLS_MOMENTS}
    FROM trip_records
    WHERE tips IS NOT NULL AND NOT isnan(tips) AND trip_miles IS NOT NULL AND NOT isnan(trip_miles)
      AND trip_seconds IS NOT NULL
), {_OLS_TERMS.strip()}
SELECT 'trip_miles' AS term, round(b1, 9) AS estimate, round(sqrt(u * s22 / det), 9) AS std_error, round(r2, 9) AS r2, n AS rows FROM f
UNION ALL
SELECT 'trip_seconds', round(b2, 9), round(sqrt(u * s11 / det), 9), round(r2, 9), n FROM f
UNION ALL
SELECT 'intercept', round(b0, 9),
       round(sqrt(u * (1 + (m1 * m1 * s22 - 2 * m1 * m2 * s12 + m2 * m2 * s11) / det)), 9), round(r2, 9), n FROM f
"""


def tip_scatter_points(trips: DataFrame, n: int = 3000) -> DataFrame:
    """Tips against miles (black) and seconds (red) for any ``n`` raw trips.

    One limit feeds both series, so each taken row gives both its marks; a mark
    with a NULL coordinate is left out.
    """
    taken = trips.select("tips", "trip_miles", "trip_seconds").limit(n)
    marks = taken.select(
        F.inline(
            F.array(
                F.struct(F.lit("miles").alias("series"), F.col("tips"), F.col("trip_miles").cast("double").alias("value"), F.lit("black").alias("color")),
                F.struct(F.lit("seconds").alias("series"), F.col("tips"), F.col("trip_seconds").cast("double").alias("value"), F.lit("red").alias("color")),
            )
        )
    )
    return marks.where(F.col("tips").isNotNull() & F.col("value").isNotNull()).select(
        "series", "tips", "value", F.lit(5.0).alias("size"), "color"
    )


def tip_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_scatter_points(tables.trips(spark, tables_dir))


# --------------------------------------------------------------------------- payment classifier

CLASSIFIER_FEATURES = ["trip_miles", "trip_seconds", "tips", "extras"]


def train_payment_classifier(trips: DataFrame, seed: int = SEED, standardize: bool = False, out_path: str | None = None):
    """Fit the 4-10-5-classes network on the training side of complete rows; score the test side.

    The sides are drawn once and written, so that every later read sees the
    same ones. ``out_path`` then holds ``split``, ``codes`` (the label table),
    ``model`` and ``scored`` (the test rows with their predicted payment type).
    Returns (ClassifierRun, accuracy report DataFrame, scored test rows).
    """
    spark = trips.sparkSession
    out_path = out_path or fresh_folder(spark, "payment-classifier")
    rows = complete_cases(trips).select(*CLASSIFIER_FEATURES, "payment_type")
    split_sides(rows, (0.7, 0.3), seed).write.partitionBy("side").parquet(f"{out_path}/split")
    split = spark.read.parquet(f"{out_path}/split")
    stats.frequency_codes(split, "payment_type").write.parquet(f"{out_path}/codes")
    codes = spark.read.parquet(f"{out_path}/codes")
    classes = codes.count()
    labelled = stats.encode(split, "payment_type", codes, "label")
    train = labelled.where(F.col("side") == "train")
    model = classification.fit_mlp(train, CLASSIFIER_FEATURES, classes, seed=seed, standardize=standardize)
    model.write().save(f"{out_path}/model")
    names = codes.select(F.col("code").cast("double").alias("prediction"), F.col("value").alias("predicted_payment_type"))
    predicted = model.transform(labelled.where(F.col("side") == "test")).join(names, "prediction", "left")
    predicted.select(*CLASSIFIER_FEATURES, "payment_type", "label", "prediction", "predicted_payment_type").write.parquet(f"{out_path}/scored")
    scored = spark.read.parquet(f"{out_path}/scored")
    return classification.ClassifierRun(model, codes, classes), classification.accuracy_report(scored, train, classes), scored


def payment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, _ = train_payment_classifier(tables.trips(spark, tables_dir))
    return round_doubles(report, 6)


def payment_classifier_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, _ = train_payment_classifier(tables.trips(spark, tables_dir), standardize=True)
    return round_doubles(report, 6)


# --------------------------------------------------------------------------- prediction scatter


def stand_in_prediction(tips_col: str = "tips"):
    """The stand-in payment rule: 'Credit Card' when tipped, else 'Cash'."""
    return F.when(F.col(tips_col) > 0, F.lit("Credit Card")).otherwise(F.lit("Cash"))


def prediction_points(scored: DataFrame, codes: DataFrame, n: int = 50000, miles_below: float = 60.0) -> DataFrame:
    """Predicted (red) and actual (black) class against miles, sized by tip.

    At most ``n`` rows are taken; the largest tip is taken over them before the
    miles filter (a window over at most ``n`` rows). Whole rows are filtered.
    """
    taken = scored.select("trip_miles", "tips", "payment_type", "predicted").limit(n)
    sized = taken.withColumn("__m", F.max("tips").over(Window.partitionBy()))
    kept = sized.where(F.col("trip_miles") < F.lit(miles_below)).withColumn("size", max_scale("tips", "__m"))
    table = codes.select(F.col("value").alias("__v"), F.col("code").cast("double").alias("__c"))
    actual = kept.join(table, kept["payment_type"] == table["__v"], "left").withColumnRenamed("__c", "actual_code").drop("__v")
    both = actual.join(table, actual["predicted"] == table["__v"], "left").withColumnRenamed("__c", "predicted_code").drop("__v")
    return both.select(
        F.inline(
            F.array(
                F.struct(F.lit("predicted").alias("series"), "trip_miles", F.col("predicted_code").alias("class_index"), "tips", "size", F.lit("red").alias("color")),
                F.struct(F.lit("actual").alias("series"), "trip_miles", F.col("actual_code").alias("class_index"), "tips", "size", F.lit("black").alias("color")),
            )
        )
    )


def prediction_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = complete_cases(tables.trips(spark, tables_dir))
    codes = stats.frequency_codes(rows, "payment_type")
    scored = rows.withColumn("predicted", stand_in_prediction())
    return prediction_points(scored, codes)
