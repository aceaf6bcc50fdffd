"""Payment-type classification with a multilayer perceptron.

Labels are frequency-ranked codes from a DataFrame code table (see
``stats.frequency_codes``), so the label vocabulary never has to be collected
to build the model inputs. The network is ``pyspark.ml``'s
``MultilayerPerceptronClassifier`` (sigmoid hidden layers, softmax output,
L-BFGS); training data is persisted for the iterations and released after.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class ClassifierRun:
    """A fitted network with the label codes it was trained against."""

    model: PipelineModel
    codes: DataFrame
    classes: int


def mlp_pipeline(features, classes: int, hidden=(10, 5), max_iter: int = 100, seed: int = 42, standardize: bool = False) -> Pipeline:
    stages = [VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="skip")]
    if standardize:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
        feat = "features"
    else:
        feat = "raw_features"
    layers = [len(features), *hidden, classes]
    stages.append(
        MultilayerPerceptronClassifier(
            featuresCol=feat, labelCol="label", predictionCol="prediction", layers=layers, maxIter=max_iter, seed=seed
        )
    )
    return Pipeline(stages=stages)


def fit_mlp(train: DataFrame, features, classes: int, hidden=(10, 5), max_iter: int = 100, seed: int = 42, standardize: bool = False) -> PipelineModel:
    """Fit on training rows only (scaling statistics included)."""
    data = train.select(*features, "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return mlp_pipeline(features, classes, hidden, max_iter, seed, standardize).fit(data)
    finally:
        data.unpersist()


def accuracy_report(scored: DataFrame, train: DataFrame, classes: int) -> DataFrame:
    """train_rows, test_rows, classes, accuracy and the majority rate on the test side.

    The majority label is the most frequent training label (ties: lower code);
    its share among test rows is the rate a constant guess would score.
    """
    stats = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
    train_rows = sum(r["n"] for r in stats)
    majority = min(stats, key=lambda r: (-r["n"], r["label"]))["label"] if stats else None
    return scored.agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.lit(classes).cast("int").alias("classes"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_rate"),
    )
