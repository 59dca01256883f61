"""Fault scoring of device records with Spark ML.

Features are the device measurements (``power_w``, ``voltage``,
``vibration``) read from each record's ``doubles`` text, with the log of
vibration added because faults show as a multiplicative jump in it.  A
pipeline of median imputation, vector assembly, standardisation and
logistic regression is fitted on labelled records (``labels`` JSON with
``condition`` ``normal`` or ``fault``); ``fault_score`` is the predicted
probability of a fault.  The fitted :class:`PipelineModel` scores batch
tables and streams alike and can be saved for the streaming scorer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.jsonfields import is_json_number, json_kind, parse_json_object
from sensorflow.operators.keys import with_computed

MEASUREMENTS = ("power_w", "voltage", "vibration")
FEATURES = MEASUREMENTS + ("log_vibration",)


def device_features(records: DataFrame) -> DataFrame:
    """Add measurement columns and ``label`` (1 fault, 0 normal, else null)
    to device records that have a ``value`` body, or the parsed one that
    :func:`sensorflow.operators.devices.enrichment_reason` keeps."""
    if "__doc" not in records.columns:
        records = with_computed(records, __doc=parse_json_object(F.col("value")))
        records = with_computed(records, __inner=parse_json_object(F.try_variant_get(F.col("__doc"), "$.doubles", "string")))
    labels = parse_json_object(F.try_variant_get(F.col("__doc"), "$.labels", "string"))
    cond = F.when(json_kind(F.col("__labels"), "$.condition") == "STRING",
                  F.try_variant_get(F.col("__labels"), "$.condition", "string"))
    out = with_computed(records, __labels=labels)
    for m in MEASUREMENTS:
        out = out.withColumn(m, F.when(is_json_number(F.col("__inner"), f"$.{m}"),
                                       F.try_variant_get(F.col("__inner"), f"$.{m}", "double")))
    out = out.withColumn("log_vibration", F.log1p(F.greatest(F.col("vibration"), F.lit(0.0))))
    label = F.when(cond == "fault", 1.0).when(cond == "normal", 0.0)
    return out.withColumn("label", label).drop("__doc", "__inner", "__labels")


def fault_pipeline() -> Pipeline:
    imputed = [f"{f}_i" for f in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.001, probabilityCol="__prob"),
    ])


def train_fault_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows of :func:`device_features` with a label."""
    # each stage of the pipeline reads the rows again
    labelled = training.filter(F.col("label").isNotNull()).select(*FEATURES, "label").persist()
    try:
        return fault_pipeline().fit(labelled)
    finally:
        labelled.unpersist()


def fault_scores(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Add ``fault_score`` in [0, 1]; works on batch and streaming frames."""
    scored = model.transform(featured)
    score: Column = vector_to_array(F.col("__prob"))[1]
    return scored.withColumn("fault_score", score).drop(
        "__raw", "features", "rawPrediction", "__prob", "prediction",
        *[f"{f}_i" for f in FEATURES])


def roc_auc(scored: DataFrame, score: str = "fault_score", label: str = "label") -> float:
    """Area under the ROC curve (a small aggregate collected on the driver)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.filter(F.col(label).isNotNull()))
