"""Training, persistence and scoring of the fatigue risk model.

The model is trained on a synthetic table: the five features drawn uniformly
inside the bounds of ``feature_ranges`` and labelled by the threshold rule,
so the forest learns that rule. Draws and the split use hashes of
(seed, feature, id), so the table is identical however Spark partitions it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.config import FEATURE_COLUMNS
from myoflow.operators.risk import rule_class

Scorer = Callable[[DataFrame], DataFrame]
_TWO_POW_53 = float(2 ** 53)


@dataclass(frozen=True)
class ForestParams:
    rows: int = 3000
    seed: int = 42
    validation_fraction: float = 0.2
    num_trees: int = 150
    max_depth: int = 14
    min_leaf: int = 4
    # Fine split candidates, so splits can sit at the rule's thresholds.
    max_bins: int = 512


def uniform_hash(*parts: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the given columns."""
    bits = F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_TWO_POW_53)


def training_table(feature_ranges: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """``params.rows`` rows, id 0..n-1, each feature uniform in its [lo, hi),
    labelled by the threshold rule.

    Each feature row of ``feature_ranges`` expands to its n draws, and one
    aggregate per id pivots the five draws into columns.
    """
    draws = (feature_ranges
             .select("feature_id", "feature", "lo", "hi",
                     F.explode(F.sequence(F.lit(0), F.lit(params.rows - 1))).alias("id"))
             .withColumn("id", F.col("id").cast("long"))
             .withColumn("value", F.col("lo") + (F.col("hi") - F.col("lo"))
                         * uniform_hash(F.lit(params.seed), F.col("feature_id"), F.col("id"))))
    wide = draws.groupBy("id").pivot("feature", list(FEATURE_COLUMNS)).agg(F.first("value"))
    return (wide.select("id", *FEATURE_COLUMNS)
            .withColumn("label", rule_class("total_change", "change_rate")))


def train_validation_split(training: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Add ``split`` ('train' or 'validation'), from a hash of (seed, id) only."""
    u = uniform_hash(F.lit(params.seed), F.lit(-1), F.col("id"))
    return training.withColumn(
        "split", F.when(u < params.validation_fraction, "validation").otherwise("train"))


def _pipeline(params: ForestParams) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=params.num_trees,
        maxDepth=params.max_depth, minInstancesPerNode=params.min_leaf, maxBins=params.max_bins,
        featureSubsetStrategy="sqrt", seed=params.seed)
    return Pipeline(stages=[assembler, forest])


def train_risk_model(feature_ranges: DataFrame, params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the forest on the train part of the synthetic table."""
    split = train_validation_split(training_table(feature_ranges, params), params)
    return _pipeline(params).fit(split.where(F.col("split") == "train"))


_SESSION_MODELS: dict[tuple[str, str], PipelineModel] = {}


def train_and_save_model(spark: SparkSession, feature_ranges: DataFrame, model_dir: str | None,
                         params: ForestParams = ForestParams()) -> PipelineModel:
    """Train the model and put it in the place of any saved at ``model_dir``."""
    model = train_risk_model(feature_ranges, params)
    if model_dir is not None:
        model.write().overwrite().save(model_dir)
    _SESSION_MODELS[(spark.sparkContext.applicationId, model_dir or "")] = model
    return model


def _is_there(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def load_or_train_model(spark: SparkSession, feature_ranges: DataFrame, model_dir: str | None,
                        params: ForestParams = ForestParams()) -> tuple[PipelineModel, str]:
    """Load the saved model at ``model_dir``; if absent or unreadable, train
    and save it. Returns the model and 'loaded' or 'trained'. A model is
    loaded once per session; without a ``model_dir`` it is trained and kept
    for the session only."""
    key = (spark.sparkContext.applicationId, model_dir or "")
    if key in _SESSION_MODELS and (model_dir is None or _is_there(spark, model_dir)):
        return _SESSION_MODELS[key], "loaded"
    try:
        if model_dir is None:
            raise FileNotFoundError("no model location")
        _SESSION_MODELS[key] = PipelineModel.load(model_dir)
    except Exception:
        return train_and_save_model(spark, feature_ranges, model_dir, params), "trained"
    return _SESSION_MODELS[key], "loaded"


def score_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk_class`` (most probable class) and the three probabilities."""
    probs = vector_to_array("probability")
    scored = model.transform(features)
    return (scored
            .withColumn("risk_class", F.col("prediction").cast("int"))
            .withColumn("prob_low", probs[0]).withColumn("prob_medium", probs[1])
            .withColumn("prob_high", probs[2])
            .drop("features", "rawPrediction", "probability", "prediction"))


def model_scorer(model: PipelineModel) -> Scorer:
    return lambda features: score_risk(features, model)


def rule_scorer(features: DataFrame) -> DataFrame:
    """Score by the threshold rule alone: a class, no probabilities."""
    none = F.lit(None).cast("double")
    return (features.withColumn("risk_class", rule_class())
            .withColumn("prob_low", none).withColumn("prob_medium", none).withColumn("prob_high", none))
