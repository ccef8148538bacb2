"""A model that warns before a worker's risk turns high, and a report on how far real data have left the risk model's training ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, FEATURE_COLUMNS, EngineConfig
from myoflow.functions.times import utc_start
from myoflow.operators.risk import HIGH
from myoflow.plans.timeline import risk_asof_timeline, risk_at_ends
from myoflow.session import materialize

# Minutes that a warning looks ahead; two of them make an hour.
AHEAD = 30
_DAY = 86_400_000_000


def warning_samples(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each worker's features at the end of every hour at low or medium risk that readings
    follow within half an hour, and whether the risk was high at the end of that half hour."""
    halves = materialize(risk_at_ends(readings, AHEAD, config), "halves")
    # A state at the half hour stands for the hour's end if no reading follows it in the hour.
    hour_end = utc_start(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"), 60) + F.expr("INTERVAL 1 HOUR")
    state = F.struct(*FEATURE_COLUMNS, "risk_class")
    hours = halves.groupBy("worker_id", hour_end.alias("hour_end")).agg(F.max_by(state, "until").alias("s")).select("worker_id", "hour_end", "s.*")
    later = halves.select("worker_id", (F.col("until") - F.make_dt_interval(mins=F.lit(AHEAD))).alias("hour_end"), (F.col("risk_class") == HIGH).alias("turned_high"))
    return hours.where(F.col("risk_class") < HIGH).join(later, ["worker_id", "hour_end"])


def train_early_warning(readings: DataFrame, path: str, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Learn from earlier hours which workers turn high, save the model at ``path``, and warn for the latest fifth of hours.

    Samples whose outcome was only known in the test hours are not learnt from. Without earlier
    samples there is no model, and every warning is 0.5.
    """
    samples = materialize(warning_samples(readings, config), "samples")
    hours = samples.select("hour_end").distinct()
    latest = hours.orderBy(F.desc("hour_end")).limit(-(-hours.count() // 5)).agg(F.min("hour_end").alias("first"))
    split = materialize(samples.withColumn("first", latest.scalar()), "split")
    known = split.where(F.col("hour_end") + F.make_dt_interval(mins=F.lit(AHEAD)) <= F.col("first")).withColumn("label", F.col("turned_high").cast("double"))
    tested = split.where(F.col("hour_end") >= F.col("first"))
    columns = ["worker_id", "hour_end", "risk_class", "turned_high"]
    if known.isEmpty():
        return tested.select(*columns, F.lit(0.5).alias("warning"))
    inputs = VectorAssembler(inputCols=[*FEATURE_COLUMNS, "risk_class"], outputCol="inputs")
    Pipeline(stages=[inputs, LogisticRegression(featuresCol="inputs", regParam=1e-3)]).fit(known).write().overwrite().save(path)
    return PipelineModel.load(path).transform(tested).select(*columns, vector_to_array("probability")[1].alias("warning"))


def model_drift(readings: DataFrame, feature_ranges: DataFrame, scorer: Callable[[DataFrame], DataFrame],
                config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and feature: how many hourly states lie outside the range [lo, hi) that the risk
    model was trained on, and how often the model departs from the rule outside and inside it."""
    ruled = risk_asof_timeline(readings, config).withColumnRenamed("risk_class", "ruled")
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURE_COLUMNS])
    begun = F.unix_micros("hour_end") - 3_600_000_000
    day = F.date_from_unix_date(((begun - F.pmod(begun, F.lit(_DAY))) / _DAY).cast("int"))
    states = scorer(ruled).select(day.alias("day"), (F.col("risk_class") != F.col("ruled")).alias("error"), F.inline(values))
    below, above = F.col("value") < F.col("lo"), F.col("value") >= F.col("hi")
    count = lambda condition, name: F.count_if(condition).alias(name)
    return states.join(feature_ranges.select("feature", "lo", "hi"), "feature").groupBy("day", "feature").agg(
        F.count(F.lit(1)).alias("states"), count(below, "below"), count(above, "above"),
        count(F.col("error") & (below | above), "outside_errors"), count(F.col("error") & ~(below | above), "inside_errors"))
