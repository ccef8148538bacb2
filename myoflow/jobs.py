"""Jobs: each reads the input tables under ``base_dir`` and returns a DataFrame.

A job is what a scheduler runs: ``job(spark, base_dir)``. Jobs that need the
risk model load it from, or train it into, ``model_location(spark)``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, FEATURE_COLUMNS
from myoflow.model.early_warning import model_drift, train_early_warning
from myoflow.model.risk_model import (
    load_or_train_model, model_scorer, rule_scorer, score_risk, train_and_save_model,
    train_validation_split, training_table,
)
from myoflow.operators.features import adaptive_window, latest_reading
from myoflow.operators.history import (
    drop_invalid_readings, exclude_heartbeats, latest_n, worker_history,
)
from myoflow.operators.inference import DenseLayer
from myoflow.operators.risk import decode_risk, rule_labels
from myoflow.operators import ingest as ing
from myoflow.operators import timeseries as ts
from myoflow.plans import ingest as ingest_plans
from myoflow.plans import backtest, coverage, reports, service, settings
from myoflow.plans.breaks import break_recovery
from myoflow.plans.current_risk import current_features, rule_risk_now
from myoflow.plans.evidence import alert_evidence
from myoflow.plans.maintenance import delete_report
from myoflow.plans.receipts import ingest_receipts
from myoflow.plans.timeline import high_risk_spells, risk_asof_timeline
from myoflow.plans.upload_quality import upload_quality
from myoflow.session import materialize, state_dir, sub_dir
from myoflow.sources import read_table
from myoflow.sources.tables import SCHEMAS
from myoflow.sources.store import ReadingsStore, conform

CFG = DEFAULT_CONFIG
KEYS = ("worker_id",)


def model_location(spark: SparkSession) -> str | None:
    """Where the risk model is saved: ``myoflow.model.dir`` if set, else a
    folder beside the stores; None when there is no folder for them."""
    configured = spark.conf.get("myoflow.model.dir", None)
    if configured:
        return configured
    try:
        return state_dir(spark, "risk_model")
    except RuntimeError:
        return None


def risk_model(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, str]:
    return load_or_train_model(spark, read_table(spark, base_dir, "feature_ranges"),
                               model_location(spark))


def _readings(spark, base_dir):
    return read_table(spark, base_dir, "readings")


def _latest(spark, base_dir, n=CFG.status_rows, extra=()):
    return latest_n(worker_history(_readings(spark, base_dir), CFG, extra=extra), n)


def _requests(spark, base_dir):
    return reports.requested_ids(read_table(spark, base_dir, "worker_requests"), CFG)


# -- history ------------------------------------------------------------------
def exclude_heartbeats_job(spark, base_dir):
    return exclude_heartbeats(_readings(spark, base_dir), CFG)


def drop_invalid_readings_job(spark, base_dir):
    return drop_invalid_readings(_readings(spark, base_dir)).select(
        "id", "worker_id", "event_time", "percent_mvc")


def latest_n_job(spark, base_dir):
    return _latest(spark, base_dir).select(
        "worker_id", "id", "event_time", "percent_mvc", F.col("rank").cast("int"))


def latest_reading_job(spark, base_dir):
    return latest_reading(latest_n(worker_history(_readings(spark, base_dir), CFG, extra=("rms",)), 1))


# -- features -----------------------------------------------------------------
def adaptive_window_job(spark, base_dir):
    marked = adaptive_window(_latest(spark, base_dir), KEYS, CFG)
    return (marked.where((F.col("n_rows") >= 2) & F.col("in_window"))
            .select("worker_id", "id", "event_time", "percent_mvc", "fallback"))


def peak_drop_job(spark, base_dir):
    return current_features(_readings(spark, base_dir), CFG).select(
        "worker_id", "current_mvc", "total_change")


def trend_slope_job(spark, base_dir):
    return current_features(_readings(spark, base_dir), CFG).select("worker_id", "change_rate")


def window_stats_job(spark, base_dir):
    marked = adaptive_window(_latest(spark, base_dir), KEYS, CFG)
    v = F.when(F.col("in_window"), F.col("percent_mvc"))
    return (marked.groupBy("worker_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.count(v).cast("int").alias("n_window"),
                 F.avg(v).alias("avg_mvc"), F.stddev_pop(v).alias("std_mvc"))
            .where(F.col("_n") >= 2).drop("_n"))


def fatigue_features_job(spark, base_dir):
    return current_features(_readings(spark, base_dir), CFG)


def rule_labels_job(spark, base_dir):
    return rule_labels(current_features(_readings(spark, base_dir), CFG)).select(
        "worker_id", "risk_class")


def decode_risk_job(spark, base_dir):
    return decode_risk(rule_labels(current_features(_readings(spark, base_dir), CFG))).select(
        "worker_id", "risk_class", "risk_label", "risk_level", "risk_color")


def rule_risk_now_job(spark, base_dir):
    return rule_risk_now(_readings(spark, base_dir), CFG)


def risk_mix_job(spark, base_dir):
    return reports.risk_mix(_readings(spark, base_dir), CFG)


def risk_asof_timeline_job(spark, base_dir):
    return risk_asof_timeline(_readings(spark, base_dir), CFG)


def high_risk_spells_job(spark, base_dir):
    return high_risk_spells(_readings(spark, base_dir), CFG)


def alert_evidence_job(spark, base_dir):
    return alert_evidence(_readings(spark, base_dir), CFG)


def break_recovery_job(spark, base_dir):
    return break_recovery(_readings(spark, base_dir), CFG)


def data_sufficiency_job(spark, base_dir):
    return reports.data_sufficiency(_readings(spark, base_dir), _requests(spark, base_dir), CFG)


# -- model --------------------------------------------------------------------
def training_table_job(spark, base_dir):
    return training_table(read_table(spark, base_dir, "feature_ranges"))


def train_validation_split_job(spark, base_dir):
    return train_validation_split(training_table_job(spark, base_dir)).select("id", "split")


def _validation_scores(spark, base_dir, model):
    validation = (train_validation_split(training_table_job(spark, base_dir))
                  .where(F.col("split") == "validation"))
    return score_risk(validation, model)


def train_risk_model_job(spark, base_dir):
    """Train and save the model, and report its validation predictions."""
    model = train_and_save_model(spark, read_table(spark, base_dir, "feature_ranges"), model_location(spark))
    return _validation_scores(spark, base_dir, model).select(
        "id", F.col("label").cast("int"), F.col("risk_class").alias("predicted"),
        "prob_low", "prob_medium", "prob_high")


def model_accuracy_job(spark, base_dir):
    return (_validation_scores(spark, base_dir, risk_model(spark, base_dir)[0])
            .agg(F.count(F.lit(1)).alias("n_validation"),
                 F.avg((F.col("risk_class") == F.col("label")).cast("double")).alias("accuracy")))


def load_or_train_model_job(spark, base_dir):
    model, source = risk_model(spark, base_dir)
    forest = model.stages[-1]
    return spark.createDataFrame([(source, forest.getNumTrees, forest.getMaxDepth())],
                                 "source string, n_trees int, max_depth int")


def score_risk_job(spark, base_dir):
    model, _ = risk_model(spark, base_dir)
    return score_risk(current_features(_readings(spark, base_dir), CFG), model).select(
        "worker_id", *FEATURE_COLUMNS, "risk_class", "prob_low", "prob_medium", "prob_high")


def train_early_warning_job(spark, base_dir):
    return train_early_warning(_readings(spark, base_dir), state_dir(spark, "early_warning", _key(base_dir)), CFG)


def model_drift_job(spark, base_dir):
    return model_drift(_readings(spark, base_dir), read_table(spark, base_dir, "feature_ranges"), _model_scorer(spark, base_dir), CFG)


# -- reports ------------------------------------------------------------------
def _model_scorer(spark, base_dir):
    return model_scorer(risk_model(spark, base_dir)[0])


def worker_status_report_job(spark, base_dir):
    return reports.status_report(_readings(spark, base_dir), _requests(spark, base_dir),
                                 _model_scorer(spark, base_dir), CFG).select(*reports.STATUS_COLUMNS)


def status_rule_scored_job(spark, base_dir):
    return reports.status_report(_readings(spark, base_dir), _requests(spark, base_dir),
                                 rule_scorer, CFG).select(*reports.RULE_STATUS_COLUMNS)


def fleet_status_job(spark, base_dir):
    return reports.status_report(_readings(spark, base_dir), None,
                                 _model_scorer(spark, base_dir), CFG).select(*reports.STATUS_COLUMNS)


def forecast_report_job(spark, base_dir):
    return reports.forecast_report(_readings(spark, base_dir), _requests(spark, base_dir),
                                   _model_scorer(spark, base_dir), CFG)


def forecast_rule_scored_job(spark, base_dir):
    return reports.forecast_report(_readings(spark, base_dir), _requests(spark, base_dir),
                                   rule_scorer, CFG)


def fleet_forecast_job(spark, base_dir):
    return reports.forecast_report(_readings(spark, base_dir), None, _model_scorer(spark, base_dir), CFG)


def worker_summary_job(spark, base_dir):
    return reports.worker_summary(_readings(spark, base_dir), _model_scorer(spark, base_dir), CFG)


def forecast_with_model_job(spark, base_dir):
    """Every worker's forecast by the supplied sequence model, or by the line if there is none."""
    model = DenseLayer.supplied(read_table(spark, base_dir, "sequence_model"), read_table(spark, base_dir, "scaler_params"))
    return reports.forecast_report(_readings(spark, base_dir), None, _model_scorer(spark, base_dir), CFG, model=model)


def forecast_backtest_job(spark, base_dir):
    rows = read_table(spark, base_dir, "service_settings").collect()
    tried = [backtest.ForecastSettings(r["settings_id"], r["step_min"], r["history_len"], r["horizon"]) for r in rows]
    return backtest.forecast_backtest(_readings(spark, base_dir), tried, CFG)


def train_forecast_model_job(spark, base_dir):
    return backtest.train_forecast_model(spark, _readings(spark, base_dir), state_dir(spark, "forecast_model", _key(base_dir)), config=CFG)


def worker_coverage_job(spark, base_dir):
    return coverage.worker_coverage(_readings(spark, base_dir))


def fleet_envelope_drop_job(spark, base_dir):
    return coverage.fleet_envelope_drop(_readings(spark, base_dir), CFG)


# -- time series --------------------------------------------------------------
def _grid(spark, base_dir):
    latest = _latest(spark, base_dir, CFG.forecast_rows)
    ranges = ts.grid_ranges(latest, KEYS, CFG)
    tail = ts.grid_tail(ranges, KEYS, CFG)
    return ranges, tail, ts.linear_fit(tail, KEYS)


def resample_ffill_job(spark, base_dir):
    ranges, _, _ = _grid(spark, base_dir)
    return ts.resample_ffill(ranges, KEYS, CFG)


def history_sequence_job(spark, base_dir):
    _, tail, _ = _grid(spark, base_dir)
    return ts.history_sequence(tail, KEYS, CFG)


def zscore_sequence_job(spark, base_dir):
    return ts.zscore_sequence(history_sequence_job(spark, base_dir)).select("worker_id", "zscores")


def linear_fit_job(spark, base_dir):
    _, _, fits = _grid(spark, base_dir)
    return fits.select("worker_id", "slope", "intercept")


def linear_forecast_job(spark, base_dir):
    _, _, fits = _grid(spark, base_dir)
    return ts.linear_forecast(fits, KEYS, CFG)


def extend_history_job(spark, base_dir):
    ranges, _, fits = _grid(spark, base_dir)
    return ts.extend_history(ranges, fits, KEYS, CFG)


def horizon_risk_job(spark, base_dir):
    _, tail, fits = _grid(spark, base_dir)
    model, _ = risk_model(spark, base_dir)
    return score_risk(reports.horizon_features(tail, fits, CFG), model).select(
        "worker_id", "horizon", *FEATURE_COLUMNS, "risk_class", "prob_low", "prob_medium", "prob_high")


def monotone_envelope_job(spark, base_dir):
    history = worker_history(_readings(spark, base_dir), CFG)
    return ts.monotone_envelope(history, KEYS).select(
        "id", "worker_id", "event_time", "percent_mvc", "envelope")


# -- ingest -------------------------------------------------------------------
def _uploads(spark, base_dir):
    return read_table(spark, base_dir, "uploads")


def _elements(spark, base_dir):
    return ing.upload_elements(_uploads(spark, base_dir), CFG)


def explode_uploads_job(spark, base_dir):
    summary = ing.with_upload_summary(ing.parse_uploads(_uploads(spark, base_dir)), CFG)
    return ing.explode_elements(summary).select(
        "batch_id", F.col("pos").cast("int"), F.col("n_elements").cast("int"),
        F.to_json("element").alias("element"))


def quarantine_uploads_job(spark, base_dir):
    return ing.quarantine_uploads(_uploads(spark, base_dir))


def infer_scale_job(spark, base_dir):
    summary = ing.with_upload_summary(ing.parse_uploads(_uploads(spark, base_dir)), CFG)
    return summary.where(F.col("reason").isNull()).select("batch_id", "max_raw", "scale")


def resolve_mvc_alias_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "raw_mvc")


def resolve_rms_alias_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "rms")


def resolve_worker_id_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "worker_id")


def resolve_event_time_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "ts")


def repair_event_time_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "timestamp", "rejected")


def rescale_to_percent_job(spark, base_dir):
    return _elements(spark, base_dir).select("batch_id", F.col("pos").cast("int"), "percent_mvc")


def normalize_readings_job(spark, base_dir):
    return ing.normalize_readings(_uploads(spark, base_dir), CFG).withColumn("pos", F.col("pos").cast("int"))


def _store_for(spark, base_dir, purpose: str) -> ReadingsStore:
    """A store below the work folder for the tables under ``base_dir``,
    seeded with their stored readings when first created."""
    store = ReadingsStore(spark, state_dir(spark, "stores", f"{purpose}-{_key(base_dir)}"))
    return store.create_if_absent(_readings(spark, base_dir))


def _ingest_into_store(spark, base_dir, uploads=None) -> ReadingsStore:
    store = _store_for(spark, base_dir, "uploads")
    ingest_plans.ingest_uploads(_uploads(spark, base_dir) if uploads is None else uploads, store,
                                other_ids=read_table(spark, base_dir, "legacy_readings"), config=CFG)
    return store


def _quarantine_rejected(spark, uploads=None, strict=None, name=""):
    """Keep rejected uploads and strict readings below ``name``, each once."""
    if uploads is not None:
        ingest_plans.quarantine(ing.quarantine_uploads(uploads), state_dir(spark, "quarantine", name, "uploads"), "batch_id")
    if strict is not None:
        ingest_plans.quarantine(ing.validate_readings(strict, CFG).where(~F.col("valid")).drop("valid"),
                                state_dir(spark, "quarantine", name, "strict"), "id")


def ingest_uploads_job(spark, base_dir):
    """Append every new upload to the store and quarantine those rejected; report each upload's outcome."""
    records = ing.upload_records(_uploads(spark, base_dir), CFG)
    _ingest_into_store(spark, base_dir, records)
    ingest_plans.quarantine(ing.quarantine_uploads(records),
                            state_dir(spark, "quarantine", f"uploads-{_key(base_dir)}"), "batch_id")
    return ing.upload_outcomes(records, CFG)


def append_readings_job(spark, base_dir):
    """The store after appending all uploads."""
    return _ingest_into_store(spark, base_dir).read().drop("worker_bucket")


def ingest_receipts_job(spark, base_dir):
    """Receipts of every upload as of that upload: the stored readings plus the
    rows of uploads up to it. Older-format rows only raise the id floor."""
    readings = _readings(spark, base_dir)
    legacy = read_table(spark, base_dir, "legacy_readings")
    floor = ingest_plans.id_floor(readings, legacy)
    # The new rows are read from the parsed elements written once by new_upload_rows.
    new_rows = ingest_plans.new_upload_rows(_uploads(spark, base_dir), floor, CFG)
    return ingest_receipts(conform(readings), new_rows, _model_scorer(spark, base_dir), CFG)


def upload_quality_job(spark, base_dir):
    return upload_quality(_uploads(spark, base_dir), CFG)


def settings_trial_job(spark, base_dir):
    return settings.settings_trial(_uploads(spark, base_dir), read_table(spark, base_dir, "service_settings"), CFG)


def validate_readings_job(spark, base_dir):
    return ing.validate_readings(read_table(spark, base_dir, "strict_uploads"), CFG).select(
        "id", "percent_mvc", "valid")


def ingest_strict_uploads_job(spark, base_dir):
    """Append accepted strict readings to the store and quarantine the others;
    report each reading's outcome.

    Stored rows keep their request's id, so a rerun appends nothing and later
    requests are added.
    """
    strict = read_table(spark, base_dir, "strict_uploads")
    store = _store_for(spark, base_dir, "strict")
    ingest_plans.ingest_strict(strict, store, read_table(spark, base_dir, "legacy_readings"), CFG)
    ingest_plans.quarantine(ing.validate_readings(strict, CFG).where(~F.col("valid")).drop("valid"),
                            state_dir(spark, "quarantine", f"strict-{_key(base_dir)}"), "id")
    return ing.strict_readings(strict, CFG).drop("received_at")


def answer_status_requests_job(spark, base_dir):
    """Take everything that arrived into the shared store, quarantine what it can't
    hold, and answer each status request as of its moment."""
    uploads, strict, clears, requests = (read_table(spark, base_dir, t) for t in ("uploads", "strict_uploads", "clear_requests", "worker_requests"))
    before = read_evolved_schema_job(spark, base_dir)
    store = ReadingsStore(spark, state_dir(spark, "stores", f"service-{_key(base_dir)}"))
    uploads = ing.upload_records(uploads, CFG)
    arrived = service.arrivals(uploads, strict, CFG)
    service.take_in(store, uploads, strict, clears, CFG, initial=before, arrived=arrived)
    _quarantine_rejected(spark, uploads, strict, f"service-{_key(base_dir)}")
    return service.answer_status_requests(requests, before, arrived, clears, _model_scorer(spark, base_dir), CFG)


# -- store --------------------------------------------------------------------
def read_evolved_schema_job(spark, base_dir):
    readings = _readings(spark, base_dir)
    legacy = read_table(spark, base_dir, "legacy_readings")
    return readings.unionByName(legacy, allowMissingColumns=True).select(*readings.columns)


def record_count_job(spark, base_dir):
    readings = _readings(spark, base_dir).select("id")
    legacy = read_table(spark, base_dir, "legacy_readings").select("id")
    return readings.unionByName(legacy).agg(F.count(F.lit(1)).alias("records"))


def scan_workers_job(spark, base_dir):
    readings = _readings(spark, base_dir)
    return readings.join(_requests(spark, base_dir), "worker_id", "left_semi").select(*readings.columns)


def delete_workers_job(spark, base_dir):
    """Apply clear requests in order to a fresh copy of the store; report the
    rows each request removed."""
    import uuid
    store = ReadingsStore(spark, sub_dir(spark, "stores", f"clear-{uuid.uuid4().hex[:12]}"))
    readings = _readings(spark, base_dir)
    legacy = read_table(spark, base_dir, "legacy_readings")
    store.create_if_absent(conform(readings).unionByName(conform(legacy)))
    report = delete_report(read_table(spark, base_dir, "clear_requests"), store.read(), CFG)
    report = materialize(report, "clear-report")
    store.delete_workers(report.select("worker_id"))
    return report


# -- streaming ----------------------------------------------------------------
def _key(base_dir: str) -> str:
    import hashlib
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def stream_ingest_job(spark, base_dir):
    """Run the ingest stream over the uploads table until it has caught up;
    return the rows it stored. A rerun resumes from its checkpoint."""
    from myoflow.streaming.ingest_stream import start_ingest_stream, stored_upload_rows, upload_stream
    key = _key(base_dir)
    store = ReadingsStore(spark, state_dir(spark, "stores", f"stream-{key}"))
    query = start_ingest_stream(
        spark, upload_stream(spark, f"{base_dir.rstrip('/')}/uploads.parque[t]"), store,
        state_dir(spark, "quarantine", f"stream-{key}"), state_dir(spark, "checkpoints", f"ingest-{key}"),
        config=CFG)
    query.awaitTermination()
    return stored_upload_rows(store)


def stream_ingest_receipts_job(spark, base_dir):
    """Run the receipt stream over the uploads table until it has caught up; return each upload's receipt."""
    from myoflow.streaming.ingest_stream import upload_stream
    from myoflow.streaming.receipt_stream import current_receipts, start_receipt_stream
    folder = state_dir(spark, "receipts", _key(base_dir))
    start_receipt_stream(spark, upload_stream(spark, f"{base_dir.rstrip('/')}/uploads.parque[t]"), _readings(spark, base_dir),
                         _store_for(spark, base_dir, "receipts"), _model_scorer(spark, base_dir), folder, config=CFG).awaitTermination()
    return current_receipts(spark, folder)


def stream_risk_job(spark, base_dir):
    """Run the risk stream over the readings table until it has caught up;
    return each worker's current score."""
    from myoflow.streaming.risk_stream import latest_risk, start_risk_stream
    key = _key(base_dir)
    model, _ = risk_model(spark, base_dir)
    # The pattern matches one name only; unlike a plain path, it may name a single file.
    readings = spark.readStream.schema(SCHEMAS["readings"]).parquet(f"{base_dir.rstrip('/')}/readings.parque[t]")
    results = state_dir(spark, "risk_results", key)
    query = start_risk_stream(spark, readings, model, results,
                              state_dir(spark, "checkpoints", f"risk-{key}"), config=CFG)
    query.awaitTermination()
    return latest_risk(spark, results)


# -- sequence model -----------------------------------------------------------
def scale_sequence_job(spark, base_dir):
    from myoflow.operators.inference import scale_sequence
    return scale_sequence(history_sequence_job(spark, base_dir),
                          read_table(spark, base_dir, "scaler_params")).select("worker_id", "scaler_id", "scaled")


def model_forecast_job(spark, base_dir):
    """The sequence-model forecast of every worker under every stored scaler,
    with the linear-trend model as the supplied predictor."""
    from myoflow.operators.inference import linear_trend_predictor, model_forecast, scale_sequence
    scaled = scale_sequence(history_sequence_job(spark, base_dir), read_table(spark, base_dir, "scaler_params"))
    return model_forecast(scaled, linear_trend_predictor(CFG.forecast_horizon), CFG)
