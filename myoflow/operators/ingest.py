"""From raw upload bodies to canonical readings.

An upload is one JSON object or an array of objects. Parsing is done once per
upload into a VARIANT; everything that depends on the whole upload (its
sensor scale, which of its elements are rejected) is computed on the element
array *before* it is exploded, so each upload row is processed on its own:
no shuffle, and the same result in batch and in streaming whatever the
micro-batch split.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions import (
    JsonValue, epoch_seconds, inline, json_given, json_number, json_text, json_truthy, parse_iso_instant,
    probe, strip_whitespace,
)
from myoflow.functions.values import is_numeric
from myoflow.operators.parallel import spread
from myoflow.session import materialize

# Alias keys, by priority, of the measure and of the EMG RMS (case-sensitive).
MVC_KEYS = ("percent_mvc", "MVC", "mvc", "emg_pct")
RMS_KEYS = ("RMS", "emg_rms", "rms", "emg")
# Text of a time that may lie after the year 9999.
LATE_TEXT = r"^9999-12-31|^\+?\d{12}|^[+-]?[\d.]+[eE]"
# A body that may hold such text, or hides its text behind escapes.
LATE_BODY = r"9999-12-31|\d{12}|[\d.][eE]|\\"

NORMALIZED_COLUMNS = ["batch_id", "pos", "worker_id", "timestamp", "percent_mvc", "ts", "rms", "type"]


@contextmanager
def duplicate_keys_last_wins(spark: SparkSession):
    """JSON objects with a repeated key keep its last value.

    Spark fixes this setting into the plan when a parse expression is
    analysed, so it only needs to hold while the DataFrame is built.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def path_to(key: str) -> str:
    return f'$["{key}"]'


def field(element: Column, key: str) -> Column:
    """The value under ``key`` of a VARIANT object; null when absent."""
    return F.try_variant_get(element, path_to(key), "variant")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Classify each upload and expose its elements.

    Adds ``elements`` (array of VARIANT objects, null when rejected) and
    ``reason``: null when accepted, else 'null' (no payload), 'malformed'
    (not JSON), 'empty' (empty array) or 'not_object' (any other JSON value,
    or an array holding a non-object).
    """
    spark = uploads.sparkSession
    with duplicate_keys_last_wins(spark):
        # The end marker shows that the payload is one whole value with nothing after it.
        parsed = (spread(uploads).withColumn("_all", F.expr("""try_cast(try_parse_json('[' || payload || ',"end"]') AS ARRAY<VARIANT>)"""))
                  .withColumn("_v", F.when(F.size("_all") == 2, F.col("_all")[0])).drop("_all")
                  .withColumn("_arr", F.expr("try_cast(_v AS ARRAY<VARIANT>)")))
        # Casts test the JSON type cheaply; describing the whole value's type
        # would merge the types of every element.
        is_object = lambda v: F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
        reason = (F.when(F.col("payload").isNull(), "null")
                  .when(F.col("_v").isNull(), "malformed")
                  .when(is_object(F.col("_v")), F.lit(None))
                  .when(F.col("_arr").isNull(), "not_object")
                  .when(F.size("_arr") == 0, "empty")
                  .when(F.forall("_arr", is_object), F.lit(None))
                  .otherwise("not_object"))
        elements = (F.when(F.col("reason").isNotNull(), F.lit(None))
                    .when(F.col("_arr").isNull(), F.array(F.col("_v")))
                    .otherwise(F.col("_arr")))
        return (parsed.withColumn("reason", reason).withColumn("elements", elements).drop("_v", "_arr"))


def first_number(element: Column, keys: Sequence[str]) -> Column:
    """The first parseable number under ``keys``; null when none parses."""
    return F.coalesce(*[json_number(element, path_to(k)) for k in keys])


def resolve_worker(v: JsonValue, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """Missing or falsy ids give the default worker; others are stringified
    and stripped, and blank text also gives the default."""
    text = strip_whitespace(json_text(v))
    return F.when(json_truthy(v) & (text != ""), text).otherwise(F.lit(config.default_worker))


def event_source(stamp: JsonValue, raw_ts: Column) -> Column:
    """The value an element's time is read from: a given ``timestamp``, else ``ts``."""
    return F.when(json_given(stamp), stamp.raw).otherwise(raw_ts)


def resolve_epoch(source: JsonValue, received_at: Column) -> Column:
    """Raw event time in epoch seconds.

    Numbers are epoch seconds (booleans 1 and 0), text is ISO-8601 (numeric text
    is not an epoch). A missing, null or unparseable source gives ``received_at``.
    """
    epoch = (F.when(is_numeric(source.kind), source.number)
             .when(source.kind == "BOOLEAN", F.when(source.flag, 1.0).otherwise(0.0))
             .when(source.kind == "STRING", epoch_seconds(parse_iso_instant(source.text))))
    return F.coalesce(epoch, epoch_seconds(received_at))


def is_rejected(epoch: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """An element whose time lies after 9999-12-31T23:59:59 UTC."""
    return epoch > F.lit(config.latest_epoch)


def repair_time(epoch: Column, received_at: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """Stored instant: times before 2000 become ``received_at``; rejected
    elements get null; others are rounded to the microsecond."""
    micros = F.round(epoch * F.lit(1_000_000.0)).cast("long")
    return (F.when(epoch < F.lit(config.earliest_epoch), received_at)
            .when(is_rejected(epoch, config), F.lit(None).cast("timestamp"))
            .otherwise(F.timestamp_micros(micros)))


def scale_of(max_raw: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """Sensor full scale from the largest raw value of an upload."""
    if config.scale_hint is not None and config.scale_hint > 0:
        return F.lit(float(config.scale_hint))
    return (F.when(max_raw.isNull(), 100.0).when(max_raw <= 1, 1.0).when(max_raw <= 20, 20.0)
            .when(max_raw <= 120, 100.0).otherwise(max_raw))


def to_percent(raw: Column, scale: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """raw / scale * 100 clamped to [0, percent_max]; a missing raw value gives 0."""
    pct = raw / scale * F.lit(100.0)
    return F.when(raw.isNull(), 0.0).otherwise(
        F.least(F.greatest(pct, F.lit(0.0)), F.lit(config.percent_max)))


def with_upload_summary(parsed: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per upload: ``n_elements``, ``max_raw``, ``scale``, ``inserted`` (elements
    that will be stored), ``rejected_pos`` and ``raws`` (each element's raw
    measure, reused after the explode).

    Array lambdas are interpreted, so they do little: the resolved time of an
    element, which tells whether it is rejected, is only worked out where its text
    looks like the last day there is or like a number of 12 digits or more. Few
    bodies hold any such text, so the body is searched before its elements.
    """
    def rejected(e: Column) -> Column:
        late = lambda key: F.try_variant_get(e, path_to(key), "string").rlike(LATE_TEXT)
        # Without a time, the upload's own counts, which is never late.
        epoch = resolve_epoch(inline(event_source(inline(field(e, "timestamp")), field(e, "ts"))), F.lit(0).cast("timestamp"))
        return F.when(F.coalesce(late("timestamp"), F.lit(False)) | F.coalesce(late("ts"), F.lit(False)), is_rejected(epoch, config)).otherwise(False)

    staged = parsed.withColumn("raws", F.transform("elements", lambda e: first_number(e, MVC_KEYS)))
    late_pos = F.filter(F.transform("elements", lambda e, i: F.when(rejected(e), i)), lambda i: i.isNotNull())
    rejected_pos = F.when(F.col("elements").isNull() | F.col("payload").rlike(LATE_BODY), late_pos).otherwise(F.array().cast("array<int>"))
    return (staged
            .withColumn("rejected_pos", rejected_pos)
            .withColumn("n_elements", F.size("elements"))
            .withColumn("max_raw", F.array_max("raws"))
            .withColumn("scale", F.when(F.col("reason").isNull(), scale_of(F.col("max_raw"), config)))
            .withColumn("inserted", F.when(F.col("reason").isNull(),
                                           F.col("n_elements") - F.size("rejected_pos"))
                        .otherwise(0).cast("int")))


def explode_elements(summarised: DataFrame, outcome: Sequence[str] = ()) -> DataFrame:
    """One row per element of each accepted upload: ``pos`` from 0, the element,
    its ``raw_mvc``, whether it is ``rejected``, and ``seq``, its 1-based rank among
    the upload's stored elements. Rejected uploads have no elements.

    With columns named in ``outcome``, these are kept, and a rejected upload has
    one row, without ``pos``."""
    kept = ("batch_id", "received_at", "n_elements", "scale", "rejected_pos", *outcome)
    explode = F.posexplode_outer if outcome else F.posexplode
    rows = (summarised.select(*kept, explode(F.arrays_zip("elements", "raws")).alias("pos", "_z"))
            .select(*kept, "pos", F.col("_z.elements").alias("element"), F.col("_z.raws").alias("raw_mvc")))
    earlier_rejects = F.size(F.filter("rejected_pos", lambda r: r < F.col("pos")))
    # A plain array_contains would let Spark test each upload's array for null first, by working it out twice.
    rejected = F.coalesce(F.array_contains("rejected_pos", F.col("pos")), F.lit(False))
    return (rows.withColumn("seq", (F.col("pos") + 1 - earlier_rejects).cast("long"))
            .withColumn("rejected", rejected).drop("rejected_pos"))


def resolve_elements(elements: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """All per-element fields: rms, worker_id, type, sent_ts (the time sent
    with the element, if it can be read), ts, timestamp and percent_mvc. Values that several expressions read are columns first, which
    keeps the generated code small. ``rms`` and ``type`` rest on the element alone and are worked out
    beside the explode: with them, the code of the other fields is too long for the JVM to compile."""
    df = elements.withColumns({"rms": first_number(F.col("element"), RMS_KEYS),
                               "type": json_text(inline(field(F.col("element"), "type")))})
    values: dict[str, JsonValue] = {}
    for i, key in enumerate(("worker_id", "timestamp")):
        df, values[key] = probe(df, f"_k{i}", field(F.col("element"), key))
    df, source = probe(df, "_ks", event_source(values["timestamp"], field(F.col("element"), "ts")))
    resolved = (df
                .withColumn("worker_id", resolve_worker(values["worker_id"], config))
                .withColumn("sent_ts", resolve_epoch(source, F.lit(None).cast("timestamp")))
                .withColumn("ts", F.coalesce("sent_ts", epoch_seconds(F.col("received_at")))))
    probes = [c for c in resolved.columns if c.startswith("_k")]
    return (resolved.drop(*probes)
            .withColumn("timestamp", repair_time(F.col("ts"), F.col("received_at"), config))
            .withColumn("percent_mvc", to_percent(F.col("raw_mvc"), F.col("scale"), config)))


def upload_elements(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse, summarise, explode and resolve every accepted upload element."""
    return resolve_elements(explode_elements(with_upload_summary(parse_uploads(uploads), config)), config)


def normalize_readings(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Canonical reading rows of every stored upload element."""
    return (upload_elements(uploads, config).where(~F.col("rejected"))
            .select(*NORMALIZED_COLUMNS))


def upload_records(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """All that ingest needs of uploads, parsed and written once: a row per element
    of an accepted upload, and one with the body of each rejected upload.

    Parsing is most of the work of an ingest. Functions that take uploads into a
    store, quarantine them or tell their outcome take these records in their place.
    """
    if _are_records(uploads):
        return uploads
    summary = with_upload_summary(parse_uploads(uploads), config).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    return materialize(resolve_elements(explode_elements(summary, ("reason", "inserted", "payload")), config).select(
        "batch_id", "received_at", "reason", "inserted", "scale", "payload", "pos", "seq", "rejected",
        "worker_id", "timestamp", "percent_mvc", "ts", "rms", "type"), "records")


def _are_records(uploads: DataFrame) -> bool:
    return {"reason", "seq"} <= set(uploads.columns)


def each_upload(uploads: DataFrame) -> DataFrame:
    """One row per upload, whether ``uploads`` are records or not."""
    return uploads.where(F.coalesce("pos", F.lit(0)) == 0) if _are_records(uploads) else uploads


def stored_elements(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The records of elements that a store takes in."""
    return upload_records(uploads, config).where(F.col("reason").isNull() & ~F.col("rejected"))


def upload_outcomes(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per upload: accepted, reason, inserted and scale."""
    summary = each_upload(uploads) if _are_records(uploads) else with_upload_summary(parse_uploads(uploads), config)
    return (summary
            .select("batch_id", F.col("reason").isNull().alias("accepted"), "reason",
                    "inserted", "scale"))


def quarantine_uploads(uploads: DataFrame) -> DataFrame:
    """Rejected uploads with their reason and the body as received."""
    return ((uploads if _are_records(uploads) else parse_uploads(uploads)).where(F.col("reason").isNotNull())
            .select("batch_id", "received_at", "reason", "payload"))


def validate_readings(strict: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strict single readings: valid iff the measure is a number in [0, percent_max]."""
    v = F.col("percent_mvc")
    valid = v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= config.percent_max)
    return strict.withColumn("valid", F.coalesce(valid, F.lit(False)))


def strict_readings(strict: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outcome of each strict reading: accepted ones are stored unchanged for
    the default worker with type 'mvc'; a missing or empty time means the
    time of receipt."""
    checked = validate_readings(strict, config)
    ok = F.col("valid")
    text = F.when(F.col("timestamp") != "", F.col("timestamp"))
    event_time = F.when(text.isNull(), F.col("received_at")).otherwise(parse_iso_instant(text))
    return checked.select(
        "id", ok.alias("accepted"),
        F.when(ok, F.lit(config.default_worker)).alias("worker_id"),
        F.when(ok, F.col("percent_mvc")).alias("percent_mvc"),
        F.when(ok, text).alias("time_text"),
        F.when(ok, event_time).alias("event_time"),
        F.when(ok, F.lit("mvc")).alias("type"),
        "received_at")


# Reference SQL (DuckDB): strict readings by the allowed range of the measure.
VALIDATE_READINGS_SQL = """
SELECT id, percent_mvc,
       coalesce(percent_mvc IS NOT NULL AND NOT isnan(percent_mvc) AND percent_mvc BETWEEN 0 AND 120, false)
         AS valid
FROM strict_uploads"""
