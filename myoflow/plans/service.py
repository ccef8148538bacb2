"""The whole service over one store: uploads, strict readings and deletes go in, status requests are answered.

Everything that arrives has a place in one order: by time, uploads before strict
readings, deletes and requests of the same time. A delete ends an era of its worker:
requests see only rows of the era they fall in. So answers are worked out for all
requests together, each as of its moment, and the store keeps the last era only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions import parse_iso_instant, resolve_requested_id
from myoflow.model.risk_model import Scorer
from myoflow.operators.history import exclude_heartbeats, latest_n, worker_history
from myoflow.operators.ingest import each_upload, stored_elements, strict_readings
from myoflow.operators.risk import decode_risk
from myoflow.operators.sequence_ids import running_offsets
from myoflow.plans.asof import ORDER, states_at
from myoflow.plans.ingest import id_floor, iso_text, requests_of
from myoflow.plans.reports import status_columns
from myoflow.session import materialize
from myoflow.sources.store import CLEAR, STRICT, UPLOAD, ReadingsStore

REQUEST = 3
# Before all arrivals: rows stored already, and before them the start of each worker's first era.
_STORED, _START = -1, -2
_HOUR = 3_600_000_000


def _arrival(df: DataFrame, time: str, kind: int, number: str, pos: str | None = None) -> DataFrame:
    return df.withColumns({"at": F.unix_micros(time), "kind": F.lit(kind), "number": F.col(number).cast("long"),
                           "pos": F.col(pos).cast("int") if pos else F.lit(None).cast("int")})


def arrivals(uploads: DataFrame, strict: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows that uploads and strict readings add to the store, with their places in the order of arrival.

    They are written once, so that later filters on them don't repeat the parsing."""
    elements = stored_elements(uploads, config)
    columns = ["worker_id", "timestamp", "percent_mvc", "ts", "rms", "type", *ORDER]
    sent = _arrival(elements, "received_at", UPLOAD, "batch_id", "pos").withColumn("timestamp", iso_text(F.col("timestamp")))
    single = _arrival(strict_readings(strict, config).where("accepted"), "received_at", STRICT, "id").withColumn(
        "timestamp", F.coalesce("time_text", iso_text(F.col("received_at"))))
    rows = sent.select(*columns).unionByName(single.select(*[c for c in columns if c not in ("ts", "rms")]), allowMissingColumns=True)
    return materialize(rows, "arrivals")


def eras(clears: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """(worker_id, era, since, until) for workers with delete requests; the last era has no end."""
    asked = _arrival(clears.withColumn("worker_id", resolve_requested_id(F.col("worker_id"), config.default_worker)),
                     "requested_at", CLEAR, "request_id").select("worker_id", "at", "kind", "number")
    first = asked.select("worker_id").distinct().withColumns(
        {"at": F.lit(_START).cast("long"), "kind": F.lit(CLEAR), "number": F.lit(0).cast("long")})
    order = Window.partitionBy("worker_id").orderBy("since")
    return (asked.unionByName(first).select("worker_id", F.struct("at", "kind", "number").alias("since"))
            .withColumns({"era": F.row_number().over(order) - 1, "until": F.lead("since").over(order)}))


def _with_era(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the era an event falls in, and ``gone``: whether a later delete removes it."""
    at = F.struct(*[events[c] for c in ("at", "kind", "number")])
    inside = (events["worker_id"] == spans["worker_id"]) & (at >= spans["since"]) & (spans["until"].isNull() | (at < spans["until"]))
    return events.join(spans, inside, "left").select(events["*"], F.coalesce(spans["era"], F.lit(0)).alias("era"), spans["until"].isNotNull().alias("gone"))


def answer_status_requests(requests: DataFrame, stored: DataFrame, arrived: DataFrame, clears: DataFrame, scorer: Scorer,
                           config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The status of each request's worker as it stood at that moment.

    ``stored`` are the readings before anything arrived and ``arrived`` the rows
    from :func:`arrivals`. Of the stored rows, each worker's newest ones are all
    that any answer can rest on, as a delete removes them together.
    """
    known = latest_n(worker_history(stored, config, extra=("rms",)), config.status_rows).select(
        "worker_id", "event_time", "percent_mvc", "rms", F.lit(_STORED).cast("long").alias("at"), F.lit(UPLOAD).alias("kind"),
        F.col("id").alias("number"), F.lit(None).cast("int").alias("pos"))
    added = (exclude_heartbeats(arrived, config).withColumn("event_time", parse_iso_instant(F.col("timestamp")))
             .where("event_time is not null and percent_mvc is not null"))
    asked = _arrival(requests.withColumn("worker_id", resolve_requested_id(F.col("worker_id"), config.default_worker)),
                     "requested_at", REQUEST, "request_id").select("worker_id", *ORDER, F.col("request_id").alias("mark"))
    spans = eras(clears, config)
    rows = _with_era(known.unionByName(added.select(*known.columns)), spans)
    states = states_at(rows, _with_era(asked, spans), _HOUR, ("worker_id", "era"), config)
    scored = decode_risk(scorer(states.where("n_rows >= 2"))).select(
        "mark", "total_change", "change_rate", "risk_class", "risk_label", "risk_level", "risk_color", "prob_low", "prob_medium", "prob_high")
    seen = states.select("mark", "n_rows", "last_timestamp", "last_percent_mvc", F.nanvl("last_rms", F.lit(None).cast("double")).alias("last_rms"))
    return (asked.select(F.col("mark"), "worker_id").join(seen, "mark").join(scored, "mark", "left")
            .select(F.col("mark").alias("request_id"), "total_change", "change_rate", *status_columns())
            .select("request_id", "worker_id", "status", "total_change", "change_rate", "risk_label", "risk_level", "risk_color",
                    "prob_low", "prob_medium", "prob_high", "last_timestamp", "last_percent_mvc", "last_rms"))


def take_in(store: ReadingsStore, uploads: DataFrame, strict: DataFrame, clears: DataFrame, config: EngineConfig = DEFAULT_CONFIG,
            initial: DataFrame | None = None, arrived: DataFrame | None = None) -> None:
    """Bring the store up to date with all uploads, strict readings and deletes it has not taken in yet.

    Rows get ids in the order of arrival. One commit holds the new rows, the
    removal of deleted workers and the note of what was taken in, so that a run
    that breaks off changes nothing and a rerun adds nothing. A store that doesn't
    exist yet starts with the ``initial`` readings in that same commit. ``arrived``
    are the rows from :func:`arrivals`, where they have been worked out already.
    """
    taken = store.taken()
    fresh = lambda df, kind, number: df.join(taken.where(F.col("kind") == kind).select(F.col("number").alias(number)), number, "left_anti")
    uploads, strict, clears = fresh(uploads, UPLOAD, "batch_id"), fresh(strict, STRICT, "id"), fresh(clears, CLEAR, "request_id")
    requests = materialize(requests_of(each_upload(uploads), UPLOAD, "batch_id").unionByName(requests_of(strict, STRICT, "id"))
                           .unionByName(requests_of(clears, CLEAR, "request_id")), "requests")
    if requests.isEmpty():
        store.create_if_absent(initial)
        return
    spans = eras(clears, config)
    new = arrivals(uploads, strict, config) if arrived is None else arrived.join(taken, ["kind", "number"], "left_anti")
    lasting = _with_era(new, spans).where("not gone").withColumn("one", F.lit(1))
    floor = id_floor((store.read() if initial is None or store.exists() else initial).select("id"))
    rows = running_offsets(lasting, ORDER, "one").withColumns({"id": F.lit(floor) + F.col("offset") + 1, "batch_id": F.col("number")})
    if requests.where(F.col("kind") == CLEAR).isEmpty():
        store.append(rows, requests, initial)
    else:
        store.delete_workers(spans, rows, requests, initial)
