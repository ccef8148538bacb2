"""Risk along each worker's history: at the end of every hour, and the spells in which it stood at high.

Each row's features rest on the newest ``status_rows`` rows up to it. Histories are
cut into blocks of consecutive rows that repeat the rows before them, so the work
is the same for all blocks and no task holds a whole worker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, FEATURE_COLUMNS, EngineConfig
from myoflow.functions.times import utc_start
from myoflow.operators.history import HISTORY_SQL, worker_history
from myoflow.operators.positions import BLOCK_ROWS, dealt_out, in_blocks, with_places
from myoflow.operators.risk import HIGH, rule_class, rule_classes
from myoflow.operators.trailing import features_along, micros_of

_FEATURES = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
_SPELL = ("worker_id string, start_id long, start_time timestamp, end_time timestamp, first long, last long, max_drop double,"
          " n_rows long, at_edge boolean")


def history_blocks(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG, block_rows: int = BLOCK_ROWS,
                   before: int | None = None, minutes: int = 60) -> GroupedData:
    """Each worker's history in time order, cut into blocks that repeat the ``before``
    rows before them, by default those that features need. Many blocks make a group.
    ``start`` is where the stretch of ``minutes`` begins that a row lies in."""
    timed = worker_history(readings, config).withColumn("start", utc_start(F.col("event_time"), minutes))
    placed = with_places(timed, "start", ["event_time", "id"])
    return dealt_out(in_blocks(placed, config.status_rows - 1 if before is None else before, block_rows), ["worker_id", "block"], readings.count())


class Blocks:
    """Blocks in order. ``at`` are the rows that are a block's own, not repeated from
    the one before, and the worker's second or later; ``number`` is the block of
    each of them and ``first`` the row at which that begins."""

    def __init__(self, frame: pd.DataFrame, block_rows: int, only_ends: bool = False):
        worker = pd.factorize(frame["worker_id"])[0]
        order = np.lexsort([frame["place"], frame["block"], worker])
        self.rows, worker = frame.iloc[order].reset_index(drop=True), worker[order]
        place, block = self.rows["place"].to_numpy(), self.rows["block"].to_numpy()
        begins = np.concatenate([[True], (worker[1:] != worker[:-1]) | (block[1:] != block[:-1])])
        own = ((place - 1) // block_rows == block) & (place >= 2)
        if only_ends:
            own &= place == self.rows["chunk_end"].to_numpy()
        self.at = np.flatnonzero(own)
        self.number = np.cumsum(begins)[self.at]
        self.first = np.flatnonzero(begins)[self.number - 1]

    def features(self, config: EngineConfig) -> pd.DataFrame:
        return features_along(self.rows["percent_mvc"].to_numpy(), micros_of(self.rows["event_time"]), self.at, self.first, config)


def risk_at_ends(readings: DataFrame, minutes: int, config: EngineConfig = DEFAULT_CONFIG, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per worker and stretch of ``minutes`` with readings: its end ``until``, and features and rule
    class over the newest ``status_rows`` rows before that (late rows count at their own time)."""
    def ends(frame: pd.DataFrame) -> pd.DataFrame:
        blocks = Blocks(frame, block_rows, only_ends=True)
        return blocks.rows.loc[blocks.at, ["worker_id", "start"]].reset_index(drop=True).join(blocks.features(config))

    found = history_blocks(readings, config, block_rows, minutes=minutes).applyInPandas(ends, f"worker_id string, start timestamp, {_FEATURES}")
    return found.select("worker_id", (F.col("start") + F.make_dt_interval(mins=F.lit(minutes))).alias("until"), *FEATURE_COLUMNS,
                        rule_class().alias("risk_class"))


def risk_asof_timeline(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Features and rule class of each worker as they stood at the end of every hour with readings."""
    return risk_at_ends(readings, 60, config, block_rows).withColumnRenamed("until", "hour_end")


def high_risk_spells(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every longest run of a worker's readings at which the rule said high.

    ``max_drop`` is the largest drop from the peak in it, and ``ongoing`` says
    whether it holds the worker's newest reading. Gaps in time don't end a spell.
    """
    def runs(frame: pd.DataFrame) -> pd.DataFrame:
        blocks = Blocks(frame, block_rows)
        features = blocks.features(config)
        drop = features["total_change"].to_numpy()
        high = rule_classes(drop, features["change_rate"]) == HIGH
        begins = np.diff(blocks.number, prepend=0) > 0
        ends = np.append(begins[1:], True)[:len(begins)]
        start = np.flatnonzero(high & (begins | ~np.append(False, high[:-1])[:len(high)]))
        end = np.flatnonzero(high & (ends | ~np.append(high[1:], False)[:len(high)]))
        first, last = blocks.rows.loc[blocks.at[start]], blocks.rows.loc[blocks.at[end]]
        # Between the starts of two runs, all rows outside the first one count as no drop.
        return pd.DataFrame({
            "worker_id": first["worker_id"].to_numpy(), "start_id": first["id"].to_numpy(), "start_time": first["event_time"].to_numpy(),
            "end_time": last["event_time"].to_numpy(), "first": first["place"].to_numpy(), "last": last["place"].to_numpy(),
            "max_drop": np.maximum.reduceat(np.where(high, drop, 0.0), start) if len(start) else [],
            "n_rows": first["n_rows"].to_numpy(), "at_edge": begins[start] | ends[end]})

    found = history_blocks(readings, config, block_rows).applyInPandas(runs, _SPELL)
    # Runs at the edges of blocks, two for each block at most, may go on in the next one.
    order = Window.partitionBy("worker_id", "at_edge").orderBy("first")
    goes_on = F.col("at_edge") & F.col("first").eqNullSafe(F.lag("last").over(order) + 1)
    begun = F.last(F.when(~goes_on, F.col("start_id")), ignorenulls=True).over(order)
    edges = found.where("at_edge").withColumn("spell", begun)
    joined = edges.groupBy("worker_id", F.col("spell").alias("start_id")).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.max("max_drop").alias("max_drop"), F.max("n_rows").alias("n_rows"))
    return found.where("not at_edge").drop("at_edge").unionByName(joined).select(
        "start_id", "worker_id", "start_time", "end_time", (F.col("last") - F.col("first") + 1).alias("readings"), "max_drop",
        (F.col("last") == F.col("n_rows")).alias("ongoing"))


# Reference SQL (DuckDB). A class is high by the drop alone, as the slope is clamped.
HIGH_RISK_SPELLS_SQL = "WITH " + HISTORY_SQL + """,
dropped AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY worker_id) AS n,
         max(percent_mvc) OVER (PARTITION BY worker_id ORDER BY t, id ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) - percent_mvc AS total_change
  FROM history WINDOW w AS (PARTITION BY worker_id ORDER BY t, id)
), high AS (
  SELECT *, place - row_number() OVER (PARTITION BY worker_id ORDER BY place) AS spell FROM dropped WHERE total_change >= 40 AND place >= 2
)
SELECT arg_min(id, place) AS start_id, worker_id, min(t) AT TIME ZONE 'UTC' AS start_time, max(t) AT TIME ZONE 'UTC' AS end_time,
       count(*) AS readings, max(total_change) AS max_drop, max(place) = any_value(n) AS ongoing
FROM high GROUP BY worker_id, spell"""
