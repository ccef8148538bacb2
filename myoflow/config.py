"""Engine parameters, gathered in one immutable object passed to operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EngineConfig:
    # Resampling grid and forecast shape.
    grid_step_minutes: int = 1
    history_length: int = 60
    forecast_horizon: int = 30
    # Ingest.
    default_worker: str = "user001"
    scale_hint: float | None = None
    heartbeat_type: str = "heartbeat"
    earliest_epoch: float = 946684800.0  # 2000-01-01T00:00:00Z
    latest_epoch: float = 253402300799.0  # 9999-12-31T23:59:59Z
    percent_max: float = 120.0
    # Row limits of the reports.
    status_rows: int = 120
    forecast_rows: int = 240
    min_forecast_rows: int = 15
    # Recent-trend window of the features.
    window_minutes: int = 5
    window_min_rows: int = 5
    fallback_rows: int = 30
    slope_clamp: float = 2.0
    # Minutes ahead at which forecast risk is reported.
    horizons: tuple[int, ...] = (5, 15, 30)

    @property
    def grid_step_micros(self) -> int:
        return self.grid_step_minutes * 60_000_000


DEFAULT_CONFIG = EngineConfig()

# Public risk classes 0, 1, 2: labels (low, medium, high), levels and colours.
RISK_LABELS = ("低度", "中度", "高度")
RISK_LEVELS = (1, 2, 3)
RISK_COLORS = ("#22C55E", "#F59E0B", "#EF4444")
# Receipt colour for a worker with a single reading.
INSUFFICIENT_COLOR = "#95a5a6"

# Status texts of the worker report: no data, insufficient data, ok.
STATUS_NO_DATA = "無資料"
STATUS_INSUFFICIENT = "資料不足"
STATUS_OK = "ok"

# The five model features, in model input order.
FEATURE_COLUMNS = ("current_mvc", "total_change", "change_rate", "avg_mvc", "std_mvc")
