"""Structured Streaming jobs: continuous ingest and continuously scored risk."""

from myoflow.streaming.ingest_stream import start_ingest_stream
from myoflow.streaming.risk_stream import latest_risk, start_risk_stream

__all__ = ["start_ingest_stream", "start_risk_stream", "latest_risk"]
