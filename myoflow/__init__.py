"""Spark-native analytics for wearable muscle-sensor data.

Readings are percent of maximum voluntary contraction (%MVC) per worker. The
package turns raw JSON uploads into canonical readings, derives fatigue
features for every worker at once, classifies fatigue risk, resamples and
forecasts each series, and keeps risk current from a stream. Every operator is
a ``DataFrame -> DataFrame`` function keyed by ``worker_id``.
"""

from myoflow.config import EngineConfig, DEFAULT_CONFIG

__all__ = ["EngineConfig", "DEFAULT_CONFIG"]
