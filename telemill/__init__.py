"""Application telemetry on Spark: errors, crashes, latency, metrics, traces and changes."""

from telemill.session import configure, create_session

__all__ = ["configure", "create_session"]
__version__ = "0.1.0"
