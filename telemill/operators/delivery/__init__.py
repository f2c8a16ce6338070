"""Telemetry delivery from sender to collector: attempts, request bodies and delays."""
