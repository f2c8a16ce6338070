"""Readers for raw telemetry, and writers for the tables and JSON batches that jobs produce."""
