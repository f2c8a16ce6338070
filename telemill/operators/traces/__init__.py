"""Operators for spans, traces and service dependencies."""
