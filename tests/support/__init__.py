"""Test data and comparison helpers."""
