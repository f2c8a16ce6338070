"""Operators for report files that apps write to disk: stored events and raw crash reports."""
