"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an output folder, which also holds its
checkpoint. Restarting on the same folder resumes without losing or duplicating rows. With `every`,
the query runs at that trigger interval; otherwise it processes the available data and stops. Entry
points that take `(spark, data_dir)` do the latter on the input tables and return the result.
"""
