"""Batch jobs and reports, organized by subject area.

Each module defines DataFrame transformations, followed by entry points that take `(spark, data_dir)`.
Entry points that write tables also take `out_dir`. A `.sql` file next to a module is an independent
DuckDB reference query for the entry point of the same name; the tests compare their results.
"""
