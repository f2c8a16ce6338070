"""Brute-force reference implementations of the jobs in plain Python, sharing no code with the library.

A function with the same name as an entry point takes the input tables and yields that entry point's expected rows.
"""
