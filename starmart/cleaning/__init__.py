"""Data cleaning jobs for each department.

Each ``tidy_`` function transforms raw DataFrames into cleaned ones. The matching ``clean_``
function runs the full job: it reads a directory of exports and writes the table, files and reports.
"""
