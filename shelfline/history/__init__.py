"""Trend analysis over the archived snapshots.

Window functions in this package are partitioned by product or by main category. Each partition has at most
one row per run date, so partition size does not grow with the catalog.
"""
