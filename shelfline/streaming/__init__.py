"""Streaming jobs that keep tables up to date as listings, deliveries and snapshots arrive.

Late data is always accepted, so there are no watermarks, and results are independent of arrival order
and batch size. A job restarted with the same output folder resumes from its checkpoint.
"""
