"""Merchandising report and dashboard metrics, computed over all rows of the fact table."""
