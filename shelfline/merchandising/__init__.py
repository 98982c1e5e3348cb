"""Merchandising analyses that build on the report: promotions, alternatives, benchmarks and taxonomy maintenance.

All of them use only the latest fact row for each product.
"""
