"""Product-catalog analytics on Spark: from scraped listings to a star schema and its reports."""

__version__ = "0.1.0"
