"""Data quality checks for the listing feed, the text exports and the star schema."""
