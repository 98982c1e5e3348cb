"""Classification, regression, clustering and forecasting models fitted to the catalog."""
