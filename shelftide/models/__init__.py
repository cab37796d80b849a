"""MLlib models for the catalog and price history. Each is trained on historical data only."""
