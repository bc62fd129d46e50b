"""Models trained on the catalogue: predictions, segments, forecasts and anomaly scores."""
