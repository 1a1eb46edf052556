"""Model training and forecasting."""
