"""Forecasting models for panels of daily time series, and the runs that train, evaluate and persist them."""
