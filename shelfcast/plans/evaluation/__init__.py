"""Forecast evaluation, model selection and run logging."""
