"""Encoders fitted on training rows and applied to all rows."""
