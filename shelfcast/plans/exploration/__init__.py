"""Data profiling, outlier detection, correlations and time-series diagnostics."""
