"""I/O for table definitions, job outputs and saved models."""
