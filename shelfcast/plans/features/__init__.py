"""Feature tables for modelling."""
