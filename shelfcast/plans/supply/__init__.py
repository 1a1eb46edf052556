"""Suppliers and delivery planning."""
