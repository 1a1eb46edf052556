"""Streaming and incrementally updated tables."""
