"""Structured Streaming queries: the continuous reduction and windowed statistics."""
