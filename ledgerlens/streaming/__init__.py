"""Structured Streaming jobs over landed files: ingest, alerts, running counts, windows, features."""
