"""Readers and writers: landed transactions, saved reports, models and the typed table."""
