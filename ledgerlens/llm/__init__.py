"""Operators that prepare text, web archives and vectors for training language models."""
