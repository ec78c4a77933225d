"""Structured Streaming versions of the loaders and landing reports."""
