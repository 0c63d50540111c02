"""Streaming jobs over arriving reports."""
