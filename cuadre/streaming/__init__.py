"""Structured Streaming jobs that keep daily totals current as rows land."""
