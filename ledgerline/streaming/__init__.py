"""Structured Streaming jobs: running expense totals and intercompany intake."""
