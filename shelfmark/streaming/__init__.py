"""Structured Streaming jobs: live dashboards over an appended fact, and the digital
export files loaded as they arrive."""
