"""Structured Streaming jobs. Each ``start_*`` function returns the running
``StreamingQuery`` (never blocks) and needs its own checkpoint folder."""
