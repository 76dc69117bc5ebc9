"""Readers: broker topics (batch and stream), the reading lake and catalog tables."""
