"""Voltage regression: feature preparation inside the saved pipeline, a
partitioning-independent split, least-squares fitting, metrics per split,
model storage with a run record, and scoring in batch and on streams."""
