"""Transformations from raw recordings to one row per run: cleaning, pulses, metrics and run-level features."""
