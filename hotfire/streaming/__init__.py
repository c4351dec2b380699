"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Packets can be duplicated or arrive hours late, and every reading must still be counted exactly once. A watermark
would drop late data, so the jobs keep compact state per run segment instead: about one bit per reading.
"""
