"""Readers for the archive, deliveries and the live feed, and writers for job outputs."""
