"""Readers and sinks: declared-schema reads, period scans and repeatable writes."""
