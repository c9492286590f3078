"""Structured Streaming front ends for the web event jobs."""
