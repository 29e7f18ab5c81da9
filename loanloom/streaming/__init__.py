"""Structured Streaming jobs for the feeds that arrive between full exports."""
