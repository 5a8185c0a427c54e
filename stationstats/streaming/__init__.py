"""Structured Streaming jobs that keep summaries, stats and reports current as data arrives."""
