"""Structured Streaming forms of the daily counters and the swap tagger."""
