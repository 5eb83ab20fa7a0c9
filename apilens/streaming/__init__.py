"""Structured Streaming sources, replay-safe sinks and jobs built from the batch operators."""
