"""Readers: stored tables, log files chosen by day, the message bus (landed table or Kafka)."""
