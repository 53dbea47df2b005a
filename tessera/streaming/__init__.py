"""Structured Streaming jobs over the topic, the request log and the landing zone."""
