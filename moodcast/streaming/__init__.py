"""Structured Streaming jobs over the post topic, the store and the price feeds."""
