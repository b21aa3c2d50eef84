"""Structured Streaming jobs over landing pledges and quotes."""
