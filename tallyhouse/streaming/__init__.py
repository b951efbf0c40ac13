"""Structured Streaming implementations of the warehouse jobs."""
