"""Structured Streaming jobs that incrementally update stored tables and handle out-of-order data."""
