"""Structured Streaming jobs. Each is safe to stop at any time and never drops late data."""
