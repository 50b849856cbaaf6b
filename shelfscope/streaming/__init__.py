"""Structured Streaming jobs over arriving product-detail responses."""
