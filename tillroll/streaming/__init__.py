"""Structured Streaming jobs over landed sales and weather responses."""
