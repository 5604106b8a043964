"""Structured Streaming entry points that process all available deliveries and then stop."""
