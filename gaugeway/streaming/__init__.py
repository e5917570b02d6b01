"""Structured Streaming jobs for the relay and real-time monitoring."""
