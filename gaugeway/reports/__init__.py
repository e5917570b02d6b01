"""Operational reports on the relay: load, losses, payload quality, audience and latency."""
