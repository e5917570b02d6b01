"""Time-series analysis of sensor values."""
