"""Models trained on readings, inspections, logs and rejected payloads."""
