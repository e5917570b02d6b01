"""Column expressions for topics, timestamps, JSON and protobuf."""
