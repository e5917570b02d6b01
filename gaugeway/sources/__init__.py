"""Schemas, readers and writers for logs, tables and data exchange files."""
