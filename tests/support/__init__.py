"""Shared test utilities: synthetic tables, row-by-row reference implementations and assertions."""
