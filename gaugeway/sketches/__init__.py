"""Approximate analytics using compact, mergeable sketches."""
