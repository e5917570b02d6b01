"""DuckDB SQL reference implementations of selected corpus queries, not designed to scale."""
