"""Prepare text corpora for training language models.

All operators follow the same conventions. Column names are passed as parameters. Operators that add
columns preserve the input columns, overwriting any with the same name as an output column.
Operators that return a new table ignore extra columns. Empty input produces an empty result with
the usual schema. ``gaugeway.llm.queries`` applies the operators to the tables in a data directory.
"""
