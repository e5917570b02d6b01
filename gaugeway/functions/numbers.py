"""Numeric predicates and normalization helpers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) <= sys.float_info.max


def normalize_zero(value_col: str) -> Column:
    """Convert -0.0 to 0.0 in ``value_col`` so that equal values have the same hash."""
    return col(value_col) + 0.0


def lower_hex(binary_col: str) -> Column:
    """Encode ``binary_col`` as a lowercase hex string."""
    return translate(F.hex(binary_col), "ABCDEF", "abcdef")
