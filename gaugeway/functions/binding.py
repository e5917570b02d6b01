"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    A named column does not guarantee this: Spark may inline it into an array function's lambda and
    re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
