"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    An intermediate column is not enough: Spark may inline it into a higher-order array function,
    where it is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
