"""Let-binding for column expressions, to avoid repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Otherwise the optimizer may inline the expression into a lambda, where it is evaluated once per element.
    """
    return transform(array(value), lambda x: func(x))[0]
