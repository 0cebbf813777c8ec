"""Let-binding for column expressions, to avoid repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if it is referenced repeatedly."""
    return transform(array(expr), func)[0]
