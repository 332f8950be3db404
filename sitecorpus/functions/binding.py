"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, with ``value`` planned and evaluated once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)
