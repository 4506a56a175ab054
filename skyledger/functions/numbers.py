"""Checks and guards for numeric columns, which in this feed may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, when

from skyledger.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``. Returns ``low`` for null."""
    return least(greatest(as_column(value), lit(low)), lit(high))
