"""Decimal rounding of doubles the way Python's ``round(x, n)`` does it.

Spark's ``round`` rounds half up and ``bround`` rounds half even, but both
work on the decimal text of the double, so ``2.675`` (really
``2.67499999...``) becomes ``2.68``.  Feature values must be rounded from
the exact binary value instead, with ties to even only when the product is
exactly half-way.  ``100 * x`` is computed with its exact rounding error
(Dekker's split), which tells on which side of a tie the true product lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1 for IEEE doubles.
_SPLIT = 134217729.0
# From this magnitude on doubles lie further apart than hundredths, so every
# one is the nearest to its own rounded value.
_LIMIT = 2.0 ** 46


def round_half_even_exact(col: Column | str, digits: int = 2) -> Column:
    """Round a double column to ``digits`` places from its exact value."""
    x = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    y = x * F.lit(scale)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    fl = F.floor(y).cast("double")
    is_tie = (y - fl) == F.lit(0.5)
    rounded = (F.when(is_tie & (err > 0), fl + F.lit(1.0))
               .when(is_tie & (err < 0), fl)
               .otherwise(F.rint(y)))
    passthrough = x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(_LIMIT))
    return F.when(passthrough, x).otherwise(rounded / F.lit(scale))
