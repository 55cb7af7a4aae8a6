"""An order-preserving, data-independent logarithmic grid for binning any finite number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log2, shiftright, signum

# The finest grid has 2 ** FINEST_BITS cells between x and 2x.
FINEST_BITS = 40

# Bias that makes log2(abs(x)) positive for every nonzero double.
_EXPONENT_OFFSET = 1100


def finest_cell(value: Column) -> Column:
    """Return the cell index of `value` on the finest grid. Right-shift it to get the index on a coarser grid."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * 2.0**FINEST_BITS)
    return coalesce(signum(value).cast("long") * magnitude, lit(0))


def grid_cell(value: Column, bits: int) -> Column:
    """Return the cell index of `value` on the grid with 2 ** bits cells between x and 2x."""
    return shiftright(finest_cell(value), FINEST_BITS - bits)
