"""Fixed-decimal display text for report columns.

Formatting rounds half away from zero on the decimal value (0.25 gives
0.3), prints infinities as ``Infinity``/``-Infinity`` and keeps NULL as
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(x: ColumnOrName, decimals: int = 3, signed: bool = False, suffix: str = "") -> Column:
    """``x`` with exactly ``decimals`` decimals, an optional sign and suffix."""
    x = _col(x)
    sign = "+" if signed else ""
    return F.when(x.isNotNull(), F.format_string(f"%{sign}.{decimals}f{suffix.replace('%', '%%')}", x))
