"""Column expressions for whole-peso money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Failures are raised with ``raise_error`` in the task that
meets the bad value, whatever the session's ANSI setting, so a bad cell
stops the job instead of turning into a null or a wrapped number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
# 2**63 as a double: the smallest double above the 64-bit range.
_TWO_63 = 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str, what: str = "value") -> Column:
    """Truncate a double toward zero into a 64-bit integer, failing on NaN,
    infinities and values outside the 64-bit range. Nulls stay null."""
    x = _col(c).cast("double")
    bad = F.isnan(x) | (x >= F.lit(_TWO_63)) | (x < F.lit(-_TWO_63))
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(bad, F.raise_error(F.concat(F.lit(f"{what} cannot become a 64-bit integer: "),
                                          x.cast("string"))))
        .otherwise(x.cast("long"))
    )


def weighted_share(amount: Column | str, weight: Column | str, weight_at_most_one: bool = False) -> Column:
    """Share of an integer amount under a double weight, truncated toward zero.

    The amount is turned into a double before multiplying, as the finance
    office's spreadsheet does, so 1000 x 0.546802357534043 gives 546. When
    every weight is known to lie in [-1, 1] the product cannot leave the
    64-bit range, so the plain truncating cast is exact and keeps the
    generated code small; otherwise the checked cast is used.
    """
    product = _col(amount).cast("double") * _col(weight).cast("double")
    if weight_at_most_one:
        return product.cast("long")
    return strict_long(product, "share")


def weights_at_most_one(weights) -> bool:
    """True when every (account, weight) pair has |weight| <= 1."""
    return all(abs(float(w)) <= 1.0 for _, w in weights)


def negate(c: Column | str) -> Column:
    """Minus a 64-bit amount; negating the smallest 64-bit value fails."""
    x = _col(c).cast("long")
    return F.when(x == F.lit(LONG_MIN), F.raise_error(F.lit("cannot negate the smallest 64-bit amount"))
                  ).otherwise(-x)


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))
