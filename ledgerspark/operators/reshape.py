"""Wide-to-long reshaping of the cost sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerspark.operators.columns import quoted, require_columns


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name_col: str = "concept",
    value_col: str = "value",
) -> DataFrame:
    """One ``(ids..., name_col, value_col)`` row per input row and measure.

    Null cells give rows with a null value. Measures that are all integers
    keep their exact type; a mix of integer and fractional measures becomes
    double, and text mixed with numbers is an error. Spark plans this as one
    ``Expand`` inside the scan's code-generated stage: no shuffle.
    """
    require_columns(df, list(ids) + list(measures), "cost sheet column")
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds = {type(types[m]) for m in measures}
    if any(not isinstance(types[m], T.NumericType) for m in measures):
        raise TypeError("measures must be numeric: "
                        + ", ".join(m for m in measures if not isinstance(types[m], T.NumericType)))
    integral = all(isinstance(types[m], T.IntegralType) for m in measures)
    target = "long" if integral else "double"
    src = df.select(*[quoted(i) for i in ids],
                    *[quoted(m).cast(target).alias(m) if len(kinds) > 1 else quoted(m) for m in measures])
    return src.unpivot([quoted(i) for i in ids], [quoted(m) for m in measures], name_col, value_col)
