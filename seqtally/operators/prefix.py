"""Running totals along an ordered key without a single-task window.

A window partitioned only by file would put a whole genome into one task.
Instead, rows are grouped into fixed ranges of the ordering column
(``order // fan_out``); each range gets its own window, and the per-range
totals get a second, far smaller window per file.  With a fan-out of 4096,
a file of ten billion rows needs only about 600 rows in its per-file window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 4096

_AGGS = {"sum": F.sum, "max": F.max}


def idiv(c: Column, n: int) -> Column:
    """Exact floor division of a non-negative integer column by a positive constant."""
    if n & (n - 1) == 0:
        return F.shiftright(c.cast("long"), n.bit_length() - 1)
    return F.floor(c.cast("double") / n).cast("long")


def _combine(how: str, outer: Column, inner: Column) -> Column:
    if how == "sum":
        return F.coalesce(outer, F.lit(0)) + F.coalesce(inner, F.lit(0))
    return F.greatest(outer, inner)


def exclusive_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, tuple[str, str]],
    fan_out: int | None = None,
) -> DataFrame:
    """Add, for each output name, the sum or max of a column over all earlier rows.

    ``df`` has one row per (keys, order); ``values`` maps an output column to
    ``(input column, "sum" | "max")``.  "Earlier" means a smaller ``order``
    within the same keys.  Sums of no rows are 0, maxima of no rows NULL.
    """
    fan_out = fan_out or FAN_OUT
    grp = "_prefix_grp"
    staged = df.withColumn(grp, idiv(F.col(order), fan_out))
    inner_w = Window.partitionBy(*keys, grp).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = staged.select(
        "*", *[_AGGS[how](F.col(src)).over(inner_w).alias(f"_in_{out}") for out, (src, how) in values.items()]
    )
    totals = staged.groupBy(*keys, grp).agg(
        *[_AGGS[how](F.col(src)).alias(f"_tot_{out}") for out, (src, how) in values.items()]
    )
    outer_w = Window.partitionBy(*keys).orderBy(grp).rowsBetween(Window.unboundedPreceding, -1)
    outer = totals.select(
        *keys,
        grp,
        *[_AGGS[how](F.col(f"_tot_{out}")).over(outer_w).alias(f"_out_{out}") for out, (src, how) in values.items()],
    )
    joined = inner.join(outer, [*keys, grp], "left")
    result = joined.select(
        *df.columns,
        *[_combine(how, F.col(f"_out_{out}"), F.col(f"_in_{out}")).alias(out) for out, (src, how) in values.items()],
    )
    return result
