"""Column expressions shared by the counting jobs.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS, SITUATIONS

# Classful network boundaries on the first octet: below 128 the network keeps
# one octet (class A), below 192 two (class B), otherwise three (class C).
CLASS_A_LIMIT = 128
CLASS_B_LIMIT = 192


def classful_network(address: Column) -> Column:
    """Classful network of a dotted address ``a.b.c.d``.

    ``a.0.0.0`` if ``a < 128``, ``a.b.0.0`` if ``a < 192``, else ``a.b.c.0``.
    The first octet is read as an integer for the comparison but every octet
    keeps its text, so ``010.1.2.3`` gives ``010.0.0.0``. A null address gives
    a null network. The address is expected to be four dot-separated digit
    groups; a first octet too long for a 64-bit integer counts as class C.
    """
    first = F.substring_index(address, ".", 1)
    octet = first.try_cast("long")
    return (
        F.when(address.isNull(), F.lit(None).cast("string"))
        .when(octet < CLASS_A_LIMIT, F.concat(first, F.lit(".0.0.0")))
        .when(octet < CLASS_B_LIMIT, F.concat(F.substring_index(address, ".", 2), F.lit(".0.0")))
        .otherwise(F.concat(F.substring_index(address, ".", 3), F.lit(".0")))
    )


def second_of(t: Column) -> Column:
    """Whole second of a time in seconds, truncated toward zero (-1.5 gives -1).

    Null for a time whose second does not fit 64 bits.
    """
    return t.try_cast("long")


def seconds_between(t: Column, start: int, end: int) -> Column:
    """``start <= second_of(t) <= end`` written as bounds on ``t`` itself.

    Bounds on the raw column reach the Parquet scan as pushed filters; the
    exact test on the truncated second is kept as well.
    """
    start, end = int(start), int(end)
    lower = (t >= float(start)) if start >= 1 else (t > float(start - 1))
    upper = (t < float(end + 1)) if end >= 0 else (t <= float(end))
    second = second_of(t)
    return lower & upper & (second >= start) & (second <= end)


def values_text(*dims: str) -> Column:
    """Non-null key columns joined by commas, in catalog order."""
    names = dims or DIMS
    return F.concat_ws(",", *[F.col(d) for d in names])


def second_label(sec: Column) -> Column:
    """Time label of a per-second count: ``T_<sec>``."""
    return F.concat(F.lit("T_"), sec.cast("string"))


def window_label(win_start: Column, win_end: Column) -> Column:
    """Time label of a window count: ``T_<start>_<end>``."""
    return F.concat(F.lit("T_"), win_start.cast("string"), F.lit("_"), win_end.cast("string"))


def render_key(label: Column | None, situation: Column | None = None) -> Column:
    """Export key ``[<time label>,]<situation>,<values…>`` of a count row."""
    parts = [p for p in (label, situation if situation is not None else F.col("situation")) if p is not None]
    return F.concat_ws(",", *parts, *[F.col(d) for d in DIMS])


def situation_columns_map() -> Column:
    """Literal map from situation label to the number of key columns it uses."""
    items = []
    for label, used in SITUATIONS:
        items += [F.lit(label), F.lit(len(used))]
    return F.create_map(*items)
