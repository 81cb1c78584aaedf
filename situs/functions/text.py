"""Column expressions for comma-separated text keys and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_fields(line: Column) -> Column:
    """The non-empty comma-separated fields of a line (``a,,b`` gives ``[a, b]``)."""
    return F.array_remove(F.split(line, ",", -1), "")


def drop_first_field(key: Column) -> Column:
    """A key without its first non-empty field; a one-field key stays whole.

    Null when the key has no field at all.
    """
    fields = line_fields(key)
    n = F.size(fields)
    return F.when(n == 1, F.get(fields, 0)).when(n > 1, F.array_join(F.slice(fields, 2, n - 1), ","))
