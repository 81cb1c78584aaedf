"""Reading stored count files: lines ``key`` TAB ``weight``.

A key is ``[<time label>,]<situation>,<values…>`` where the time label is
``T_<sec>`` for per-second counts or ``T_<start>_<end>`` for a window, and
totals have none. The weight after the single tab is an optionally signed
decimal integer (zero and negatives allowed); a line without a tab weighs 1.

A line with more than one tab (reason ``tab``) or a weight that is not such
an integer (reason ``weight``) is malformed and set aside. Keys are split on
commas with empty fields dropped; a line whose key has no field left (a blank
line) yields nothing and is not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS, SITUATIONS
from situs.functions.columns import situation_columns_map
from situs.functions.text import drop_first_field, line_fields

WEIGHT_PATTERN = r"\A[+-]?[0-9]+\z"
SECOND_LABEL_PATTERN = r"\AT_-?[0-9]+\z"
WINDOW_LABEL_PATTERN = r"\AT_-?[0-9]+_-?[0-9]+\z"

REASON_TAB = "tab"
REASON_WEIGHT = "weight"
REASON_SITUATION = "situation"


def _parsed(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    tabs = F.size(parts) - 1
    weight_text = F.get(parts, 1)
    weight = F.when(weight_text.rlike(WEIGHT_PATTERN), weight_text.try_cast("long"))
    reason = F.when(tabs > 1, F.lit(REASON_TAB)).when((tabs == 1) & weight.isNull(), F.lit(REASON_WEIGHT))
    return lines.select(
        "*",
        F.get(parts, 0).alias("key"),
        F.when(tabs == 0, F.lit(1).cast("long")).otherwise(weight).alias("cnt"),
        reason.alias("reason"),
    )


def split_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse count lines into ``(keyed, rejected)``.

    ``keyed`` keeps the input columns plus ``key`` (the text before the tab,
    unchanged) and ``cnt``, for every well-formed line with at least one key
    field; ``rejected`` keeps the input columns plus ``reason``.
    """
    parsed = _parsed(lines)
    rejected = parsed.where(F.col("reason").isNotNull()).drop("key", "cnt")
    keyed = parsed.where(F.col("reason").isNull() & (F.size(line_fields(F.col("key"))) > 0)).drop("reason")
    return keyed, rejected


def read_counts(lines: DataFrame) -> DataFrame:
    """``key, cnt`` for every readable, non-blank count line."""
    keyed, _ = split_count_lines(lines)
    return keyed.select("key", "cnt")


def quarantine_count_lines(lines: DataFrame) -> DataFrame:
    """The malformed count lines with their reason."""
    _, rejected = split_count_lines(lines)
    return rejected.select("count_file", "line_no", "line", "reason")


def rollup_keys(keyed: DataFrame) -> DataFrame:
    """Schema-free roll-up: drop each key's first field and sum the weights.

    Nothing checks what the first field was: on per-second or window lines it
    is the time label, on totals lines the situation label, which merges the
    source and target roles of a value. ``keyed`` has ``key, cnt``.
    """
    dropped = keyed.select(drop_first_field(F.col("key")).alias("key"), "cnt").where(F.col("key").isNotNull())
    return dropped.groupBy("key").agg(F.sum("cnt").alias("cnt"))


def _value_for(dim: str, label: Column, values: Column) -> Column:
    expr = None
    for name, used in SITUATIONS:
        if dim in used:
            pick = F.get(values, used.index(dim))
            expr = (expr if expr is not None else F).when(label == name, pick)
    return expr if expr is not None else F.lit(None).cast("string")


def _typed(lines: DataFrame) -> DataFrame:
    """Well-formed count lines as typed rows, with ``fits`` for those that fit the catalog."""
    keyed, _ = split_count_lines(lines)
    fields = line_fields(F.col("key"))
    first = F.get(fields, 0)
    is_second = first.rlike(SECOND_LABEL_PATTERN)
    is_window = first.rlike(WINDOW_LABEL_PATTERN)
    offset = F.when(is_second | is_window, 1).otherwise(0)
    label = F.get(fields, offset)
    values = F.slice(fields, offset + 2, F.greatest(F.size(fields) - offset - 1, F.lit(0)))
    expected = F.element_at(situation_columns_map(), label)
    bounds = F.split(first, "_", -1)
    start = F.get(bounds, 1).try_cast("long")
    end = F.when(is_window, F.get(bounds, 2).try_cast("long")).otherwise(start)
    typed = keyed.select(
        "count_file",
        "line_no",
        "line",
        F.when(is_second, "second").when(is_window, "window").otherwise("total").alias("kind"),
        F.when(is_second | is_window, start).alias("win_start"),
        F.when(is_second | is_window, end).alias("win_end"),
        label.alias("situation"),
        *[_value_for(d, label, values).alias(d) for d in DIMS],
        "cnt",
        expected.alias("_expected"),
        F.size(values).alias("_n"),
    )
    fits = (F.col("_n") == F.col("_expected")) & (
        (F.col("kind") == "total") | (F.col("win_start").isNotNull() & F.col("win_end").isNotNull())
    )
    return typed.withColumn("fits", F.coalesce(fits, F.lit(False))).drop("_expected", "_n")

def import_count_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from count lines that fit the catalog.

    Columns ``count_file, line_no, kind, win_start, win_end, situation,
    DIMS…, cnt``. ``kind`` is ``second`` (``T_<a>``, both bounds ``a``),
    ``window`` (``T_<a>_<b>``) or ``total`` (no label, null bounds). The
    situation label must be in the catalog and be followed by exactly its key
    columns. Malformed lines, blank lines and lines that do not fit give no
    row.
    """
    typed = _typed(lines)
    return typed.where("fits").drop("line", "fits")


def unfit_count_lines(lines: DataFrame) -> DataFrame:
    """Lines that ``import_count_lines`` leaves out, blank ones apart: malformed ones and those that fit no situation."""
    unfit = _typed(lines).where("NOT fits")
    return quarantine_count_lines(lines).unionByName(
        unfit.select("count_file", "line_no", "line", F.lit(REASON_SITUATION).alias("reason"))
    )


def read_count_files(spark, path: str) -> DataFrame:
    """Count text files (a file, folder or glob) as ``count_file, line_no, line``."""
    from situs.sources.alert_log import read_log_files

    return read_log_files(spark, path).withColumnRenamed("log_file", "count_file")
