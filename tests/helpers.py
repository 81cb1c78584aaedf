"""Small helpers shared by the tests."""

from __future__ import annotations

import pandas as pd

from situs.functions.catalog import DIMS

ALERT_SCHEMA = "t double, src string, dst string, alert_class string"


def alerts_df(spark, rows):
    return spark.createDataFrame(rows, ALERT_SCHEMA)


def lines_df(spark, lines, name="f.log"):
    return spark.createDataFrame(
        [(name, i + 1, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string"
    )


def count_lines_df(spark, lines, name="run/part-0"):
    return spark.createDataFrame(
        [(name, i + 1, line) for i, line in enumerate(lines)], "count_file string, line_no long, line string"
    )


def normalized(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for c in frame.columns:
        if frame[c].dtype.kind == "f":
            s = frame[c].dropna()
            if len(s) and (s == s.round()).all() and s.abs().max() < 2**53:
                frame[c] = frame[c].astype("Int64")
            else:
                frame[c] = frame[c].round(6)
    frame = frame.astype(object).where(frame.notna(), "<null>").astype(str)
    return frame.sort_values(list(frame.columns)).reset_index(drop=True)


def same_rows(left: pd.DataFrame, right: pd.DataFrame) -> bool:
    if list(left.columns) != list(right.columns) or len(left) != len(right):
        return False
    return bool((normalized(left).values == normalized(right).values).all())


def key_counts(df) -> dict:
    """``{(situation, values…): cnt}`` from a count DataFrame with optional time columns."""
    out = {}
    for row in df.collect():
        d = row.asDict()
        time = tuple(d[c] for c in ("sec", "win_start") if c in d)
        out[time + (d["situation"], *(d[c] for c in DIMS))] = d["cnt"]
    return out


def rows_shuffled(df) -> int:
    """Rows that the exchanges of a table write when it is computed."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "Exchange":
            total += plan.metrics().get("shuffleRecordsWritten").get().value()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif "QueryStage" in name:
            plans.append(plan.plan())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total
