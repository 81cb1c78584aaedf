"""Reference SQL (DuckDB dialect) for the named jobs in ``queries``.

Each constant states what one job returns, with the same parameters as the
job, written independently of the Spark code: windows come from a range
join against the list of window starts rather than from copying rows, text
is parsed with DuckDB's list functions. The tables are expected as views
named ``alerts``, ``alert_log``, ``second_counts`` and ``count_lines``.
"""

from __future__ import annotations

from situs.functions.catalog import COLUMNS, LABELS, SITUATIONS
from situs.operators.situations_sql import (
    ALERT_KEYS_CTE,
    ALERT_TOTALS_SQL,
    EXPANDED_KEYS_SQL,
    PARTIAL_ALERT_COUNTS_SQL,
    UNIT_COUNTS_SQL,
    _net,
    one_situation_totals_sql,
    selected_counts_sql,
    situation_counts_sql,
)
from situs.plans.queries import (
    ALARM_THRESHOLD,
    HORIZON,
    RANGE_END,
    RANGE_START,
    SELECTED_SITUATIONS,
    TOP_K,
    TOTALS_SITUATION,
    WINDOW_SITUATION,
    WINDOW_WIDTH,
)

W, L = WINDOW_WIDTH, HORIZON
KEY_COLS = "src, dst, src_net, dst_net, alert_class"
VALUES = "concat_ws(',', src, dst, src_net, dst_net, alert_class)"

# --- alerts ------------------------------------------------------------------------------

BUCKET_SECONDS_SQL = "SELECT t, src, dst, alert_class, CAST(trunc(t) AS BIGINT) AS sec FROM alerts"

ENRICH_NETWORKS_SQL = f"SELECT t, src, dst, alert_class, {_net('src')} AS src_net, {_net('dst')} AS dst_net FROM alerts"

FILTER_TIME_RANGE_SQL = f"""
SELECT t, src, dst, alert_class FROM alerts
WHERE CAST(trunc(t) AS BIGINT) BETWEEN {RANGE_START} AND {RANGE_END}
"""

RANGE_COUNTS_SQL = f"""
WITH {ALERT_KEYS_CTE}
SELECT CAST({RANGE_START} AS BIGINT) AS win_start, CAST({RANGE_END} AS BIGINT) AS win_end,
       situation, {KEY_COLS}, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys WHERE sec BETWEEN {RANGE_START} AND {RANGE_END}
GROUP BY situation, {KEY_COLS}
"""

# Sliding windows by a range join of per-second counts with the window starts.
SLIDING_CTE = f"""{ALERT_KEYS_CTE},
per_second AS (
  SELECT sec, situation, {KEY_COLS}, count(*) AS cnt FROM alert_keys GROUP BY ALL
),
starts AS (SELECT range AS s FROM range(0, {L - W + 1})),
sliding AS (
  SELECT CAST(s AS BIGINT) AS win_start, CAST(s + {W - 1} AS BIGINT) AS win_end,
         situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM per_second JOIN starts ON per_second.sec >= starts.s AND per_second.sec <= starts.s + {W - 1}
  GROUP BY ALL
)"""

SLIDING_COUNTS_SQL = f"WITH {SLIDING_CTE} SELECT * FROM sliding"

WINDOW_TOTALS_SQL = f"""
WITH {SLIDING_CTE}
SELECT situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt FROM sliding GROUP BY ALL
"""

WINDOW_ALARMS_SQL = f"WITH {SLIDING_CTE} SELECT * FROM sliding WHERE cnt >= {ALARM_THRESHOLD}"

APPROX_WINDOW_HEAVY_KEYS_SQL = f"""
WITH {SLIDING_CTE}
SELECT win_start, win_end, situation, {KEY_COLS}, CAST(cnt AS DOUBLE) AS est
FROM sliding WHERE cnt >= {ALARM_THRESHOLD}
"""

SITUATION_WINDOW_COUNTS_SQL = f"""
WITH {SLIDING_CTE}
SELECT win_start, win_end, {KEY_COLS}, cnt FROM sliding WHERE situation = '{WINDOW_SITUATION}'
"""

WRITE_WINDOW_COUNTS_SQL = f"""
WITH {SLIDING_CTE}
SELECT 'T_' || win_start || '_' || win_end AS win,
       concat_ws(',', 'T_' || win_start || '_' || win_end, situation, {KEY_COLS}) || chr(9) || cnt AS line
FROM sliding
"""

ROLE_MERGED_TOTALS_SQL = f"""
WITH totals AS ({ALERT_TOTALS_SQL})
SELECT {VALUES} AS key, CAST(sum(cnt) AS BIGINT) AS cnt FROM totals GROUP BY 1
"""

TOP_KEYS_PER_SITUATION_SQL = f"""
WITH totals AS ({ALERT_TOTALS_SQL}),
ranked AS (
  SELECT situation,
         row_number() OVER (PARTITION BY situation ORDER BY cnt DESC, src, dst, src_net, dst_net, alert_class) AS rank,
         {KEY_COLS}, cnt
  FROM totals
)
SELECT situation, CAST(rank AS BIGINT) AS rank, {KEY_COLS}, cnt FROM ranked WHERE rank <= {TOP_K}
"""

SITUATION_PROFILE_SQL = f"""
WITH counts AS ({UNIT_COUNTS_SQL}),
labels AS (SELECT unnest([{", ".join(f"'{label}'" for label in LABELS)}]) AS situation)
SELECT labels.situation, CAST(count(counts.cnt) AS BIGINT) AS keys,
       CAST(coalesce(sum(counts.cnt), 0) AS BIGINT) AS alerts
FROM labels LEFT JOIN counts ON counts.situation = labels.situation
GROUP BY labels.situation
"""

# --- stored per-second counts --------------------------------------------------------------

ROLLUP_COUNTS_SQL = f"""
SELECT situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt FROM second_counts GROUP BY ALL
"""

RENDER_KEYS_SQL = f"""
SELECT concat_ws(',', 'T_' || sec, situation, {KEY_COLS}) AS key, cnt FROM second_counts
"""

SORTED_COUNTS_SQL = f"""
WITH summed AS (
  SELECT concat_ws(',', 'T_' || sec, situation, {KEY_COLS}) AS key, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM second_counts GROUP BY sec, situation, {KEY_COLS}
)
SELECT CAST(row_number() OVER (ORDER BY key) AS BIGINT) AS pos, key, cnt FROM summed
"""

RANGE_TOTALS_STORED_SQL = f"""
SELECT CAST({RANGE_START} AS BIGINT) AS win_start, CAST({RANGE_END} AS BIGINT) AS win_end,
       situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt
FROM second_counts WHERE sec BETWEEN {RANGE_START} AND {RANGE_END}
GROUP BY situation, {KEY_COLS}
"""

SLIDING_FROM_STORED_SQL = f"""
WITH starts AS (SELECT range AS s FROM range(0, {L - W + 1}))
SELECT CAST(s AS BIGINT) AS win_start, CAST(s + {W - 1} AS BIGINT) AS win_end,
       situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt
FROM second_counts JOIN starts ON second_counts.sec >= starts.s AND second_counts.sec <= starts.s + {W - 1}
GROUP BY ALL
"""

REPEATED_RUN_CHECK_SQL = f"""
WITH copies AS (
  SELECT run_id, count(*) AS n FROM second_counts GROUP BY run_id, sec, situation, {KEY_COLS}, cnt
)
SELECT run_id, CAST(sum(n) AS BIGINT) AS rows, CAST(max(n) AS BIGINT) AS copies
FROM copies GROUP BY run_id HAVING max(n) > 1
"""

UPSERT_RUN_TOTALS_SQL = f"""
SELECT situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT DISTINCT * FROM second_counts) GROUP BY ALL
"""

MERGE_SECOND_COUNTS_STORE_SQL = f"""
WITH {ALERT_KEYS_CTE},
stored AS (SELECT sec, situation, {KEY_COLS}, cnt FROM (SELECT DISTINCT * FROM second_counts)),
fresh AS (SELECT sec, situation, {KEY_COLS}, 1 AS cnt FROM alert_keys)
SELECT sec, situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT * FROM stored UNION ALL SELECT * FROM fresh) GROUP BY ALL
"""

WRITE_COUNTS_SQL = f"""
SELECT concat_ws(',', 'T_' || sec, situation, {KEY_COLS}) || chr(9) || cnt AS line FROM second_counts
"""

WRITE_TOTALS_SQL = f"""
SELECT concat_ws(',', situation, {KEY_COLS}) || chr(9) || sum(cnt) AS line
FROM second_counts GROUP BY situation, {KEY_COLS}
"""

# --- raw log lines ---------------------------------------------------------------------------

TIME_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ADDRESS_RE = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"

LOG_CTE = f"""
log_fields AS (
  SELECT log_file, line_no, line, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM alert_log
),
log_checked AS (
  SELECT *, list_filter(list_transform(f, lambda x, i:
           CASE WHEN (i - 1) % 4 = 0 AND NOT coalesce(regexp_full_match(x, '{TIME_RE}')
                     AND isfinite(TRY_CAST(x AS DOUBLE)), false) THEN 1
                WHEN (i - 1) % 4 IN (1, 2) AND NOT regexp_full_match(x, '{ADDRESS_RE}') THEN 2
                ELSE 0 END), lambda c: c > 0)[1] AS problem
  FROM log_fields
),
log_alerts AS (
  SELECT log_file, line_no, CAST((i - 1) // 4 + 1 AS BIGINT) AS alert_no,
         f[i] AS t_text, f[i + 1] AS src, f[i + 2] AS dst, f[i + 3] AS alert_class, problem
  FROM (SELECT *, unnest(range(1, len(f) + 1, 4)) AS i FROM log_checked)
),
alerts AS (
  SELECT TRY_CAST(t_text AS DOUBLE) AS t, src, dst, alert_class FROM log_alerts WHERE problem IS NULL
)"""

READ_ALERTS_SQL = f"WITH {LOG_CTE} SELECT t, src, dst, alert_class FROM alerts"

UNPACK_ALERTS_SQL = f"""
WITH {LOG_CTE}
SELECT log_file, line_no, alert_no, t_text, src, dst, alert_class FROM log_alerts
"""

QUARANTINE_ALERT_LINES_SQL = f"""
WITH {LOG_CTE}
SELECT log_file, line_no, line, CASE problem WHEN 1 THEN 'time' ELSE 'address' END AS reason
FROM log_checked WHERE problem IS NOT NULL
"""

LINE_TRIPLES_SQL = """
WITH f AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM alert_log)
SELECT CASE WHEN len(f) = 1 THEN f[1] ELSE array_to_string(f[2:], ',') END AS key, CAST(count(*) AS BIGINT) AS cnt
FROM f WHERE len(f) > 0 GROUP BY 1
"""

# The log CTE defines a view named ``alerts`` over the parsed lines; the
# situation keys are built on it exactly as for the alert table.
_LOG_KEYS_CTE = LOG_CTE + "," + ALERT_KEYS_CTE

LOG_TO_SECOND_COUNTS_SQL = f"""
WITH {_LOG_KEYS_CTE}
SELECT concat_ws(',', 'T_' || sec, situation, {KEY_COLS}) AS key, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys GROUP BY 1
"""

LOG_SECOND_COUNTS_TYPED_SQL = f"""
WITH {_LOG_KEYS_CTE}
SELECT sec, situation, {KEY_COLS}, CAST(count(*) AS BIGINT) AS cnt FROM alert_keys GROUP BY ALL
"""

LOG_RANGE_COUNTS_SQL = f"""
WITH {_LOG_KEYS_CTE}
SELECT concat_ws(',', 'T_{RANGE_START}_{RANGE_END}', situation, {KEY_COLS}) AS key, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys WHERE sec BETWEEN {RANGE_START} AND {RANGE_END} GROUP BY 1
"""

LOG_TO_WINDOW_COUNTS_SQL = f"""
WITH {_LOG_KEYS_CTE},
per_second AS (SELECT sec, situation, {KEY_COLS}, count(*) AS cnt FROM alert_keys GROUP BY ALL),
starts AS (SELECT range AS s FROM range(0, {L - W + 1}))
SELECT CAST(s AS BIGINT) AS win_start, CAST(s + {W - 1} AS BIGINT) AS win_end,
       concat_ws(',', 'T_' || s || '_' || (s + {W - 1}), situation, {KEY_COLS}) AS key,
       CAST(sum(cnt) AS BIGINT) AS cnt
FROM per_second JOIN starts ON per_second.sec >= starts.s AND per_second.sec <= starts.s + {W - 1}
GROUP BY ALL
"""

# --- stored count lines -------------------------------------------------------------------------

COUNT_LINES_CTE = r"""
count_parts AS (
  SELECT count_file, line_no, line, string_split(line, chr(9)) AS p FROM count_lines
),
count_parsed AS (
  SELECT count_file, line_no, line, p[1] AS key, len(p) - 1 AS tabs,
         CASE WHEN len(p) = 1 THEN CAST(1 AS BIGINT)
              WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS cnt,
         list_filter(string_split(p[1], ','), lambda x: x <> '') AS f
  FROM count_parts
),
count_good AS (
  SELECT * FROM count_parsed WHERE tabs <= 1 AND cnt IS NOT NULL AND len(f) > 0
)"""

READ_COUNTS_SQL = f"WITH {COUNT_LINES_CTE} SELECT key, cnt FROM count_good"

QUARANTINE_COUNT_LINES_SQL = f"""
WITH {COUNT_LINES_CTE}
SELECT count_file, line_no, line, CASE WHEN tabs > 1 THEN 'tab' ELSE 'weight' END AS reason
FROM count_parsed WHERE tabs > 1 OR (tabs = 1 AND cnt IS NULL)
"""

_ROLLED_KEYS = f"""
WITH {COUNT_LINES_CTE}
SELECT CASE WHEN len(f) = 1 THEN f[1] ELSE array_to_string(f[2:], ',') END AS key, CAST(sum(cnt) AS BIGINT) AS cnt
FROM count_good GROUP BY 1
"""
ROLLUP_KEYS_SQL = _ROLLED_KEYS
COUNT_FILES_TO_TOTALS_SQL = _ROLLED_KEYS


def _pick(dim: str) -> str:
    cases = " ".join(
        f"WHEN '{label}' THEN vals[{used.index(dim) + 1}]" for label, used in SITUATIONS if dim in used
    )
    return f"CASE label {cases} END AS {dim}"


_WIDTHS = " ".join(f"WHEN '{label}' THEN {len(used)}" for label, used in SITUATIONS)

IMPORT_CTE = f"""{COUNT_LINES_CTE},
labelled AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], 'T_-?[0-9]+') THEN 'second'
                 WHEN regexp_full_match(f[1], 'T_-?[0-9]+_-?[0-9]+') THEN 'window'
                 ELSE 'total' END AS kind
  FROM count_good
),
split AS (
  SELECT *, CASE WHEN kind = 'total' THEN 0 ELSE 1 END AS off FROM labelled
),
located AS (
  SELECT *, f[off + 1] AS label, f[off + 2:] AS vals,
         CASE WHEN kind = 'total' THEN NULL ELSE string_split(f[1][3:], '_') END AS b
  FROM split
),
imported AS (
  SELECT count_file, line_no, kind,
         TRY_CAST(b[1] AS BIGINT) AS win_start,
         CASE WHEN kind = 'window' THEN TRY_CAST(b[2] AS BIGINT) ELSE TRY_CAST(b[1] AS BIGINT) END AS win_end,
         label AS situation,
         {", ".join(_pick(d) for d in ("src", "dst", "src_net", "dst_net", "alert_class"))},
         cnt,
         CASE label {_WIDTHS} END AS width, len(vals) AS n
  FROM located
),
fitting AS (
  SELECT * FROM imported
  WHERE width IS NOT NULL AND n = width AND (kind = 'total' OR (win_start IS NOT NULL AND win_end IS NOT NULL))
)"""

IMPORT_COUNT_LINES_SQL = f"""
WITH {IMPORT_CTE}
SELECT count_file, line_no, kind, win_start, win_end, situation, {KEY_COLS}, cnt FROM fitting
"""

UNIT_LINE_TOTALS_SQL = f"""
WITH {IMPORT_CTE}
SELECT situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt FROM fitting WHERE kind = 'second' GROUP BY ALL
"""

MERGE_COUNTS_SQL = f"""
WITH {IMPORT_CTE}
SELECT situation, {KEY_COLS}, CAST(sum(cnt) AS BIGINT) AS cnt FROM (
  SELECT situation, {KEY_COLS}, cnt FROM second_counts
  UNION ALL SELECT situation, {KEY_COLS}, cnt FROM fitting
) GROUP BY ALL
"""

# --- situations -----------------------------------------------------------------------------

SITUATION_COUNTS_SQL = {label: situation_counts_sql(label, COLUMNS[label]) for label in LABELS}
SELECTED_SITUATION_COUNTS_SQL = selected_counts_sql(SELECTED_SITUATIONS)
SITUATION_TOTALS_SQL = one_situation_totals_sql(TOTALS_SITUATION)

__all__ = [
    "ALERT_TOTALS_SQL",
    "EXPANDED_KEYS_SQL",
    "PARTIAL_ALERT_COUNTS_SQL",
    "UNIT_COUNTS_SQL",
]
