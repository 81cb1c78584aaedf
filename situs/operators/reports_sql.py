"""Reference SQL (DuckDB dialect) for the analysts' reports, with the parameters of the named jobs.

Written apart from the Spark code: windows come from a range join, and alarms
that count the same alerts are found by comparing lists of alert numbers.
"""

from __future__ import annotations

from situs.operators.situations_sql import ALERT_KEYS_CTE, _net
from situs.plans.queries import ALARM_THRESHOLD, SCAN_TARGETS, TOP_SOURCES, TURN_SECONDS, WINDOW_WIDTH
from situs.plans.queries_sql import KEY_COLS, SLIDING_CTE

NETWORK_PAIR_MATRIX_SQL = f"""
SELECT {_net('src')} AS src_net, {_net('dst')} AS dst_net, count(*) AS cnt
FROM alerts WHERE src IS NOT NULL AND dst IS NOT NULL AND alert_class IS NOT NULL GROUP BY 1, 2
"""

TOP_SOURCES_PER_WINDOW_SQL = f"""
WITH {SLIDING_CTE}
SELECT win_start, win_end, row_number() OVER (PARTITION BY win_start ORDER BY cnt DESC, src) AS rank, src, cnt
FROM sliding WHERE situation = 'S3-1' QUALIFY rank <= {TOP_SOURCES}
"""

SCAN_ALARMS_SQL = f"""
WITH {SLIDING_CTE}
SELECT win_start, win_end, src, count(DISTINCT dst) AS targets, CAST(sum(cnt) AS BIGINT) AS cnt
FROM sliding WHERE situation = 'S2-1' GROUP BY ALL HAVING count(DISTINCT dst) >= {SCAN_TARGETS}
"""

_SAME_KEY = " AND ".join(f"k.{c} IS NOT DISTINCT FROM i.{c}" for c in ("situation", *KEY_COLS.split(", ")))

ALARM_INCIDENTS_SQL = f"""
WITH {SLIDING_CTE},
marked AS (
  SELECT *, CASE WHEN win_start - lag(win_start) OVER (PARTITION BY situation, {KEY_COLS} ORDER BY win_start)
                 <= {WINDOW_WIDTH} THEN 0 ELSE 1 END AS new
  FROM sliding WHERE cnt >= {ALARM_THRESHOLD}
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY situation, {KEY_COLS} ORDER BY win_start) AS n FROM marked),
incidents AS (
  SELECT situation, {KEY_COLS}, n, min(win_start) AS first_sec, max(win_end) AS last_sec, count(*) AS windows,
         max(cnt) AS peak, first(win_start ORDER BY cnt DESC, win_start) AS peak_start
  FROM numbered GROUP BY ALL
)
SELECT i.situation, i.src, i.dst, i.src_net, i.dst_net, i.alert_class,
       first_sec, last_sec, windows, peak, peak_start, count(*) AS cnt
FROM incidents i JOIN alert_keys k ON {_SAME_KEY} AND k.sec BETWEEN first_sec AND last_sec
GROUP BY ALL
"""

_FITS = " AND ".join(f"(s.{c} IS NULL OR s.{c} = a.{c})" for c in KEY_COLS.split(", "))

DISTINCT_ALARMS_SQL = f"""
WITH {SLIDING_CTE},
numbered AS (SELECT *, row_number() OVER () AS id FROM prepared),
held AS (
  SELECT s.*, list(a.id ORDER BY a.id) AS ids
  FROM (SELECT * FROM sliding WHERE cnt >= {ALARM_THRESHOLD}) s
  JOIN numbered a ON a.sec BETWEEN s.win_start AND s.win_end AND {_FITS}
   AND (a.alert_class IS NOT NULL OR s.situation IN ('S3-1', 'S2-1', 'S3-2'))
  GROUP BY ALL
)
SELECT win_start, win_end, situation, {KEY_COLS}, cnt, count(*) OVER same AS alarms
FROM held
WINDOW same AS (PARTITION BY win_start, ids)
QUALIFY row_number() OVER (PARTITION BY win_start, ids ORDER BY situation) = 1
"""

TARGETS_TURNED_SOURCES_SQL = f"""
WITH seen AS (SELECT CAST(trunc(t) AS BIGINT) AS sec, src, dst FROM alerts WHERE src IS NOT NULL),
sent AS (SELECT src AS host, sec, count(*) AS out_cnt FROM seen GROUP BY ALL)
SELECT host, sent.sec, out_cnt, count(*) AS in_cnt, max(seen.sec) AS last_hit
FROM sent JOIN seen ON seen.dst = host AND seen.sec BETWEEN sent.sec - {TURN_SECONDS} AND sent.sec - 1
GROUP BY ALL
"""

RUN_KEYS_CTE = (
    ALERT_KEYS_CTE.replace("FROM alerts", "FROM run_alerts")
    .replace("AS BIGINT) AS sec, src,", "AS BIGINT) AS sec, run_id, src,")
    .replace("SELECT sec,", "SELECT run_id, sec,")
)

STORED_VS_RECOUNT_DIFF_SQL = f"""
WITH {RUN_KEYS_CTE},
stored_rows AS (SELECT DISTINCT run_id, sec, situation, {KEY_COLS}, cnt FROM second_counts),
both_sides AS (
  SELECT run_id, sec, situation, {KEY_COLS}, cnt AS stored, 0 AS recount FROM stored_rows
  UNION ALL
  SELECT run_id, sec, situation, {KEY_COLS}, 0, 1 FROM alert_keys
  JOIN (SELECT run_id, min(sec) AS lo, max(sec) AS hi FROM second_counts GROUP BY 1) USING (run_id)
  WHERE sec BETWEEN lo AND hi
)
SELECT run_id, sec, situation, {KEY_COLS}, CAST(sum(stored) AS BIGINT) AS stored,
       CAST(sum(recount) AS BIGINT) AS recount, CAST(sum(stored) - sum(recount) AS BIGINT) AS diff
FROM both_sides GROUP BY ALL
"""
