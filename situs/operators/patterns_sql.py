"""What the reports on patterns of attack return, stated as SQL over the stored tables.

Written independently of the Spark code, as self-joins and
recursion that are clear rather than fast. Parameters are those of the named jobs.
"""

from situs.operators.reports_sql import RUN_KEYS_CTE
from situs.operators.situations_sql import PREPARED_ALERTS_CTE
from situs.plans.queries import BEACON_GAPS, CHAIN_HOPS, CHAIN_SECONDS, FIRST_HOUR, HEAVY_ALERTS, LAST_HOUR, SEQUENCE_SECONDS, SESSION_GAP, SILENCE_SECONDS
from situs.plans.queries_sql import KEY_COLS

_SEC = "CAST(trunc(t) AS BIGINT)"

HIERARCHICAL_HEAVY_SOURCES_SQL = f"""
WITH hosts AS (SELECT src AS p4, count(*) AS n FROM alerts WHERE src IS NOT NULL GROUP BY src),
parts AS (
  SELECT *, split_part(p4, '.', 1) AS p1, split_part(p4, '.', 1) || '.' || split_part(p4, '.', 2) AS p2,
    split_part(p4, '.', 1) || '.' || split_part(p4, '.', 2) || '.' || split_part(p4, '.', 3) AS p3
  FROM hosts),
l4 AS (SELECT *, n >= {HEAVY_ALERTS} AS r4 FROM parts),
l3 AS (SELECT *, sum(CASE WHEN r4 THEN 0 ELSE n END) OVER (PARTITION BY p3) AS o3 FROM l4),
l2 AS (SELECT *, sum(CASE WHEN r4 OR o3 >= {HEAVY_ALERTS} THEN 0 ELSE n END) OVER (PARTITION BY p2) AS o2 FROM l3),
l1 AS (SELECT *, sum(CASE WHEN r4 OR o3 >= {HEAVY_ALERTS} OR o2 >= {HEAVY_ALERTS} THEN 0 ELSE n END) OVER (PARTITION BY p1) AS o1 FROM l2)
SELECT p4 AS prefix, CAST(4 AS BIGINT) AS octets, n AS own, n AS cnt FROM l1 WHERE r4
UNION ALL SELECT p3, 3, CAST(any_value(o3) AS BIGINT), CAST(sum(n) AS BIGINT) FROM l1 GROUP BY p3 HAVING any_value(o3) >= {HEAVY_ALERTS}
UNION ALL SELECT p2, 2, CAST(any_value(o2) AS BIGINT), CAST(sum(n) AS BIGINT) FROM l1 GROUP BY p2 HAVING any_value(o2) >= {HEAVY_ALERTS}
UNION ALL SELECT p1, 1, CAST(any_value(o1) AS BIGINT), CAST(sum(n) AS BIGINT) FROM l1 GROUP BY p1 HAVING any_value(o1) >= {HEAVY_ALERTS}
"""

ATTACK_SESSIONS_SQL = f"""
WITH a AS (SELECT src, dst, {_SEC} AS sec FROM alerts WHERE src IS NOT NULL),
marked AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY src ORDER BY sec) <= {SESSION_GAP} THEN 0 ELSE 1 END AS fresh FROM a),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY src ORDER BY sec) AS session FROM marked)
SELECT src, min(sec) AS first_sec, max(sec) AS last_sec, count(*) AS cnt, count(DISTINCT dst) AS targets
FROM numbered GROUP BY src, session
"""

SILENCES_SQL = f"""
WITH a AS (SELECT DISTINCT src, {_SEC} AS sec FROM alerts),
following AS (SELECT src, sec AS last_sec, lead(sec) OVER (PARTITION BY src ORDER BY sec) AS back_sec FROM a WHERE src IS NOT NULL)
SELECT src, last_sec, last_sec + {SILENCE_SECONDS} AS silent_sec, back_sec FROM following
WHERE last_sec + {SILENCE_SECONDS} <= (SELECT max(sec) FROM a) AND coalesce(back_sec > last_sec + {SILENCE_SECONDS}, true)
"""

ATTACK_CHAINS_SQL = f"""
WITH RECURSIVE hops AS (SELECT DISTINCT {_SEC} AS sec, src, dst FROM alerts WHERE src IS NOT NULL AND dst IS NOT NULL),
chains AS (
  SELECT dst AS host, sec, CAST(1 AS BIGINT) AS hops, [src, dst] AS path FROM hops
  UNION ALL
  SELECT h.dst, h.sec, c.hops + 1, list_append(c.path, h.dst) FROM chains c
  JOIN hops h ON h.src = c.host AND h.sec BETWEEN c.sec + 1 AND c.sec + {CHAIN_SECONDS} WHERE c.hops < {CHAIN_HOPS})
SELECT host, sec, hops, count(*) AS chains, min(path) AS path FROM chains WHERE hops > 1 GROUP BY host, sec, hops
"""

BEACON_PERIODS_SQL = f"""
WITH a AS (SELECT DISTINCT src, dst, {_SEC} AS sec FROM alerts WHERE src IS NOT NULL AND dst IS NOT NULL),
g AS (SELECT src, dst, sec - lag(sec) OVER (PARTITION BY src, dst ORDER BY sec) AS gap FROM a),
h AS (SELECT src, dst, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL),
big AS (SELECT *, sum(n) OVER (PARTITION BY src, dst) AS gaps FROM h),
near AS (
  SELECT p.src, p.dst, p.gaps, p.gap AS period, sum(g.n) AS hits FROM big p
  JOIN h g ON p.src = g.src AND p.dst = g.dst AND 10 * abs(g.gap - p.gap) <= p.gap
  WHERE p.gaps >= {BEACON_GAPS} GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY hits DESC, period) AS r FROM near)
SELECT src, dst, CAST(gaps AS BIGINT) AS gaps, period, CAST(hits AS BIGINT) AS hits, hits * 10 >= gaps * 8 AND period >= 10 AS beacon
FROM best WHERE r = 1
"""

GAP_QUANTILES_SQL = f"""
WITH g AS (SELECT src, t - lag(t) OVER (PARTITION BY src ORDER BY t) AS gap FROM alerts WHERE src IS NOT NULL)
SELECT src, count(*) AS gaps, quantile_disc(gap, 0.5) AS median, quantile_disc(gap, 0.99) AS p99
FROM g WHERE gap IS NOT NULL GROUP BY src
"""

CLASS_SEQUENCES_SQL = f"""
WITH a AS (SELECT DISTINCT dst, alert_class AS c, {_SEC} AS sec FROM alerts WHERE src IS NOT NULL AND dst IS NOT NULL AND alert_class IS NOT NULL),
sizes AS (SELECT c, count(DISTINCT dst) AS first_targets FROM a GROUP BY c)
SELECT x.c AS first_class, y.c AS next_class, count(DISTINCT x.dst) AS targets, any_value(first_targets) AS first_targets
FROM a x JOIN a y ON x.dst = y.dst AND y.sec BETWEEN x.sec + 1 AND x.sec + {SEQUENCE_SECONDS} JOIN sizes ON sizes.c = x.c GROUP BY x.c, y.c
"""

FIRST_SEEN_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM second_counts),
r AS (
  SELECT run_id, situation, src, dst, src_net, dst_net, alert_class, min(sec) AS first_sec, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM s GROUP BY ALL)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY situation, src, dst, src_net, dst_net, alert_class ORDER BY run_id) = 1
"""

# Exact numbers, which the estimates must come near.
TARGETS_IN_HOURS_SQL = f"""
SELECT src, count(DISTINCT dst) AS targets FROM alerts
WHERE src IS NOT NULL AND dst IS NOT NULL AND floor({_SEC} / 3600.0) BETWEEN {FIRST_HOUR} AND {LAST_HOUR} GROUP BY src
"""

_OUTSIDE = " AND ".join(
    f"(CASE WHEN grouping({c}) = 0 THEN {c} IS NOT NULL ELSE NOT (count({c}_2) = count(*) AND min({c}_2) = max({c}_2)) END)"
    for c in KEY_COLS.split(", ")
)
_COPIES = ", ".join(f"{c} AS {c}_2" for c in KEY_COLS.split(", "))

FREQUENT_ATTRIBUTE_SETS_SQL = f"""
WITH {PREPARED_ALERTS_CTE}, p AS (SELECT *, {_COPIES} FROM prepared)
SELECT src, dst, src_net, dst_net, alert_class, count(*) AS cnt FROM p GROUP BY CUBE ({KEY_COLS})
HAVING count(*) >= {HEAVY_ALERTS} AND {_OUTSIDE} AND NOT (src IS NULL AND dst IS NULL AND src_net IS NULL AND dst_net IS NULL AND alert_class IS NULL)
"""

BACKFILL_MISSING_RUNS_SQL = f"""
WITH {RUN_KEYS_CTE}
SELECT DISTINCT run_id, sec, situation, {KEY_COLS}, cnt, false AS backfilled FROM second_counts
UNION ALL
SELECT run_id, sec, situation, {KEY_COLS}, count(*), true FROM alert_keys
WHERE run_id NOT IN (SELECT run_id FROM second_counts) GROUP BY ALL
"""
