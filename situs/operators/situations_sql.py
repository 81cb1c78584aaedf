"""Reference SQL (DuckDB dialect) for the situation counts.

Each constant states what one query returns, written independently of the
Spark code: a ``UNION ALL`` of one ``SELECT`` per situation instead of
grouping sets. Tests run them in DuckDB over the same Parquet tables,
registered as views under their table names, and compare results.
"""

from __future__ import annotations


def _net(col: str) -> str:
    first = f"split_part({col}, '.', 1)"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN TRY_CAST({first} AS BIGINT) < 128 THEN {first} || '.0.0.0' "
        f"WHEN TRY_CAST({first} AS BIGINT) < 192 THEN {first} || '.' || split_part({col}, '.', 2) || '.0.0' "
        f"ELSE {first} || '.' || split_part({col}, '.', 2) || '.' || split_part({col}, '.', 3) || '.0' END"
    )


# Alerts after the truncation rule, with their second and networks.
PREPARED_ALERTS_CTE = f"""
prepared AS (
  SELECT CAST(trunc(t) AS BIGINT) AS sec, src,
         dst,
         CASE WHEN dst IS NOT NULL THEN alert_class END AS alert_class,
         {_net('src')} AS src_net,
         {_net('dst')} AS dst_net
  FROM alerts WHERE src IS NOT NULL
)"""

# One row per alert and key it yields (weight 1), written as 14 selects.
ALERT_KEYS_CTE = (
    PREPARED_ALERTS_CTE
    + """,
alert_keys AS (
  SELECT sec, 'S1-1' AS situation, src, dst, CAST(NULL AS VARCHAR) AS src_net, CAST(NULL AS VARCHAR) AS dst_net, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S1-2', NULL, dst, src_net, NULL, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S1-3', src, NULL, NULL, dst_net, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S1-4', NULL, NULL, src_net, dst_net, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S2-1', src, dst, NULL, NULL, NULL FROM prepared WHERE dst IS NOT NULL
  UNION ALL SELECT sec, 'S2-2', NULL, dst, NULL, NULL, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S2-3', src, NULL, NULL, NULL, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S2-4', NULL, dst, src_net, NULL, NULL FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S2-5', src, NULL, NULL, dst_net, NULL FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S3-1', src, NULL, NULL, NULL, NULL FROM prepared
  UNION ALL SELECT sec, 'S3-2', NULL, dst, NULL, NULL, NULL FROM prepared WHERE dst IS NOT NULL
  UNION ALL SELECT sec, 'S3-3', NULL, NULL, NULL, NULL, alert_class FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S3-4', NULL, NULL, src_net, NULL, NULL FROM prepared WHERE alert_class IS NOT NULL
  UNION ALL SELECT sec, 'S3-5', NULL, NULL, NULL, dst_net, NULL FROM prepared WHERE alert_class IS NOT NULL
)"""
)

# Per-second counts of all 14 situations.
UNIT_COUNTS_SQL = f"""
WITH {ALERT_KEYS_CTE}
SELECT sec, situation, src, dst, src_net, dst_net, alert_class, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys GROUP BY ALL
"""

# Every key of every alert, weight 1, unaggregated.
EXPANDED_KEYS_SQL = f"""
WITH {ALERT_KEYS_CTE}
SELECT sec, situation, src, dst, src_net, dst_net, alert_class, CAST(1 AS BIGINT) AS cnt FROM alert_keys
"""

# Whole-table counts of all 14 situations.
ALERT_TOTALS_SQL = f"""
WITH {ALERT_KEYS_CTE}
SELECT situation, src, dst, src_net, dst_net, alert_class, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys GROUP BY ALL
"""

# Per-second keys of truncated alerts only (source present, target or class missing).
PARTIAL_ALERT_COUNTS_SQL = f"""
WITH {PREPARED_ALERTS_CTE},
truncated AS (SELECT * FROM prepared WHERE dst IS NULL OR alert_class IS NULL),
keys AS (
  SELECT sec, 'S3-1' AS situation, src, CAST(NULL AS VARCHAR) AS dst, CAST(NULL AS VARCHAR) AS src_net,
         CAST(NULL AS VARCHAR) AS dst_net, CAST(NULL AS VARCHAR) AS alert_class FROM truncated
  UNION ALL SELECT sec, 'S2-1', src, dst, NULL, NULL, NULL FROM truncated WHERE dst IS NOT NULL
  UNION ALL SELECT sec, 'S3-2', NULL, dst, NULL, NULL, NULL FROM truncated WHERE dst IS NOT NULL
)
SELECT sec, situation, src, dst, src_net, dst_net, alert_class, CAST(count(*) AS BIGINT) AS cnt
FROM keys GROUP BY ALL
"""


def situation_counts_sql(label: str, columns: tuple[str, ...]) -> str:
    """Per-second counts of one situation with only its key columns."""
    cols = ", ".join(columns)
    return f"""
WITH {ALERT_KEYS_CTE}
SELECT sec, {cols}, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys WHERE situation = '{label}' GROUP BY ALL
"""


def selected_counts_sql(labels: tuple[str, ...]) -> str:
    """Per-second counts restricted to the listed situations."""
    listed = ", ".join(f"'{label}'" for label in labels)
    return f"""
WITH {ALERT_KEYS_CTE}
SELECT sec, situation, src, dst, src_net, dst_net, alert_class, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys WHERE situation IN ({listed}) GROUP BY ALL
"""


def one_situation_totals_sql(label: str) -> str:
    """Whole-table counts of one situation, all five key columns."""
    return f"""
WITH {ALERT_KEYS_CTE}
SELECT src, dst, src_net, dst_net, alert_class, CAST(count(*) AS BIGINT) AS cnt
FROM alert_keys WHERE situation = '{label}' GROUP BY ALL
"""
