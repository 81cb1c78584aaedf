"""Situation counts of network intrusion alerts on Apache Spark.

Alerts ``(t, src, dst, alert_class)`` are counted under 14 fixed
combinations of host, network and class, per second, per sliding window,
over ranges of seconds and as totals, from typed tables, raw log lines,
stored count files or streams. See ``situs.plans.queries`` for the named
jobs and ``situs.operators`` for the building blocks.
"""
