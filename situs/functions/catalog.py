"""The situation catalog.

A *situation* is a fixed combination of an alert's host, network and class
under which alerts are counted. There are 14 of them. Every count table in
this package carries the same five key columns (``DIMS``); a situation fills
the ones it uses and leaves the others null.
"""

from __future__ import annotations

# Key columns of every count table, in the order their values are rendered.
DIMS = ("src", "dst", "src_net", "dst_net", "alert_class")

# The 14 situations: label and the key columns it counts by, in value order.
SITUATIONS = (
    ("S1-1", ("src", "dst", "alert_class")),
    ("S1-2", ("dst", "src_net", "alert_class")),
    ("S1-3", ("src", "dst_net", "alert_class")),
    ("S1-4", ("src_net", "dst_net", "alert_class")),
    ("S2-1", ("src", "dst")),
    ("S2-2", ("dst", "alert_class")),
    ("S2-3", ("src", "alert_class")),
    ("S2-4", ("dst", "src_net")),
    ("S2-5", ("src", "dst_net")),
    ("S3-1", ("src",)),
    ("S3-2", ("dst",)),
    ("S3-3", ("alert_class",)),
    ("S3-4", ("src_net",)),
    ("S3-5", ("dst_net",)),
)

LABELS = tuple(label for label, _ in SITUATIONS)
COLUMNS = dict(SITUATIONS)

# How many leading alert fields (source, target, class) a situation needs.
# An alert ends at its first missing field: source alone yields S3-1, source
# and target add S2-1 and S3-2, and a complete alert yields all 14.
DEPTH = {label: 3 for label in LABELS}
DEPTH.update({"S3-1": 1, "S2-1": 2, "S3-2": 2})


def check_label(label: str) -> str:
    """Return ``label`` if it names a situation, else raise ``ValueError``."""
    if label not in COLUMNS:
        raise ValueError(f"unknown situation {label!r}; expected one of {', '.join(LABELS)}")
    return label


def check_labels(labels) -> tuple[str, ...]:
    """Validate a non-empty list of labels; repeats count once, catalog order kept."""
    if isinstance(labels, str):
        labels = [labels]
    wanted = {check_label(label) for label in labels}
    if not wanted:
        raise ValueError("at least one situation is required")
    return tuple(label for label in LABELS if label in wanted)


def grouping_id(prefix: tuple[str, ...], used: tuple[str, ...]) -> int:
    """The ``grouping_id()`` Spark assigns to a grouping set.

    Grouping columns are ``prefix + DIMS``; ``prefix`` columns belong to every
    set. A bit is set for each column left out of the set, the first column
    being the most significant bit.
    """
    order = tuple(prefix) + DIMS
    gid = 0
    for name in order:
        gid = (gid << 1) | (0 if (name in prefix or name in used) else 1)
    return gid
