"""Personal data: fixed formats, and identifiers found by the words around them.

1. Every text is searched for e-mail addresses, IP addresses, card and phone
   numbers. These are the seeds. Other words that look like identifiers (at
   least ``LEAST_DIGITS`` digits, or an @) are candidates, and so are runs of
   digit groups, as in "020 7946 0958", that have as many digits together.
2. The two words before an identifier, and the two around it, are its patterns.
   Patterns and identifiers form a graph. In each round a pattern's score for a
   kind is the mean score of the identifiers in it, damped for patterns with few
   of them, and a candidate's score is the chance that any of its patterns is
   right. Seeds keep score 1.
3. Candidates that reach ``SURE`` are reported as that kind, without those that
   are part of a longer one.

Odd input: a null text is empty. Rows that repeat an id, or have none, are
searched one by one. A candidate that ties between kinds goes to the first in
the order of ``KINDS``.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from situs.llm.words import blocks
from situs.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Occurrences added to each pattern with score 0.
DAMPING = 2.0
SURE = 0.9
LEAST_DIGITS = 6
# Characters of a neighbouring word that a pattern holds.
CONTEXT = 40

_AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which saves looking there.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPACE = " \t\n\x0b\x0c\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CANDIDATE = re.compile(rf"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]*@|(?:[^0-9\x20\x09-\x0D]*[0-9]){{{LEAST_DIGITS}}})[^\x20\x09-\x0D]+")

# Digit groups joined by single spaces, dots, hyphens or brackets.
_GROUPS = re.compile(r"""(?<![^\x20\x09-\x0D("'\[<:=])(?:\((?=[0-9]+\)))?[0-9]+(?:(?:[ .-]?\(|\)[ .-]?|[ .-])[0-9]+)+""")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and (text[begin - 1] in "._%+-" or text[begin - 1].isascii() and text[begin - 1].isalnum()):
            begin -= 1
        if begin < at and (rest := _AFTER_AT.match(text, at)):
            yield begin, rest.end()
            free = rest.end()
        at = text.find("@", max(at + 1, free))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of each identifier of a fixed format."""
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    spans += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _around(text: str, start: int, end: int) -> list[str]:
    """The patterns of a span: two words before it, and one on either side."""
    before = _words_before(text, start)
    after = _WORD.search(text, end, end + 2 * CONTEXT)
    after = after[0][:CONTEXT] if after else ""
    return [f"{' '.join(before)} _", f"{before[-1] if before else ''} _ {after}"]


def _words_before(text: str, at: int) -> list[str]:
    """Up to two words that end before ``at``; a word longer than ``CONTEXT`` is cut to its end, and ends the search."""
    found: list[str] = []
    while at > 0 and len(found) < 2:
        while at > 0 and text[at - 1] in _SPACE:
            at -= 1
        end = at
        while at > 0 and text[at - 1] not in _SPACE and end - at < CONTEXT:
            at -= 1
        if at < end:
            found.insert(0, text[at:end])
        if end - at == CONTEXT:
            break
    return found


def digit_groups(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digit groups over several words, with at least ``LEAST_DIGITS`` digits."""
    for m in _GROUPS.finditer(text):
        a, b = m.span()
        if b < len(text) and (text[b].isalnum() or text[b] in "@_"):
            b = max(a, text.rfind(" ", a, b))  # the last word goes on with other characters
        if " " in text[a:b] and len(_digits(text[a:b])) >= LEAST_DIGITS:
            yield a, b


def search_text(text: str) -> tuple[list[tuple], list[dict]]:
    """The fixed spans of a text, and all identifiers with their patterns; kind -1 is a candidate."""
    spans = fixed_spans(text)
    begins, ends = [], []
    for a, b in sorted((a, b) for _, a, b in spans):
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            begins.append(a)
            ends.append(b)
    found = [{"kind": k, "start": a, "end": b, "value": text[a:b], "patterns": _around(text, a, b)} for k, a, b in spans]
    for a, b in [*(m.span() for m in _CANDIDATE.finditer(text)), *digit_groups(text)]:
        k = bisect_right(ends, a)
        if k == len(begins) or begins[k] >= b:
            found.append({"kind": -1, "start": a, "end": b, "value": text[a:b], "patterns": _around(text, a, b)})
    return spans, found


def score_identifiers(found: DataFrame) -> DataFrame:
    """``value, kind, score`` of candidates, from ``found(kind, value, patterns)``.

    Each round is two aggregations over the graph's edges and is written to the
    checkpoint folder. Equal edges are counted once, so copies of a document add nothing.
    """
    edges = found.select("kind", "value", F.explode("patterns").alias("pattern")).distinct().checkpoint()
    sizes = edges.groupBy("pattern").agg((F.count("*") + DAMPING).alias("size"))
    seeds = edges.where("kind >= 0").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    open_ = edges.where("kind < 0").select("pattern", "value")
    scores = None
    for _ in range(ROUNDS):
        known = seeds if scores is None else seeds.unionByName(open_.join(scores, "value").select("pattern", "value", "kind", "score"))
        patterns = known.groupBy("pattern", "kind").agg(F.sum("score").alias("sum")).join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / F.col("size")).alias("p"))
        wrong = F.exp(F.sum(F.log(1 - F.least("p", F.lit(0.999)))))
        scores = open_.join(patterns, "pattern").groupBy("value", "kind").agg((1 - wrong).alias("score")).where("score > 0.01").checkpoint()
    best = F.max(F.struct("score", -F.col("kind")))
    return scores.groupBy("value").agg(best.alias("b")).select("value", (-F.col("b")["col2"]).alias("kind"), F.col("b")["score"].alias("score"))


def find_private_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, ``fixed`` and ``spans``, arrays of (kind, start, end) by kind and start.

    ``fixed`` holds the spans of the fixed formats; ``spans`` adds those found by
    their surroundings. Kinds are places in ``KINDS``; ends are exclusive.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    span = "struct<kind: int, start: bigint, `end`: bigint>"
    added = StructType.fromDDL(
        f"fixed array<{span}>, found array<struct<kind: int, start: bigint, `end`: bigint, value: string, patterns: array<string>>>"
    )
    schema = StructType([rows.schema["row"], rows.schema["id"], *added.fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            results = [search_text(t or "") for t in batch.column("text").to_pylist()]
            fixed = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans, _ in results]
            columns = [pa.array(fixed, ARROW_SPANS), pa.array([f for _, f in results], ARROW_FOUND)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *columns], ["row", "id", "fixed", "found"])

    searched = rows.mapInArrow(search, schema).checkpoint()
    found = searched.select("row", F.explode("found").alias("f")).select("row", "f.*")
    sure = score_identifiers(found).where(F.col("score") >= SURE).select("value", F.col("kind").alias("as_kind"))
    # In order of their starts, longest first, a span lies in a longer one if one before it ends no earlier.
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    more = (
        found.where("kind < 0")
        .join(sure, "value")
        .withColumn("reach", F.coalesce(F.max("end").over(before), F.lit(-1)))
        .where("reach < `end`")
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.col("as_kind").cast("int").alias("kind"), "start", "end")).alias("more"))
    )
    return searched.join(more, "row", "left").select(
        F.col("id").alias(id),
        F.array_sort("fixed").alias("fixed"),
        F.array_sort(F.concat("fixed", F.coalesce("more", F.array().cast(f"array<{span}>")))).alias("spans"),
    )


_SPAN = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
ARROW_SPANS = pa.list_(pa.struct(_SPAN))
ARROW_FOUND = pa.list_(pa.struct([*_SPAN, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
