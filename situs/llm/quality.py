"""Quality rules: document statistics, two fixed rules and a learned verdict.

Statistics of the whole text go to gradient-boosted trees fitted on labelled
documents. The trees may only lower a text's score as it has more repeated
words, repeated lines or symbols, so noise in the labels can't turn a rule
around. A document fails outright with fewer than ``LEAST_WORDS`` words, or if
more than ``MOST_REPEATED`` percent of its words lie in repeated windows.

Odd input: a null text has no words and fails. Rows that repeat an id, or have
none, are judged one by one. Without labels, or with labels of one kind only,
the verdict follows that kind, and is good if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from situs.llm.boosting import Trees, fit_trees
from situs.llm.words import Words, blocks, runs, split_words

LEAST_WORDS = 50
MOST_REPEATED = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# Labelled documents that the trees are fitted on, at most.
TRAINING_DOCUMENTS = 20_000
# A text is dropped below this probability of being good.
GOOD_ENOUGH = 0.3
# Features of the trees, and whether more of one may only lower the score.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_lines_share": -1,
    "repeated_words_share": -1,
    "capital_share": 0,
    "mark_share": 0,
    "digit_share": 0,
    "distinct_share": 0,
}

_BYTES = np.arange(256)


def _kind(*of: bytes) -> np.ndarray:
    return np.isin(_BYTES, list(b"".join(of)))


_FIRST_BYTE = (_BYTES & 0xC0) != 0x80
_SYMBOL, _CAPITAL, _DIGIT, _MARK = _kind(SYMBOLS), _kind(bytes(range(65, 91))), _kind(b"0123456789"), _kind(b"!?.,;:")


def _per_text(w: Words, kind: np.ndarray) -> np.ndarray:
    """Number of bytes of a kind in each text."""
    total = np.concatenate([[0], np.cumsum(kind[w.data])])
    return total[w.bounds[1:]] - total[w.bounds[:-1]]


def _repeated(text: np.ndarray, hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text, and which of these are not the first."""
    order = np.lexsort((hash, text))
    same = (text[order][1:] == text[order][:-1]) & (hash[order][1:] == hash[order][:-1])
    again, any_ = np.zeros(len(text), bool), np.zeros(len(text), bool)
    again[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, again


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    seen.update(lines)
    return len(lines) - len(seen)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text of a column."""
    w = split_words(texts)
    n, text = len(texts), w.text
    hash, at = runs(w, REPEAT_WINDOW)
    at = at[_repeated(text[at], hash)[0]]
    covered = np.zeros(len(text), bool)
    for k in range(REPEAT_WINDOW):
        covered[at + k] = True
    spaces = _per_text(w, _kind(b" \t\n\x0b\x0c\r"))
    return {
        "n_words": w.counts,
        "word_chars": _per_text(w, _FIRST_BYTE) - spaces,
        "n_symbols": _per_text(w, _SYMBOL),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
        "lines": _per_text(w, _kind(b"\n")) + 1,
        "capitals": _per_text(w, _CAPITAL),
        "marks": _per_text(w, _MARK),
        "digits": _per_text(w, _DIGIT),
        "distinct": w.counts - np.bincount(text[_repeated(text, w.hash)[1]], minlength=n),
    }


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    columns = {
        "words": s["n_words"],
        "word_length": s["word_chars"] / words,
        "symbol_share": s["n_symbols"] / chars,
        "repeated_lines_share": s["n_dup_lines"] / s["lines"],
        "repeated_words_share": s["n_repeat_words"] / words,
        "capital_share": s["capitals"] / chars,
        "mark_share": s["marks"] / chars,
        "digit_share": s["digits"] / chars,
        "distinct_share": s["distinct"] / words,
    }
    return np.stack([columns[f].astype(float) for f in FEATURES], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Trees for good (1) and bad (0) documents, from at most ``TRAINING_DOCUMENTS`` labelled ones."""
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("double").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            table = features(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in table.T), batch.column("label")], [*FEATURES, "label"])

    table = rows.mapInArrow(measure, ", ".join(f"{c} double" for c in (*FEATURES, "label"))).toPandas()
    table = table.sort_values(list(table.columns))  # the same trees in every run
    return fit_trees(table[list(FEATURES)].to_numpy(), table["label"].to_numpy(), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: Trees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, the counts, ``base_failed``, the learned ``score``, and ``kept``."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            s = statistics(batch.column("text"))
            failed = (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED * s["n_words"])
            score = shared.value.score(features(s))
            columns = [*(pa.array(s[c].astype(np.int64)) for c in counts), pa.array(failed), pa.array(score), pa.array(~failed & (score >= GOOD_ENOUGH))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *counts, "base_failed", "score", "kept"])

    added = StructType.fromDDL(", ".join(f"{c} bigint" for c in counts) + ", base_failed boolean, score double, kept boolean")
    return rows.mapInArrow(judge, StructType([rows.schema["id"], *added.fields])).withColumnRenamed("id", id)
