"""Language identification of whole texts, with spans of mixed-language text.

A model holds, per language, how often each letter triple (hashed to a fixed
number of buckets) occurs in texts of that language, and which scripts those
texts use. To label a text, each word's script narrows the languages that are
considered, each word gets a log-likelihood per language, and a Viterbi pass
finds the best sequence of languages where each change costs ``SWITCH_PENALTY``.
The text's language is the one whose spans hold the most letters.

Odd input: a null text, or one without a letter, gets ``und`` and score 0. If
the training table has no usable row, every text gets ``und``. Equal shares go
to the language whose name sorts first. Repeated rows are labelled one by one,
and further columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from situs.llm.words import blocks

UNDETERMINED = "und"
BUCKETS = 1 << 16
# Texts per language that the model is fitted on; the most that any language adds.
TEXTS_PER_LANGUAGE = 500
SWITCH_PENALTY = 12.0
# Bytes of text labelled at once, and letters times languages scored at once.
LABELLED_BYTES = 1 << 20
SCORED_CELLS = 2 << 20
# First code point of each script's range; letters in between belong to the range before.
SCRIPTS = {
    "latin": 0x0041,
    "greek": 0x0370,
    "cyrillic": 0x0400,
    "armenian": 0x0530,
    "hebrew": 0x0590,
    "arabic": 0x0600,
    "indic": 0x0900,
    "thai_lao": 0x0E00,
    "tibetan_burmese": 0x0F00,
    "georgian": 0x10A0,
    "hangul_jamo": 0x1100,
    "ethiopic_and_others": 0x1200,
    "latin_extended": 0x1E00,
    "greek_extended": 0x1F00,
    "symbols": 0x2000,
    "kana": 0x3040,
    "han": 0x3400,
    "hangul": 0xAC00,
    "compatibility": 0xF900,
}
_SAME = {"latin_extended": "latin", "greek_extended": "greek", "hangul_jamo": "hangul"}
# A script counts as a language's own from this share of its training letters.
SCRIPT_SHARE = 0.01
OUT_OF_SCRIPT = -30.0


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages, log-likelihoods
    scripts: np.ndarray  # scripts x languages, 0 or OUT_OF_SCRIPT


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its lower-case form (0 if no letter), and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            lower[c] = ord(low) if len(low) == 1 else c
    names = list(SCRIPTS)
    same = np.array([names.index(_SAME.get(s, s)) for s in names], np.int8)
    starts = np.array(list(SCRIPTS.values()))
    return lower, same, starts


@dataclass
class _Letters:
    bucket: np.ndarray  # of the triple around each letter
    word: np.ndarray  # index of the first letter of each word
    size: np.ndarray  # letters in each word
    script: np.ndarray  # of each word
    at: np.ndarray  # code point position of each word in its text
    first: np.ndarray  # index of each text's first word, one more than texts


def _letters(texts: list[str | None]) -> _Letters:
    lower, same, starts = _letter_tables()
    texts = [t or "" for t in texts]
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    c = lower[points]
    at = np.flatnonzero(c)
    if not len(at):
        none = np.zeros(0, np.int64)
        return _Letters(none, none, none, none, none, np.zeros(len(texts) + 1, np.int64))
    key = c[at - 1] * np.uint32(0x9E3779B1) + c[at] * np.uint32(0x85EBCA77) + c[at + 1] * np.uint32(0xC2B2AE3D)
    key ^= key >> np.uint32(15)
    key *= np.uint32(0x2C1B3C6D)
    word = np.flatnonzero(c[at - 1] == 0)
    place = at[word]
    first = np.searchsorted(place, begin)
    script = same[np.searchsorted(starts, c[place], "right") - 1]
    offset = np.repeat(begin[:-1], np.diff(first))
    return _Letters(key >> np.uint32(16), word, np.diff(word, append=len(at)), script, place - offset, first)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id") -> LanguageModel:
    """Fit a model on at most ``TEXTS_PER_LANGUAGE`` whole texts of each language.

    Rows with a null text or language are left out. The texts with the
    smallest hashes of their id are taken, so a rerun fits the same model. The
    counts are summed by Spark; the driver receives at most ``BUCKETS`` sums
    per language.
    """
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = rows.where("lang IS NOT NULL AND text IS NOT NULL").select("id", "lang")
    # A common language has many more texts than are taken. Those whose hash is low enough for twice
    # that number hold all that are, so no task ranks texts of a language from all others.
    shares = [F.lit(x) for r in usable.groupBy("lang").count().collect() for x in (r["lang"], 2 * TEXTS_PER_LANGUAGE / r["count"])]
    low = F.xxhash64("id") / 2.0**64 + 0.5 <= F.create_map(*shares)[F.col("lang")] if shares else F.lit(False)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        usable.where(low)
        .withColumn("n", F.row_number().over(by_hash))
        .where(F.col("n") <= TEXTS_PER_LANGUAGE)
        .select("id")
        .distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            names = batch.column("lang").to_pylist()
            found = _letters(batch.column("text").to_pylist())
            text_of = np.repeat(np.arange(len(names)), np.diff(found.first))
            for name in sorted(set(names)):
                own = np.array([n == name for n in names])[text_of]
                triples = np.bincount(found.bucket[np.repeat(own, found.size)], minlength=BUCKETS)
                letters = np.bincount(found.script[own], weights=found.size[own], minlength=len(SCRIPTS))
                both = np.concatenate([triples, letters.astype(np.int64)])
                used = np.flatnonzero(both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(both[used])], ["lang", "slot", "n"]
                )

    sums = (
        rows.where("lang IS NOT NULL AND text IS NOT NULL")
        .join(F.broadcast(chosen), "id", "left_semi")
        .select("text", "lang")
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sums["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[sums["slot"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    triples, letters = table[:BUCKETS] + 0.1, table[BUCKETS:]
    own = letters >= SCRIPT_SHARE * letters.sum(axis=0)
    own |= ~own.any(axis=1, keepdims=True)  # a script that no language uses excludes none
    return LanguageModel(
        languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), np.where(own, 0, OUT_OF_SCRIPT).astype(np.float32)
    )


def word_scores(found: _Letters, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language, from a bounded number of letters at a time."""
    scores = model.scripts[found.script]
    end = found.word + found.size
    a, step = 0, max(1, SCORED_CELLS // len(model.languages))
    while a < len(scores):
        # At least one word; the next ones as far as their letters fit.
        b = max(a + 1, int(np.searchsorted(end, found.word[a] + step, "right")))
        letters = found.bucket[found.word[a] : end[b - 1]]
        scores[a:b] += np.add.reduceat(model.scores[letters], found.word[a:b] - found.word[a], axis=0)
        a = b
    return scores


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of words: the best sum of scores less ``penalty`` per change.

    All texts of a block advance together, longest first, one word a step.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    stay = np.empty(scores.shape, bool)
    lead = np.empty(len(scores), np.int32)
    for t, k in enumerate(active):
        rows, b = start[:k] + t, best[:k]
        top = b.argmax(axis=1)
        change = b[np.arange(k), top][:, None] - np.float32(penalty)
        stay[rows], lead[rows] = b >= change, top
        best[:k] = np.maximum(b, change) + scores[rows]
    state, labels = best.argmax(axis=1), np.empty(len(scores), np.int32)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        rows, s = start[:k] + t, state[:k]
        labels[rows] = s
        state[:k] = np.where(stay[rows, s], s, lead[rows])
    return labels


def label_block(texts: list[str | None], model: LanguageModel) -> tuple[list, np.ndarray, pa.Array]:
    """Language, score and spans of each text."""
    found, names, n = _letters(texts), model.languages, len(texts)
    if not names or not len(found.word):
        first, labels = np.zeros(n + 1, np.int64), np.zeros(0, np.int64)
        share = np.zeros((n, 1))
    else:
        first, labels = found.first, best_path(word_scores(found, model), found.first, SWITCH_PENALTY)
        text = np.repeat(np.arange(n), np.diff(first))
        share = np.bincount(text * len(names) + labels, found.size, n * len(names)).reshape(n, -1)
    total = share.sum(axis=1)
    top = share.argmax(axis=1)
    lang = [names[k] if t else UNDETERMINED for k, t in zip(top, total)]
    score = share.max(axis=1) / np.maximum(total, 1)
    fresh = np.zeros(len(labels), bool)
    fresh[first[:-1][np.diff(first) > 0]] = True
    fresh[1:] |= labels[1:] != labels[:-1]
    head = np.flatnonzero(fresh)
    tail = np.append(head[1:], len(labels))[: len(head)] - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array([names[k] for k in labels[head]], pa.string()),
            pa.array(found.at[head].astype(np.int64)),
            pa.array((found.at[tail] + found.size[tail]).astype(np.int64)),
        ],
        ["lang", "start", "end"],
    )
    return lang, score, pa.ListArray.from_arrays(np.searchsorted(head, first).astype(np.int32), spans)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each row.

    ``score`` is the share of the text's letters in spans of ``lang_pred``.
    A span has its language, first character and the character after it.
    Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType.fromDDL(
        "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, `end`: bigint>>"
    )
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added.names))
    schema = StructType([*rows.schema.fields, *added.fields])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, text, LABELLED_BYTES)):
            lang, score, spans = label_block(batch.column(text).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), spans],
                [*batch.schema.names, "lang_pred", "score", "lang_spans"],
            )

    return rows.mapInArrow(label, schema)


def held_out(id: Column) -> Column:
    """True for the third of the ids that no model is fitted on."""
    return F.crc32(id.cast("string")) % 3 == 1
