"""Secrets in texts: candidates from a broad pattern, sorted out by a random forest.

A candidate is a word of at least ``LEAST_LENGTH`` characters with a digit, or
any word that follows a secret's name, as in "password = hunter2"; quotes, and a
name before ``=`` or ``:``, are cut off. The forest sees

- its length, and its shares of digits, capitals and marks,
- how often it changes between small letters, capitals, digits and marks,
- dictionary coverage: how much of it is covered by the letter triples that are
  frequent in ordinary words,
- whether a word next to it, or the name cut off, is one that introduces
  secrets, and hashed values of these words and of the path of its text.

It is fitted on labelled findings. Where a team has none yet,
``label_by_format`` derives them from formats that are certain either way.
Everything is DataFrame expressions and Spark's own forest.

Odd input: a null text has no candidates. Rows that repeat an id, or have none,
are scanned one by one. Without findings of both kinds to learn from, a
candidate is a secret if its format says so.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from situs.llm.words import SPACES_REGEX

LEAST_LENGTH = 12
# Different findings of each label that the forest is fitted on, at most.
TRAINING_FINDINGS = 10_000
DICTIONARY_TRIPLES = 400
SURE = 0.5
# Words that introduce a secret.
NAMES = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api_?key|access_?key|credential|auth)"
# The end of a word that names a secret, and what may stand between it and the value.
NAME_END = NAMES + r"""s?["'`)\]]*"""
ASSIGNS = r"(:?=>?|:)"
LINKS = rf"^({ASSIGNS}|is)$"
# Formats of issued keys, and of values assigned to a secret's name.
KEY_FORMAT = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
VALUE_FORMAT = r"^(?=.*[0-9])[A-Za-z0-9+/_.-]{12,}=*$"
# Shorter values, or values without a digit, are certain only if assigned and no plain word.
ASSIGNED_FORMAT = r"^(?=.*[A-Za-z])(?=.*[0-9+/_.-])[A-Za-z0-9+/_.-]{6,}=*$"
PLAIN_WORD = r"^\p{L}\p{Ll}*$"
# Formats that look like secrets and are none: addresses, numbers, versions, dates.
HARMLESS_FORMAT = r"^([^@]+@[^@]+\.[^@]+|[0-9 ().,:/+-]+|v?[0-9]+(\.[0-9]+)+[a-z0-9-]*|https?:.*|.*(?i:example|sample|dummy|changeme|xxxx).*)$"
_MEASURES = ["length", "digits", "capitals", "marks", "changes", "covered", "named"]


def find_candidates(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """``id, path, word`` (its number in the text, from 0), ``value, name, before, after`` of each candidate."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), SPACES_REGEX, -1)
    w = F.filter(words, lambda x: x != "")
    rows = docs.select(F.col(id).alias("id"), (F.col(path) if path else F.lit("")).alias("path"), w.alias("w")).where(F.size("w") > 0)

    def follows_name(i: Column) -> Column:
        last, own = F.coalesce(F.get("w", i - 1), F.lit("")), F.get("w", i)
        linked = last.rlike(LINKS) & F.coalesce(F.get("w", i - 2), F.lit("")).rlike(NAME_END + "$")
        return ~own.rlike(LINKS) & (last.rlike(f"{NAME_END}{ASSIGNS}?$") | linked | own.rlike(f"{NAME_END}[=:]."))

    def long_with_digit(word: Column) -> Column:
        return (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]")

    places = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: long_with_digit(F.get("w", i)) | follows_name(i))
    around = F.transform(
        places,
        lambda i: F.struct(
            i.alias("word"),
            F.get("w", i).alias("raw"),
            follows_name(i).alias("follows"),
            F.concat_ws(" ", F.get("w", i - 2), F.get("w", i - 1)).alias("before"),
            F.coalesce(F.get("w", i + 1), F.lit("")).alias("after"),
        ),
    )
    named = r"""^(?:["'`({\[]*([A-Za-z_][A-Za-z0-9_.-]*)["'`]?[=:])?"""
    cut = named + r"""["'`(\[]*(.*?)[^A-Za-z0-9=/+]*$"""
    found = rows.select("id", "path", F.explode(around).alias("c")).select("id", "path", "c.*")
    return (
        found.withColumn("name", F.regexp_extract("raw", cut, 1))
        .withColumn("value", F.regexp_extract("raw", cut, 2))
        # A value of marks or other letters only is kept as it stands.
        .withColumn("value", F.when(F.col("follows") & (F.col("value") == ""), F.regexp_extract("raw", named + "(.*)$", 2)).otherwise(F.col("value")))
        .where(long_with_digit(F.col("value")) | F.col("follows") & (F.col("value") != ""))
        .select("id", F.coalesce("path", F.lit("")).alias("path"), "word", "value", "name", "before", "after")
    )


def _named() -> Column:
    return F.concat_ws(" ", "before", "name").rlike(NAMES)


def _secret_format() -> Column:
    assigned = F.col("name").rlike(NAME_END + "$") | F.col("before").rlike(f"{NAME_END} ?{ASSIGNS}$")
    value = F.col("value")
    return value.rlike(KEY_FORMAT) | (_named() & value.rlike(VALUE_FORMAT)) | (assigned & value.rlike(ASSIGNED_FORMAT))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Findings with ``label`` 1 for certain secrets and 0 for certain others; the rest is left out."""
    assigned = (F.col("name") != "") | F.col("before").rlike(f"{ASSIGNS}$")
    harmless = F.col("value").rlike(HARMLESS_FORMAT) | (~assigned & F.col("value").rlike(PLAIN_WORD))
    label = F.when(harmless, 0.0).when(_secret_format(), 1.0).when(~_named() & ~F.col("value").rlike("[0-9].*[0-9].*[0-9]"), 0.0)
    return candidates.withColumn("label", label).where("label IS NOT NULL")


def frequent_triples(docs: DataFrame, text: str = "text") -> list[str]:
    """The letter triples most frequent in all texts."""
    letters = F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}]+", " ")
    words = docs.select(letters.alias("t")).select(F.explode(F.split("t", " ")).alias("word")).where(F.length("word") >= 3).groupBy("word").count()
    triples = words.select("count", F.explode(F.sequence(F.lit(1), F.length("word") - 2)).alias("i"), "word").select(
        "count", F.col("word").substr(F.col("i"), F.lit(3)).alias("triple")
    )
    top = triples.groupBy("triple").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "triple").limit(DICTIONARY_TRIPLES)
    return [r["triple"] for r in top.collect()]


def _measured(candidates: DataFrame, triples: list[str]) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    kinds = value
    for pattern, letter in (("[^A-Za-z0-9]", "."), ("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0")):
        kinds = F.regexp_replace(kinds, pattern, letter)
    known = F.array(*(F.lit(t) for t in triples)) if triples else F.array().cast("array<string>")
    low = F.lower(value)
    hits = F.size(F.filter(F.sequence(F.lit(1), size - 2), lambda i: F.array_contains(known, F.substring(low, i, 3))))
    share = {"digits": "0", "capitals": "A", "marks": "[.]"}
    return candidates.withColumn("kinds", kinds).select(
        *candidates.columns,
        size.cast("double").alias("length"),
        *((F.regexp_count("kinds", F.lit(p)) / size).alias(c) for c, p in share.items()),
        (F.regexp_count("kinds", F.lit(r"(.)(?!\1|$)")) / size).alias("changes"),
        (hits / size).alias("covered"),
        _named().cast("double").alias("named"),
        F.element_at(F.split("before", " "), -1).alias("last"),
    )


def fit_forest(findings: DataFrame, triples: list[str]) -> PipelineModel | None:
    """A random forest on at most ``TRAINING_FINDINGS`` different findings of each label; None without both labels.

    Findings with the same value and surroundings count once, however many texts repeat them.
    """
    context = ["value", "name", "before", "after"]
    different = findings.groupBy("label", *context).agg(F.min("path").alias("path"))
    secrets, others = (
        different.where(F.col("label") == label).orderBy(F.xxhash64(*context), *context).limit(TRAINING_FINDINGS) for label in (1.0, 0.0)
    )
    rows = secrets.unionByName(others)
    table = _measured(rows, triples).persist()
    try:
        if table.select("label").distinct().count() < 2:
            return None
        stages = [
            FeatureHasher(inputCols=["path", "last", "after", "name"], outputCol="hashed", numFeatures=64),
            VectorAssembler(inputCols=[*_MEASURES, "hashed"], outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=17),
        ]
        return Pipeline(stages=stages).fit(table)
    finally:
        table.unpersist()


def scan_secrets(candidates: DataFrame, forest: PipelineModel | None, triples: list[str]) -> DataFrame:
    """Each candidate with its ``score`` and ``secret``, the verdict."""
    if forest is None:
        by_format = _secret_format()
        return candidates.withColumn("score", by_format.cast("double")).withColumn("secret", by_format)
    scored = forest.transform(_measured(candidates, triples)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*candidates.columns, "score", (F.col("score") >= SURE).alias("secret"))
