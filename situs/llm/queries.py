"""One function per operator over a folder of stored tables, with production parameters.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from situs.llm import contamination, language, mixing, near_duplicates, private_data, quality, repeated_passages, secret_scan, token_records
from situs.session import ensure_checkpoint_dir, new_work_path
from situs.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model that saw only two thirds of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit_languages(docs.where("NOT held_out"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", F.size("lang_spans").alias("n_spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of each document: its least doc_id and its size."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents", ["doc_id", "text"]))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items found."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document."""
    return mixing.mix_sizes(read_table(spark, root, "documents", ["doc_id", "text", "source"]))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, from the record files written."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = token_records.write_records(docs, new_work_path(spark, "token-records"), tokenizer)
    read = token_records.read_records(files)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule failures and learned verdict of each document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    trees = quality.fit_quality(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))
    return quality.judge_quality(docs, trees).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal identifiers in each document."""
    found = private_data.find_private_data(read_table(spark, root, "documents", ["doc_id", "text"]))
    names = F.array(*(F.lit(k) for k in private_data.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [
        (F.size("fixed") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(private_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every string that looks like a secret, with the forest's verdict."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    candidates = secret_scan.find_candidates(docs, path="source").checkpoint()
    triples = secret_scan.frequent_triples(docs)
    forest = secret_scan.fit_forest(secret_scan.label_by_format(candidates), triples)
    found = secret_scan.scan_secrets(candidates, forest, triples)
    return found.select(F.col("id").alias("doc_id"), "word", "value", "score", "secret")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of documents before it."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
