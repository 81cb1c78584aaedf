"""From raw documents to token files: the stages of corpus preparation.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the stored tables. ``run`` applies all of them to the stored
documents and writes each stage's result to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from situs.llm import contamination, language, mixing, near_duplicates, token_records
from situs.llm.queries import TOKENIZER_FILE
from situs.session import new_work_path
from situs.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter."""
    model = language.fit_languages(docs)
    # Numbered names, as columns named like the verdict's would be replaced.
    names = {c: f"_{k}" for k, c in enumerate(docs.columns)}
    found = language.identify_languages(docs.toDF(*names.values()), model, text=names["text"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*(F.col(n).alias(c) for c, n in names.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return near_duplicates.first_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out sources to their target weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token record files and return each document's place in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = token_records.write_records(docs, new_work_path(spark, "corpus-tokens"), tokenizer)
    return token_records.read_records(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the stored documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
