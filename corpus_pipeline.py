"""Turn raw documents into token ids for language-model training.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and works on all of them. The last one returns token
ids. :func:`run` writes every stage's result as Parquet and reads it again, so
that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.byte_pairs import encode_texts, read_ranks
from estatelens.llm.decontamination import find_items
from estatelens.llm.language_id import UNKNOWN, fit_filters, identify_languages
from estatelens.llm.near_dedup import near_duplicates
from estatelens.llm.personal_data import fit_trees, redact_personal_data
from estatelens.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty or without a letter. A missing ``lang`` is filled in.

    Rows that are equal in all columns count once.
    """
    # Other names for the table's own columns keep them apart from those of the prediction.
    own = {name: f"_{at}" for at, name in enumerate(docs.columns)}
    found = identify_languages(docs.distinct().toDF(*own.values()), fit_filters(docs), own["text"]).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn(own["lang"], F.coalesce(own["lang"], "lang_pred")).select(*own.values()).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document of each group of near duplicates. Documents without a ``doc_id`` stay."""
    return docs.join(near_duplicates(spark, docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table. Documents without a ``doc_id`` stay."""
    found = find_items(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("size(hits) > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return redact_personal_data(docs, fit_trees(spark, docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, and their number."""
    return encode_texts(docs, read_ranks()).withColumn("n_tokens", F.expr("cast(length(token_ids) / 4 as long)"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored below ``spark.checkpoint.dir``."""
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
