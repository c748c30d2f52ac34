"""Token counts of texts, kept in a table by content so that no text is counted twice.

Texts are looked up by the digest of their normalised content and the digest
of the tokenizer. Only distinct texts without a stored count are tokenized;
their counts are appended to the table.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import text_slices
from estatelens.session import work_dir

# How sentencepiece writes a space; a text may hold either character.
SPACE_MARK = "▁"
CACHED_WORDS = 1 << 20
CACHED_LENGTH = 64
COUNT_SCHEMA = "content binary, tokenizer string, n_tokens long"


def words_are_separate(tokenizer: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece reaches across the space before a word, so that a text's count is the sum over its words."""
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces) and tokenizer.normalize("A  Å\t") in (
        f"{SPACE_MARK}A{SPACE_MARK * 2}Å\t"
    )


class WordCounts(dict):
    """Tokens of each word seen so far, a word being what follows a space that ends another word."""

    def __init__(self, tokenizer: sentencepiece.SentencePieceProcessor) -> None:
        self.encode = tokenizer.encode
        self[""] = len(self.encode("a ")) - len(self.encode("a"))  # a space with nothing after it

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word))
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[word] = count
        return count


def text_counter(model: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of one text."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    if not words_are_separate(tokenizer):
        return lambda text: len(tokenizer.encode(text))
    counts, word_end = WordCounts(tokenizer), re.compile(r"(?<=[^ ]) ")

    def count(text: str) -> int:
        if not text:
            return 0
        plain = "  " not in text and text[0] != " "
        return sum(map(counts.__getitem__, text.split(" ") if plain else word_end.split(text)))

    return count


def count_tokens(spark: SparkSession, docs: DataFrame, model: bytes, cache_dir: str) -> DataFrame:
    """Count every text's tokens, without begin, end or other special tokens.

    ``model`` is a sentencepiece model file's content. ``cache_dir`` is a folder
    that all executors reach; counts found there are used, new ones appended.
    Returns ``doc_id, n_bytes, n_tokens`` for each row of ``docs``. A null text
    counts as empty and has no tokens. Rows without ``doc_id`` and repeated rows
    are counted like others. Other columns are ignored.
    """
    version = hashlib.sha256(model).hexdigest()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2(F.replace("text", F.lit(SPACE_MARK), F.lit(" ")), 256))
    )

    def stored() -> DataFrame:
        try:
            counts = spark.read.schema(COUNT_SCHEMA).parquet(cache_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            counts = spark.createDataFrame([], COUNT_SCHEMA)
        return counts.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def count_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(model)
        for batch in text_slices(batches):
            counts = pa.array([count(x.replace(SPACE_MARK, " ")) for x in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content"), counts], ["content", "n_tokens"])

    # One row stands for each content: text itself is moved once and never aggregated.
    missing = (
        texts.groupBy("content")
        .agg(F.min("doc_id").alias("one"))
        .join(stored().select("content"), "content", "left_anti")
        .withColumnRenamed("content", "wanted")
    )
    new = texts.join(
        missing.hint("shuffle_hash"), (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("one"))
    ).select("content", "text")
    new.mapInArrow(count_all, "content binary, n_tokens long").select(
        "content", F.lit(version).alias("tokenizer"), "n_tokens"
    ).write.mode("append").parquet(cache_dir)
    return (
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
        .join(stored(), "content", "left")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, cache_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Token counts of every document, and whether they exceed ``limit``.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. Without ``cache_dir`` the counts go to a new folder,
    so nothing is reused from earlier runs; name one to keep them.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(spark, docs, model, cache_dir or work_dir(spark, f"token-counts-{uuid.uuid4().hex}"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
