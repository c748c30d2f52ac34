"""Recognise license texts by the digest of their canonical form.

Case, punctuation, white space, copyright lines and spellings that mean the same
do not count. What is left of a text is digested and looked up among the digests
of known licenses by a hash join. The whole text of a document is looked up, and
so are every line and every paragraph, which finds notices inside other text
however their lines are broken.
Everything here is a Spark expression; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.license_texts import KNOWN_LICENSES

# Spellings that mean the same in a license, each with the one that is kept.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "authorisation": "authorization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "per cent": "percent",
    "wilful": "willful",
    "v 2 0": "version 2 0",
    "v 3": "version 3",
    "https": "http",
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
}

# Lines without a letter or digit, such as empty ones in a comment, end a paragraph.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
# A line that names a copyright holder; signs such as those of a comment may come first.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\r\n]*?(copyright\b(?! (notice|holder|owner))|\(c\)|©).*$"


def canonical(text: Column) -> Column:
    """A license text without what may differ between copies."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    for other, kept in EQUIVALENT_WORDS.items():
        padded = F.replace(padded, F.lit(f" {other} "), F.lit(f" {kept} "))
    return F.trim(padded)


def digest(text: Column) -> Column:
    """Digest of a text's canonical form; null if nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def scan_licenses(spark: SparkSession, docs: DataFrame, known: Mapping[str, Sequence[str]] = KNOWN_LICENSES) -> DataFrame:
    """The license that a document is, and those that its lines and paragraphs name.

    Returns for each row of ``docs``: ``doc_id``, ``license`` (null unless the whole
    text is a known license) and ``notices``, the sorted distinct licenses of
    single lines and paragraphs. Null and empty texts match nothing. Other columns are ignored.
    ``known`` maps license names to their texts.
    """
    rows = [(name, text) for name, texts in known.items() for text in texts]
    names = spark.createDataFrame(rows, "name string, text string").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("name").alias("name"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    text = F.coalesce("text", F.lit(""))
    paragraphs = F.split(text, PARAGRAPH_END)
    # A paragraph of one line is among the lines, and one that is all of the text is looked up as such.
    wrapped = F.when(F.size(paragraphs) > 1, F.filter(paragraphs, lambda x: F.contains(x, F.lit("\n")))).otherwise(F.array().cast("array<string>"))
    parts = texts.select("row", "doc_id", F.posexplode(F.concat(F.array(text), F.split(text, "\n"), wrapped)).alias("part", "text"))
    return (
        parts.select("row", "doc_id", "part", digest(F.col("text")).alias("digest"))
        .join(F.broadcast(names), "digest", "left")  # as many rows as the mapping has texts
        .where("part = 0 or name is not null")
        .groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("part") == 0, F.col("name"))).alias("license"),
            F.sort_array(F.collect_set(F.when(F.col("part") > 0, F.col("name")))).alias("notices"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of the ``documents`` table: whole texts and notices inside them."""
    return scan_licenses(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
