"""Document fingerprints: the k smallest shingle hashes of a text.

Two fingerprints give estimates of how alike the texts are, how much of one is
in the other and how many distinct shingles each has. The fingerprint of a text
in parts is the merged fingerprints of the parts, but for the shingles across
their borders. Everything here is a Spark expression; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.session import checkpoint_dir

KEPT_HASHES = 64
SHINGLE_WORDS = 5


def bind(value: Column, use: object) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, kept: int = KEPT_HASHES, words: int = SHINGLE_WORDS) -> Column:
    """The ``kept`` smallest distinct shingle hashes of a text, in order.

    Words are lower-cased and separated by white space. A text with fewer than
    ``words`` words is one shingle; a null or blank text has an empty fingerprint.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))

    def shingles(own: Column) -> Column:
        last = F.greatest(F.size(own) - (words - 1), F.least(F.size(own), F.lit(1)))
        return F.transform(
            F.filter(F.sequence(F.lit(0), last), lambda at: at > 0), lambda at: F.xxhash64(F.slice(own, at, F.lit(words)))
        )

    hashes = F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))
    return F.slice(F.sort_array(F.array_distinct(bind(hashes, shingles))), 1, kept)


def merged(first: Column, second: Column, kept: int = KEPT_HASHES) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(first, second)), 1, kept)


def resemblance(first: Column, second: Column, kept: int = KEPT_HASHES) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1); 1 for two empty ones."""
    together = merged(first, second, kept)
    common = F.size(F.array_intersect(together, F.array_intersect(first, second)))
    return F.when((F.size(first) == 0) & (F.size(second) == 0), 1.0).otherwise(common / F.size(together))


def distinct_shingles(own: Column, kept: int = KEPT_HASHES) -> Column:
    """Estimated number of distinct shingles; exact below ``kept``."""
    reach = (F.element_at(own, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(own) < kept, F.size(own).cast("double")).otherwise((kept - 1) / reach)


def containment(part: Column, whole: Column, kept: int = KEPT_HASHES) -> Column:
    """Estimated share of the first text's shingles that the second one has (0 to 1); 1 for an empty first text."""
    alike = resemblance(part, whole, kept)
    common = alike / (1 + alike) * (distinct_shingles(part, kept) + distinct_shingles(whole, kept))
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, kept)))


def as_text(own: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(own, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` with ``next_id``, the next smaller one; the smallest is followed by the largest.

    Ids are dealt into ranges; only each range's ends are looked at together.
    """
    ranged = docs.select("doc_id").where("doc_id is not null").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("part").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    before = F.coalesce(F.lag("most").over(Window.orderBy("part")), F.max("most").over(Window.partitionBy()))
    inner = ranged.withColumn("inner_id", F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return inner.join(ends.select("part", before.alias("edge_id")), "part").select(
        "doc_id", F.coalesce("inner_id", "edge_id").alias("next_id")
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare both with the original and its neighbour.

    The edited copy has the second half of the text replaced by the beginning of
    the next document, in falling order of ``doc_id``. It shows how far the
    fingerprints tell a rewritten document from an unrelated one. A null text
    counts as empty; rows without ``doc_id`` have no place in the order and are left out.
    """
    checkpoint_dir(spark)
    texts = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .where("doc_id is not null")  # written out, so that both joins below read the same shuffled texts
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    sizes = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    )
    wanted = with_next_document(sizes).join(sizes, "doc_id").select(
        F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), F.expr("n_chars div 2").cast("int").alias("n_new")
    )
    heads = texts.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), F.expr("left(text, n_new)").alias("head"), fingerprint(F.col("text")).alias("next")
    )
    edited = texts.join(heads, "doc_id").withColumn(
        "edited", F.expr("concat(left(text, length(text) - length(text) div 2), head)")
    )
    edited = edited.withColumns({"own": fingerprint(F.col("text")), "edited_own": fingerprint(F.col("edited"))})
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited_own")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited_own")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
