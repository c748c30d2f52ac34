"""Find secrets in texts: assigned passwords and tokens, access keys, keys in hex, and other random strings.

Plain patterns give the certain spans. Any other long string without spaces is a
candidate: a window slides over it, and the Shannon entropy of the window's
characters tells random strings from names and words. How much entropy is
suspicious depends on the characters that the string is made of. Strings on an
allow list, such as identifiers and placeholders, are no secrets.
Everything here is a Spark expression; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Certain secrets by kind. Of an assignment, the value must have six characters or more.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CERTAIN = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LEAST_VALUE = 6
# Other candidates, and their kind.
RANDOM, CANDIDATE = "random", "[A-Za-z0-9+/_=-]{20,}"
KINDS = (*CERTAIN, RANDOM)
# What a text must have for any of the patterns to match.
WORTH = rf"(?i)passw|secret|token|api_?key|(?<![A-Z0-9+/_=-]){CANDIDATE}"

WINDOW = 20
# Characters of a string that the window passes in one go. Finding a character takes longer the further it is from the start.
PIECE = 500
# Bits a character from which a window is random, by the characters of the whole string. The first that fits counts.
ENTROPY = (("[0-9]+", None), ("[0-9a-f]+|[0-9A-F]+", 3.0), ("[0-9a-z]+|[0-9A-Z]+", 3.6), (".+", 3.8))
# Whole strings that are no secrets however random they look.
ALLOWED = (
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # identifiers in groups
    "[+/_=-]*([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*+[+/_=-]*",  # words and numbers, joined
    ".*(?i:example|sample|placeholder|dummy|changeme|abcdef|012345|123456|xxxx).*",
    "sha(1|256|384|512)-.*",  # digests of files
)


def characters(text: Column, one: Column) -> Column:
    """How often a character occurs in a text."""
    return F.length(text) - F.length(F.replace(text, one, F.lit("")))


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``width`` neighbouring characters.

    With n(x) of each character x in a window, its entropy is log2(width) minus the
    sum of n(x) log2 n(x), divided by width. As the window moves on, only the terms
    of the character that leaves and of the one that enters change. Long texts are
    taken in pieces that go on into the next one by all but one of a window's characters.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def least(piece: Column) -> Column:
        def move(state: Column, at: Column) -> Column:
            leaving = F.substring(piece, at - width, F.lit(1))
            staying = F.substring(piece, F.greatest(at - width + 1, F.lit(1)), F.least(at - 1, F.lit(width - 1)))
            left, entered = characters(staying, leaving), characters(staying, F.substring(piece, at, F.lit(1)))
            total = state["total"] + term(entered + 1) - term(entered) - F.when(at > width, term(left + 1) - term(left)).otherwise(0.0)
            return F.struct(total.alias("total"), F.when(at >= width, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, move, lambda state: state["least"])

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    following = F.concat(F.slice(pieces, F.lit(2), F.size(pieces)), F.array(F.lit("")))
    joined = F.zip_with(pieces, following, lambda piece, after: F.concat(piece, F.substring(after, 1, width - 1)))
    return F.log2(F.lit(float(width))) - F.array_min(F.transform(joined, least)) / width


def looks_random(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate is random for its kind of characters and on no allow list."""
    suspicious = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY):
        suspicious = F.when(text.rlike(f"^({pattern})$"), F.lit(bits).cast("double")).otherwise(suspicious)
    known = F.lit(False)
    for pattern in allowed:
        known = known | text.rlike(f"^({pattern})$")
    return F.when(known | suspicious.isNull(), False).otherwise(window_entropy(text) >= suspicious)


def matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    return F.transform(
        found, lambda x, at: F.struct(F.lit(kind).alias("kind"), at.alias("place"), F.length(F.get(between, at)).alias("gap"), x.alias("found"))
    )


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Spans of secrets in every text.

    Returns for each row of ``docs`` its ``doc_id`` and ``spans``, an array of
    ``start, kind, end, certain`` by start and kind, where ``kind`` is a position in
    ``KINDS``. Positions count characters; ``end`` is the first one after the span.
    Random strings that touch a certain span are left out. ``allowed`` has patterns of
    whole strings that are no secrets; certain spans stay. Null and empty texts have
    no spans. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    found = F.concat(*[matches(F.col("text"), k, p) for k, p in enumerate([*CERTAIN.values(), CANDIDATE])])
    value = F.regexp_extract("found", ASSIGNED, 2)
    own = Window.partitionBy("row", "kind").orderBy("place")
    near = Window.partitionBy("row").orderBy("start", "kind")
    certain = F.col("kind") < len(CERTAIN)
    reached = F.max(F.when(certain, F.col("end"))).over(near.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(certain, F.col("start"))).over(near.rowsBetween(1, Window.unboundedFollowing))
    alone = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    valid = (
        F.when(F.col("kind") == 0, F.length(value) >= LEAST_VALUE)
        .when(certain, True)
        .otherwise(looks_random(F.col("found"), allowed))
    )
    return (
        texts.select("row", "doc_id", F.explode_outer(F.when(F.col("text").rlike(WORTH), found)).alias("x"))
        .select("row", "doc_id", "x.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(own))
        .withColumn("start", F.col("end") - F.length("found"))
        .withColumn("valid", F.coalesce(valid, F.lit(False)))
        # Rows without a valid span stand for their texts until the end.
        .withColumns({x: F.when(F.col("valid"), F.col(x)) for x in ("start", "kind", "end")})
        .withColumn("alone", certain | alone)
        .groupBy("row", "doc_id")
        .agg(
            F.array_sort(
                F.collect_list(F.when(F.col("valid") & F.col("alone"), F.struct("start", "kind", "end", certain.alias("certain"))))
            ).alias("spans")
        )
        .drop("row")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the certain spans, and all spans as text."""
    spans = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    certain = F.filter("spans", lambda x: x["certain"])
    return spans.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(CERTAIN)],
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
