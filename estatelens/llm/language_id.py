"""Language identification with bitmask filters of byte n-grams.

One table of 64-bit masks serves all languages: bit *l* of a mask belongs to
language *l*. An n-gram is looked up in two places, and the masks' common bits
are the languages that use it. Per text, each language's bits are counted,
corrected for those that would be set by chance, and the best count decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import mix, text_slices, utf8

GRAM_BYTES = 4
SLOT_BITS = 18
# Documents of each language that the filters are fitted on, about.
FIT_DOCUMENTS = 4000
# A language uses an n-gram if it is at least this common there, against the language where it is most common.
USED_SHARE = 0.35
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """Masks of all languages: one row for every 64 languages, a column for each slot."""

    languages: list[str]
    masks: np.ndarray

    def chance(self, language: int) -> float:
        """Share of unknown n-grams for which both places have the language's bit set."""
        bits = (self.masks[language // 64] >> np.uint64(language % 64)) & np.uint64(1)
        return float(bits.mean()) ** 2


def padded(text: str) -> F.Column:
    """Lower-case text between spaces, so that short words have n-grams too."""
    return F.concat(F.lit("  "), F.lower(F.col(text).cast("string")), F.lit("  "))


def gram_codes(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, with everything in ASCII but letters taken as a space."""
    plain = np.arange(256, dtype=np.uint32)
    plain[:128] = ord(" ")
    plain[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    codes = plain[data]
    grams = codes[: max(0, len(codes) - GRAM_BYTES + 1)].copy()
    for k in range(1, GRAM_BYTES):
        grams |= codes[k : k + len(grams)] << np.uint32(8 * k)
    return grams


def places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    spread = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    low = np.uint64((1 << SLOT_BITS) - 1)
    return ((spread >> np.uint64(40)) & low).astype(np.int64), ((spread >> np.uint64(20)) & low).astype(np.int64)


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold each n-gram."""
    for batch in text_slices(batches):
        data, bounds = utf8(batch.column("text"))
        grams = gram_codes(data)
        inside = np.ones(len(data), bool)
        for k in range(1, GRAM_BYTES):  # n-grams that would reach into the next text
            inside[bounds[1:] - k] = False
        languages = batch.column("lang").dictionary_encode()
        owner = np.repeat(languages.indices.to_numpy(), np.diff(bounds))[: len(grams)]
        pairs = (owner.astype(np.uint64) << np.uint64(32) | grams)[inside[: len(grams)]]
        pairs, counts = np.unique(pairs, return_counts=True)
        names = languages.dictionary.take(pa.array((pairs >> np.uint64(32)).astype(np.int64)))
        codes = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(counts)], ["lang", "gram", "n"])


def fit_filters(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageFilters:
    """Fit the filters on about ``documents`` texts of each language, drawn at random with a fixed seed.

    ``labelled`` needs ``text`` and ``lang``; rows where either is null are left out.
    """
    labelled = labelled.select(padded("text").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {x["lang"]: x["count"] for x in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1 << SLOT_BITS), np.uint64))
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    share = F.create_map(*[F.lit(y) for x in languages for y in (x, documents / sizes[x])])
    sample = labelled.where(F.rand(seed=7) < share[F.col("lang")])
    used = (
        sample.mapInArrow(count_grams, "lang string, gram long, n long")
        .groupBy("gram", "lang")
        .agg(F.sum("n").alias("n"))
        .where("n > 2")
        .toPandas()
    )
    used["share"] = used.n / used.groupby("lang").n.transform("sum")
    used = used[used.share >= USED_SHARE * used.groupby("gram").share.transform("max")]
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    number = used.lang.map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
    for slots in places(used.gram.to_numpy(np.int64)):
        np.bitwise_or.at(masks, (number // 64, slots), np.uint64(1) << (number % 64).astype(np.uint64))
    return LanguageFilters(languages, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` (0 to 1) is the share of the text's n-grams that the language uses,
    corrected for chance. A null text or one without a letter gets ``und`` and 0,
    as does every text if the filters know no language. A text that no language
    fits gets the most common language and 0. Equal counts go to the more common
    language. ``docs`` must have no columns named ``lang_pred`` or ``score``.
    """
    chances = [filters.chance(k) for k in range(len(filters.languages))]
    names = np.array([*filters.languages, UNKNOWN], object)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, PADDED):
            data, bounds = utf8(batch.column(PADDED))
            total = np.maximum(np.diff(bounds) - GRAM_BYTES + 1, 0)
            hits = np.zeros((len(names), batch.num_rows))
            full = np.flatnonzero(total)
            first, second = places(gram_codes(data))
            # Sums up to each text's last whole n-gram: every other segment is what reaches into the next text.
            cuts = np.stack([bounds[full], bounds[full] + total[full]], axis=1).ravel()
            cuts = cuts[:-1] if len(cuts) and cuts[-1] >= len(first) else cuts
            for row, masks in enumerate(filters.masks if len(full) else ()):
                common = masks[first] & masks[second]
                for bit in range(min(64, len(filters.languages) - 64 * row)):
                    known = ((common >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
                    k = 64 * row + bit
                    count = np.add.reduceat(known, cuts, dtype=np.int64)[::2]
                    hits[k, full] = (count - total[full] * chances[k]) / (1 - chances[k]) / total[full]
            best = hits[:-1].argmax(axis=0) if len(chances) else np.zeros(batch.num_rows, np.int64)
            best = np.where(batch.column(LETTERS).to_numpy(zero_copy_only=False) & bool(chances), best, len(names) - 1)
            score = np.clip(hits[best, np.arange(batch.num_rows)], 0, 1)
            kept = [x for x in batch.schema.names if x not in (PADDED, LETTERS)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in kept), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                [*kept, "lang_pred", "score"],
            )

    columns = "".join(f"`{x.name}` {x.dataType.simpleString()}, " for x in docs.schema)
    return docs.select(
        "*", F.coalesce(padded(text), F.lit("")).alias(PADDED), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias(LETTERS)
    ).mapInArrow(identify, f"{columns}lang_pred string, score double")


# Working columns beside those of the input.
PADDED, LETTERS = "_padded_text", "_has_letters"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), F.lit(False)).alias("held_out")
    )
    filters = fit_filters(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop("text")
