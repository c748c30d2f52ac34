"""Find benchmark passages in documents: a prefix-filtered set join with exact confirmation.

1. Every benchmark item is cut into windows of consecutive words, and every
   window into its shingles. A document can hold a window only if it holds all
   of its shingles, so one shingle is a sufficient prefix of a window. One scan
   of the documents counts how often each shingle occurs, and each window keeps
   its rarest one; windows with a shingle that occurs nowhere are out.
2. A second scan emits the places where such a rare shingle stands, with the
   words around it. They are joined to the windows on the shingle; a window
   must fit between the document's first and last word and match word by word.

Both scans skip nearly all words with a bitmap of fixed size, built from the
benchmark's shingles. A larger benchmark fills it further, which lets more
places through to the join but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import ascii_fold, combine, span_hashes, text_slices, utf8, word_spans
from estatelens.session import checkpoint_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BITMAP_BITS = 1 << 24


def words_of(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, word starts and ends, each text's first word, and word hashes.

    A word is a run of ASCII digits, letters and characters beyond ASCII.
    """
    data, bounds = utf8(batch.column(column))
    in_word = np.ones(256, bool)
    in_word[:128] = [chr(x).isalnum() for x in range(128)]
    data = ascii_fold()[data]
    starts, ends, first = word_spans(data, bounds, in_word)
    return data, starts, ends, first, span_hashes(data, starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word."""
    found = words + np.uint64(size)
    for k in range(1, size):
        found = combine(found[:-1], words[k:]) if len(found) > 1 else found[:0]
    return found


def item_windows(window: int) -> object:
    """A task function that lists each item's windows with all their shingles."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first, hashes = words_of(batch, "text")
            rows = []
            for item, begin, end in zip(batch.column("item_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                words = [data[a:b].tobytes().decode() for a, b in zip(starts[begin:end], ends[begin:end], strict=True)]
                size = min(SHINGLE_WORDS, len(words))
                own = shingle_hashes(hashes[begin:end], size).astype(np.int64).tolist() if words else []
                length = min(window, len(words))
                for at in range(len(words) - length + 1 if words else 0):
                    for offset in range(length - size + 1):
                        rows.append((item, " ".join(words[at : at + length]), length, size, offset, own[at + offset]))
            names = ["item_id", "phrase", "length", "size", "offset", "shingle"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], WINDOW_ARROW)

    return cut


WINDOW_ARROW = pa.schema(
    [("item_id", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("size", pa.int32()), ("offset", pa.int32()), ("shingle", pa.int64())]
)


class ShingleBitmap:
    """Which shingles may be among the given ones; at most ``BITMAP_BITS`` bits, whatever their number."""

    def __init__(self, shingles: DataFrame) -> None:
        slot = F.expr(f"shingle & {BITMAP_BITS - 1}L")
        filled = (
            shingles.select("size", slot.alias("slot"))
            .groupBy("size", F.expr("slot div 64").alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
            .toPandas()
        )
        self.cells = {}
        for size, own in filled.groupby("size"):
            cells = np.zeros(BITMAP_BITS // 64, np.uint64)
            cells[own["cell"].to_numpy(np.int64)] = own["bits"].to_numpy(np.int64).view(np.uint64)
            self.cells[int(size)] = cells

    def places(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each shingle size: word positions where a listed shingle may stand, the texts, and the shingles."""
        for size, cells in self.cells.items():
            found = shingle_hashes(words, size)
            slot = found & np.uint64(BITMAP_BITS - 1)
            at = np.flatnonzero((cells[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1))
            text = np.searchsorted(first, at, "right") - 1
            whole = at + size <= first[text + 1]
            yield size, at[whole], text[whole], found[at[whole]].astype(np.int64)


def count_shingles(bitmap: ShingleBitmap) -> object:
    """A task function that counts the listed shingles of all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, _, _, first, hashes = words_of(batch, "text")
            for size, _, _, found in bitmap.places(hashes, first):
                found, counts = np.unique(found, return_counts=True)
                sizes = np.full(len(found), size, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes), pa.array(counts)], ["shingle", "size", "n"])

    return count


def candidate_places(bitmap: ShingleBitmap, window: int) -> object:
    """A task function that gives one row for each text, and one for each place where a listed shingle may stand."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, first, hashes = words_of(batch, "text")
            n_words, every = np.diff(first), np.arange(batch.num_rows)
            parts = [(every, np.zeros(len(every), np.int32), batch.column("row").to_numpy(), 0 * every, 0 * every, [None] * len(every))]
            for size, at, text, found in bitmap.places(hashes, first):
                low = np.maximum(at - (window - size), first[text])
                high = np.minimum(at + window, first[text + 1])
                around = [
                    " ".join(data[a:b].tobytes().decode() for a, b in zip(starts[i:j], ends[i:j], strict=True))
                    for i, j in zip(low.tolist(), high.tolist(), strict=True)
                ]
                parts.append((text, np.full(len(at), size, np.int32), found, at - first[text], low - first[text], around))
            text, size, shingle, at, low = (np.concatenate(x) for x in list(zip(*parts, strict=True))[:-1])
            around = pa.array([x for part in parts for x in part[-1]], pa.string())
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(owner),
                    batch.column("doc_id").take(owner),
                    *map(pa.array, (n_words[text], size, shingle, at, low)),
                    around,
                ],
                ["row", "doc_id", "n_words", "size", "shingle", "at", "low", "around"],
            )

    return find


def find_items(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Which windows of ``items`` (``item_id, text``) occur in ``docs``, and where.

    A window is ``window`` consecutive words of an item; an item with fewer words
    is one window. Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (the windows' places as sorted distinct
    ``[first word, word after the last]`` pairs) and ``item_ids`` (sorted as
    strings). Null texts have no words; items without words or without
    ``item_id`` are left out; repeated items count once.
    """
    checkpoint_dir(spark)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    windows = (
        items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .dropna()
        .mapInArrow(item_windows(window), "item_id string, phrase string, length int, size int, offset int, shingle long")
        .checkpoint()
    )
    counts = (
        texts.select("text")
        .mapInArrow(count_shingles(ShingleBitmap(windows)), "shingle long, size int, n long")
        .groupBy("shingle", "size")
        .agg(F.sum("n").alias("n"))
    )
    prefixes = (
        windows.join(counts, ["shingle", "size"], "left")
        .groupBy("phrase", "length", "size")
        .agg(
            F.min_by(F.struct("shingle", "offset"), F.struct("n", "shingle", "offset")).alias("rarest"),
            F.collect_set("item_id").alias("items"),
            F.bool_and(F.col("n").isNotNull()).alias("possible"),
        )
        .where("possible")
        .select("phrase", "length", "size", "items", "rarest.shingle", "rarest.offset")
        .checkpoint()
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = texts.mapInArrow(
        candidate_places(ShingleBitmap(prefixes), window),
        f"row long, doc_id {kind}, n_words long, size int, shingle long, at long, low long, around string",
    )
    begin = F.col("at") - F.col("offset")
    matches = (begin >= F.col("low")) & (begin + F.col("length") <= F.col("n_words"))
    same = F.expr("array_join(slice(split(around, ' '), cast(at - offset - low + 1 as int), length), ' ') = phrase")
    return (
        places.join(prefixes, ["shingle", "size"], "left")
        .withColumn("found", F.when(matches, same))
        .groupBy("row", "doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set(F.when(F.col("found"), F.array(begin, begin + F.col("length"))))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("found"), F.col("items")))))).alias("item_ids"),
        )
        .drop("row")
    )


def hit_words(hits: str) -> F.Column:
    """Number of words that sorted ``[first, after last]`` pairs cover together."""
    step = (
        "(sum, x) -> named_struct('n', sum.n + greatest(0L, x[1] - greatest(x[0], sum.upto)), 'upto', greatest(sum.upto, x[1]))"
    )
    return F.expr(f"aggregate({hits}, named_struct('n', 0L, 'upto', 0L), {step}, sum -> sum.n)")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words inside passages of the ``benchmark`` table and the items they come from."""
    found = find_items(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).withColumn("n_hit", hit_words("hits"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
