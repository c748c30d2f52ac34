"""Remove passages that an earlier document already has, byte for byte.

A passage repeats if any ``length`` bytes in a row also start in a document with
a smaller id. Suffixes are sorted into buckets by their first bytes, and only
buckets that several documents share are refined by what follows:

1. Every position gets an identifier for the bytes that start there. The
   identifier of a longer string is made of those of its two halves, so each
   round reuses the identifiers of the last one at a later offset.
2. Not every suffix is sorted. Of all short strings inside a passage the one with
   the smallest identifier is its anchor, so equal passages have the same
   anchor, and neighbouring passages mostly share theirs. Runs of passages with
   one anchor go into the anchor's bucket.
3. Runs that equal one of an earlier document are settled. Where a bucket holds
   different runs of several documents, their passages are compared one by one.

Each task first settles what repeats among its own documents, so a passage that
a third of all documents hold is shuffled once for each task, not for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.cleanup import shuffle_files_removed
from estatelens.llm.text_arrays import mix, text_slices, utf8
from estatelens.session import checkpoint_dir

PASSAGE_BYTES = 50
ANCHOR_BYTES = 24
# Text for each bucket that is sorted in one go.
BUCKET_BYTES = 8 << 20
RUNS = "bucket int, anchor array<bigint>, run array<bigint>, doc array<bigint>, start array<int>, n array<int>"
RANGES = "doc_id long, start int, n int, settled boolean"


def identifiers(data: np.ndarray, length: int) -> np.ndarray:
    """For each position with ``length`` bytes after it, an identifier that equal strings share."""
    found, size = mix(np.arange(1, 257, dtype=np.uint64))[data], 1
    while size < length:
        step = min(size, length - size)
        found = found[:-step] * np.uint64(0x9FB21C651E98DF25) + found[step:] if len(found) > step else found[:0]
        found ^= found >> np.uint64(31)
        size += step
    return found


def anchor_positions(data: np.ndarray, length: int) -> np.ndarray:
    """For each passage, where its anchor is: the leftmost of its strings with the smallest identifier."""
    short = mix(identifiers(data, ANCHOR_BYTES))
    bits = np.uint64(len(short).bit_length())
    least, size = ((short >> bits) << bits) | np.arange(len(short), dtype=np.uint64), 1
    while size < length - ANCHOR_BYTES + 1:
        step = min(size, length - ANCHOR_BYTES + 1 - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def first_of(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest document among the rows with the same key, for each row."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    last = np.append(np.flatnonzero(new)[1:], len(keys)) - 1
    least, most = np.empty_like(docs), np.empty_like(docs)
    least[order], most[order] = docs[order][new][group], docs[order][last][group] if len(keys) else docs
    return least, most


def packed_rows(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with a list for each column."""
    order = np.argsort(bucket, kind="stable")
    buckets, begins = np.unique(bucket[order], return_index=True)
    bounds = pa.array(np.append(begins, len(bucket)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), *lists], ["bucket", *columns])


def lists(group: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of list columns, one after the other."""
    return [group.column(x).combine_chunks().flatten().to_numpy() for x in names]


def anchored_runs(length: int, buckets: int) -> Callable:
    """A task function that gives all runs of passages with one anchor, dealt into buckets."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            if len(data) < length:
                continue
            ids, passage, anchor = batch.column("doc_id").to_numpy(), identifiers(data, length), anchor_positions(data, length)
            owner = np.repeat(np.arange(len(ids)), np.diff(bounds))[: len(anchor)]
            whole = np.arange(length, len(data) + 1) <= bounds[owner + 1]
            same = np.zeros(len(anchor) + 1, bool)  # whether a passage goes on with the run before it
            same[1:-1] = (anchor[1:] == anchor[:-1]) & whole[1:] & whole[:-1] & (owner[1:] == owner[:-1])
            start = np.flatnonzero(whole & ~same[:-1])
            end = np.flatnonzero(whole & ~same[1:])
            n = (end - start + 1).astype(np.int32)
            run = mix(passage[start] * np.uint64(3) + passage[end]) + (64 * (anchor[start] - start) + n).astype(np.uint64)
            short = identifiers(data, ANCHOR_BYTES)[anchor[start]]
            doc = ids[owner[start]]
            # What repeats an earlier document of this slice needs no comparison; a negative n says so.
            known = doc > first_of(run, doc)[0]
            key = np.where(known, mix(doc.astype(np.uint64)), short)
            yield packed_rows(
                ((key >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32),
                {
                    "anchor": short.view(np.int64),
                    "run": run.view(np.int64),
                    "doc": doc,
                    "start": (start - bounds[owner[start]]).astype(np.int32),
                    "n": np.where(known, -n, n),
                },
            )

    return find


def settle_runs(group: pa.Table) -> pa.Table:
    """Runs of a bucket that repeat an earlier document, and those whose passages must be compared."""
    anchor, run, doc, start, n = lists(group, "anchor", "run", "doc", "start", "n")
    repeats = n < 0
    new = np.flatnonzero(~repeats)
    repeats[new] = doc[new] > first_of(run[new], doc[new])[0]
    open_rows = np.flatnonzero(~repeats)
    low, high = first_of(anchor[open_rows], doc[open_rows])
    unsettled = open_rows[low != high]
    take = np.concatenate([np.flatnonzero(repeats), unsettled])
    settled = np.arange(len(take)) < len(take) - len(unsettled)
    return pa.table({"doc_id": doc[take], "start": start[take], "n": np.abs(n[take]), "settled": settled})


def single_passages(length: int, buckets: int) -> Callable:
    """A task function that gives each passage of the unsettled runs by itself, dealt into buckets."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            starts, counts = (batch.column(x).flatten().to_numpy() for x in ("starts", "counts"))
            owner = np.repeat(np.arange(batch.num_rows), batch.column("starts").value_lengths().to_numpy())
            owner = np.repeat(owner, counts)
            start = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            passage = identifiers(data, length)[start + bounds[owner]]
            yield packed_rows(
                ((passage >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32),
                {"run": passage.view(np.int64), "doc": batch.column("doc_id").to_numpy()[owner], "start": start.astype(np.int32)},
            )

    return find


def settle_passages(group: pa.Table) -> pa.Table:
    """Passages of a bucket that an earlier document has."""
    run, doc, start = lists(group, "run", "doc", "start")
    found = np.flatnonzero(doc > first_of(run, doc)[0])
    n = np.ones(len(found), np.int32)
    return pa.table({"doc_id": doc[found], "start": start[found], "n": n, "settled": n > 0})


def cut_passages(length: int) -> Callable:
    """A task function that removes the repeated passages of each text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            edges = np.zeros(len(data) + 1, np.int64)
            starts, counts = (batch.column(x).flatten().to_numpy() for x in ("starts", "counts"))
            begin = np.repeat(bounds[:-1], batch.column("starts").value_lengths().to_numpy()) + starts
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + counts - 1 + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            borders = bounds[:-1][np.diff(bounds) > 0]
            first[borders] = gone[borders]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, first))
            left = np.append(0, np.cumsum(~gone))[bounds]
            kept = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (np.diff(bounds), removed, spans)), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def cut_repeats(spark: SparkSession, docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte of ``text`` that lies in ``length`` bytes which also start in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and ``kept``,
    the remaining UTF-8 bytes, which may end inside a character. What repeats is
    judged on the texts as they come in. Null texts count as empty; a text shorter
    than ``length`` keeps everything, as does a row without ``doc_id``. Rows that
    share a ``doc_id`` are taken as copies of one document.
    """
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def by_document(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("x")).select("doc_id", "x.start", "x.n").toDF("doc_id", "starts", "counts")

    with shuffle_files_removed(spark):
        runs = texts.where("doc_id is not null").mapInArrow(anchored_runs(length, buckets), RUNS)
        runs = runs.groupBy("bucket").applyInArrow(settle_runs, RANGES).checkpoint()
        passages = texts.join(by_document(runs.where("not settled")).hint("shuffle_hash"), "doc_id").mapInArrow(
            single_passages(length, buckets), "bucket int, run array<bigint>, doc array<bigint>, start array<int>"
        )
        passages = passages.groupBy("bucket").applyInArrow(settle_passages, RANGES).checkpoint()
    found = by_document(runs.where("settled").union(passages).distinct())
    return texts.join(found.hint("shuffle_hash"), "doc_id", "left").withColumns(
        {x: F.coalesce(x, F.array().cast("array<int>")) for x in ("starts", "counts")}
    ).mapInArrow(cut_passages(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that earlier documents have are gone."""
    cut = cut_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
