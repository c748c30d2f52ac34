"""Near-duplicate documents by an LSH forest, confirmed on whole shingle sets.

1. Every text becomes its set of distinct word shingles, a MinHash signature
   and a digest of the set. Texts with equal sets form a class, and only the
   class's smallest document goes on.
2. The signature is cut into several labels, one for each tree of the forest.
   Sorted by label, the document beside another one is the one with the
   longest common prefix, so each region of the order is searched just as deep
   as its density asks: a lone document meets a neighbour that shares one or
   two hashes, one in a crowd a neighbour that shares nearly all. Neighbours
   whose sketches look alike are joined into candidate clusters.
3. Inside a candidate cluster all sets are compared in full. Large clusters are
   dealt into blocks, and each pair of blocks is its own group, so no task
   holds more than two blocks. Only links that join something new leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import ascii_fold, combine, mix, span_hashes, text_slices, utf8, word_spans
from estatelens.operators.components import connected_components
from estatelens.session import checkpoint_dir

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
TREES = 16
DEPTH = 8
# Sketch bits (one of each signature hash) that neighbours must share at least.
# Unrelated texts share half of them, texts at similarity 0.8 nine tenths.
ALIKE_BITS = 0.75
BLOCK_DOCUMENTS = 512
# Columns of the block comparison's matrix at a time.
MATRIX_COLUMNS = 1 << 12


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text with fewer words is one shingle; one without words has none."""
    data, bounds = utf8(batch.column("text"))
    in_word = np.ones(256, bool)
    in_word[list(WHITE_SPACE)] = False
    starts, ends, first = word_spans(data, bounds, in_word)
    hashes = span_hashes(data, starts, ends, ascii_fold())
    shingles = hashes
    for k in range(1, size):
        shingles = combine(shingles[:-1], hashes[k:]) if len(shingles) > 1 else shingles[:0]
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= size:
            own = np.sort(shingles[begin : end - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > begin:
            whole = hashes[begin : begin + 1]
            for k in range(begin + 1, end):
                whole = combine(whole, hashes[k : k + 1])
            yield mix(whole + np.uint64(end - begin))
        else:
            yield shingles[:0]


def signatures(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest, tree labels and bit sketch of every text."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in text_slices(batches):
        sets = list(shingle_sets(batch, size))
        counts = np.array([len(x) for x in sets], np.int64)
        full = np.flatnonzero(counts)
        least = np.zeros((len(full), TREES * DEPTH), np.uint32)
        if len(full):
            flat = np.concatenate(sets)
            begins = (np.cumsum(counts) - counts)[full]
            for k, factor in enumerate(factors):
                least[:, k] = np.minimum.reduceat((flat * factor) >> np.uint64(32), begins)
        spread = mix(least.astype(np.uint64))
        labels = np.zeros((len(sets), TREES * DEPTH), ">u2")
        labels[full] = (spread & np.uint64(0xFFFF)).astype(">u2")
        bits = np.zeros((len(sets), TREES * DEPTH // 8), np.uint8)
        bits[full] = np.packbits((spread >> np.uint64(40)) & np.uint64(1), axis=1) if len(full) else 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(counts),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([x.tobytes() for x in labels], pa.binary()),
                pa.array([x.tobytes() for x in bits], pa.binary()),
            ],
            ["doc_id", "n_shingles", "digest", "labels", "sketch"],
        )


def forest_neighbours(signed: DataFrame) -> DataFrame:
    """Pairs of documents next to each other in some tree's order whose sketches look alike."""
    width = 2 * DEPTH
    trees = signed.select(
        "doc_id",
        "sketch",
        F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> struct(t as tree, substring(labels, t * {width} + 1, {width}) as label))")).alias("at"),
    ).select("doc_id", "sketch", "at.tree", "at.label")
    ordered = trees.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    return ordered.mapInArrow(alike_neighbours, "a long, b long").distinct()


def alike_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one before it in the same tree."""
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if last is None else pa.concat_tables([last, table])
        last = table.slice(table.num_rows - 1)
        ids = table.column("doc_id").to_numpy()
        tree = table.column("tree").to_numpy()
        bits = np.frombuffer(utf8(table.column("sketch"))[0].tobytes(), np.uint8).reshape(len(ids), -1)
        shared = 1 - np.bitwise_count(bits[1:] ^ bits[:-1]).sum(axis=1) / (8 * bits.shape[1])
        found = np.flatnonzero((tree[1:] == tree[:-1]) & (shared >= ALIKE_BITS) & (ids[1:] != ids[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(ids[found + 1]), pa.array(ids[found])], ["a", "b"])


def packed_sets(size: int):
    """A task function that turns texts into their packed shingle sets, keeping the cluster columns."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(batch, size)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("cluster"), batch.column("blocks"), sets],
                ["doc_id", "cluster", "blocks", "shingles"],
            )

    return pack


def confirmed_links(percent: int):
    """A task function that compares all sets of a group and returns its components as links to their smallest document.

    ``whole`` tells that the group was a whole cluster, so that its components are final.
    """

    def compare(blocks: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        data, bounds = utf8(group.column("shingles"))
        sizes = np.diff(bounds) // 8
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, seen = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        order = np.cumsum(seen > 1) - 1
        owner, column = owner[shared], order[column[shared]]
        by_column = np.argsort(column, kind="stable")
        owner, column = owner[by_column], column[by_column]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
            begin, end = np.searchsorted(column, (low, low + MATRIX_COLUMNS))
            has = np.zeros((len(ids), MATRIX_COLUMNS), np.float32)
            has[owner[begin:end], column[begin:end] - low] = 1
            common += has @ has.T
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
        np.fill_diagonal(linked, True)
        least, open_rows = ids.copy(), np.ones(len(ids), bool)
        while open_rows.any():
            reached = front = linked[np.argmax(open_rows)]
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            least[reached] = ids[reached].min()
            open_rows &= ~reached
        found = np.flatnonzero(least != ids)
        whole = np.full(len(found), blocks[1].as_py() == blocks[2].as_py())
        return pa.table({"a": ids[found], "b": least[found], "whole": whole})

    return compare


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates, after lower-casing A-Z. Returns one row for each
    row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    document that links lead to, itself included) and ``kept`` (it is that
    document). A null or blank text has no shingles and no links. A row without
    ``doc_id`` is kept and linked with nothing; rows that share a ``doc_id``
    are one document. An empty table gives an empty result.
    """
    checkpoint_dir(spark)
    signed = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(
            lambda batches: signatures(batches, shingle_words),
            "doc_id long, n_shingles long, digest binary, labels binary, sketch binary",
        )
        .checkpoint()
    )
    named = signed.where("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    distinct = named.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    near = connected_components(spark, forest_neighbours(distinct))
    clusters = near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).union(
        near.select("component", "component").distinct()
    )
    members = clusters.join(
        clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks")), "cluster"
    )
    packed = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(members.hint("shuffle_hash"), "doc_id")
        .mapInArrow(packed_sets(shingle_words), "doc_id long, cluster long, blocks int, shingles binary")
    )
    own = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    pairs = packed.withColumn("own", own).select(
        "doc_id",
        "shingles",
        "cluster",
        F.explode(F.expr("filter(sequence(0, blocks - 1), other -> blocks = 1 or other <> own)")).alias("other"),
        "own",
    )
    links = pairs.groupBy("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInArrow(
        confirmed_links(percent), "a long, b long, whole boolean"
    )
    links = links.checkpoint()
    grouped = (
        connected_components(spark, links.where("not whole"))
        .union(links.where("whole").select("a", "b"))
        .withColumnRenamed("node", "first_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(grouped, "first_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on two-word shingles at similarity 0.8."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
