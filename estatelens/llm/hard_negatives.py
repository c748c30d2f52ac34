"""Mine hard negatives: for each anchor and each of its nearest rows of the same label, the closest rows of other labels.

The search looks for rows with a large inner product. Rows lie in buckets of
similar length, longest first, each with its coordinates as sorted lists. What an
inner product must reach leaves only a range of values for each coordinate of a
row; the ranges of the anchor's largest coordinates are looked up in the sorted
lists, and only rows that lie in all of them are multiplied out.

Anchors and rows meet in blocks, so no task holds all of either. A first search in
a part of the rows shows what a row must reach to be among the best, so that the
search in all rows sends on few of them.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import checkpoint_dir

SCALE = 256
# Rows and anchors that meet in one task.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 8192, 2048
# One of so many rows takes part in the first search.
FIRST_SEARCH = 16
# Rows of a bucket are at least this share of its longest one's length.
SAME_LENGTH = 0.9
FOCUS = 4
LOWEST, HIGHEST = -(1 << 62), 1 << 62

ROWS = "vec_id long, label {}, vector binary"
FOUND = "anchor_id long, window int, best array<struct<order: long, vec_id: long>>"


class Bucket:
    """Rows of similar length, with sorted lists of their coordinates after scaling to length one."""

    def __init__(self, places: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.places, self.vectors, self.lengths, self.longest = places, vectors, lengths, lengths[0]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def directions(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows whose focus coordinates allow an angle with at least the given cosine.

        Seen from a coordinate's axis, such a row lies at most that angle further or nearer than the anchor.
        """
        if cosine <= 0:
            return slice(None)
        inside, used, angle = np.zeros(len(self.places), np.int8), 0, np.arccos(min(cosine, 1.0))
        for coordinate in np.argsort(-np.abs(direction))[:FOCUS].tolist():
            axis = np.arccos(np.clip(direction[coordinate], -1, 1))
            order, values = self.sorted_list(coordinate)
            low = np.searchsorted(values, np.cos(min(np.pi, axis + angle)) - 1e-9)
            high = np.searchsorted(values, np.cos(max(0.0, axis - angle)) + 1e-9, "right")
            if high - low < len(values):
                inside[order[low:high]] += 1
                used += 1
        return np.flatnonzero(inside == used) if used else slice(None)


def buckets(vectors: np.ndarray) -> list[Bucket]:
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order, found, start = np.argsort(-lengths), [], 0
    lengths = lengths[order]
    while start < len(order):
        stop = int(np.searchsorted(-lengths, -SAME_LENGTH * lengths[start], "right"))
        found.append(Bucket(order[start:stop], vectors[order[start:stop]], lengths[start:stop]))
        start = stop
    return found


def best_in_windows(ids: np.ndarray, scores: np.ndarray, windows: np.ndarray, n: int) -> list[slice]:
    """The first ``n`` of the sorted rows in each window of scores."""
    return [slice(a := int(np.searchsorted(-scores, -high)), min(a + n, int(np.searchsorted(-scores, -low, "right")))) for low, high in windows.tolist()]


def search(anchor_id: int, vector: np.ndarray, windows: np.ndarray, wanted: np.ndarray, parts: list[Bucket], ids: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The best ``n`` rows in each window: highest inner product, then smallest id. ``wanted`` marks the rows that count."""
    length = float(np.sqrt(vector @ vector))
    windows = windows.copy()
    found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in parts:
        least = float(windows[:, 0].min())
        reach = length * part.longest
        if least > reach * (1 + 1e-9):
            break  # all further rows are shorter
        near = part.candidates(vector / length, least / reach * (1 - 1e-9)) if reach else slice(None)
        places, scores = part.places[near], np.clip(part.vectors[near] @ vector, LOWEST, HIGHEST).astype(np.int64)
        keep = wanted[places] & (scores >= least) & (ids[places] != anchor_id)
        found_ids, found = np.append(found_ids, ids[places[keep]]), np.append(found, scores[keep])
        order = np.lexsort([found_ids, -found])
        found_ids, found = found_ids[order], found[order]
        for at, best in enumerate(best_in_windows(found_ids, found, windows, n)):
            if best.stop - best.start == n:
                windows[at, 0] = max(windows[at, 0], found[best.stop - 1])
    return [(found_ids[x], found[x]) for x in best_in_windows(found_ids, found, windows, n)]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    packed = vectors.to_pylist()
    out = np.zeros((len(packed), width))
    for row, value in enumerate(packed):
        out[row, : len(value) // 8] = np.frombuffer(value)
    return out


def search_block(n: int, same_label: bool):
    """A task function that searches one block of rows for one block of anchors."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "window": [], "best": []}
        if anchors.num_rows and rows.num_rows:
            width = max(len(x) // 8 for t in (anchors, rows) for x in t.column("vector").to_pylist())
            ids, label = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            parts = buckets(matrix(rows.column("vector"), width))
            own, windows = anchors.column("label").to_numpy(), anchors.column("windows").to_pylist()
            for row, (anchor_id, vector) in enumerate(zip(anchors.column("vec_id").to_pylist(), matrix(anchors.column("vector"), width), strict=True)):
                bounds = np.array([(x["low"], x["high"]) for x in windows[row]], np.int64)
                for at, (found, scores) in enumerate(search(anchor_id, vector, bounds, (label == own[row]) == same_label, parts, ids, n)):
                    if len(found):
                        out["anchor_id"].append(anchor_id)
                        out["window"].append(at)
                        out["best"].append([{"order": -s, "vec_id": i} for i, s in zip(found.tolist(), scores.tolist(), strict=True)])
        best = pa.list_(pa.struct([("order", pa.int64()), ("vec_id", pa.int64())]))
        return pa.table(out, pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("best", best)]))

    return run


def search_all(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], n: int, same_label: bool) -> DataFrame:
    """The best ``n`` rows for each anchor and window, as ``FOUND``. ``sizes`` are the numbers of rows and anchors."""

    def blocks(part: DataFrame, size: int) -> DataFrame:
        row_blocks, anchor_blocks = max(1, -(-size // ROWS_AT_ONCE)), max(1, -(-sizes[1] // ANCHORS_AT_ONCE))

        def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
            block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
            columns = [F.col(x).alias(x) for x in table.columns]  # both sides come from one table
            return table.select(*columns, block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

        left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
        right = dealt(part, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, n)
        return left.cogroup(right).applyInArrow(search_block(n, same_label), FOUND).groupBy("anchor_id", "window").agg(merged.alias("best"))

    if sizes[0] > ROWS_AT_ONCE:
        first = blocks(rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(FIRST_SEARCH)) == 0), sizes[0] // FIRST_SEARCH)
        reached = (
            first.where(F.size("best") == n)
            .groupBy("anchor_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("window", -F.get("best", F.lit(n - 1))["order"]))).alias("reached"))
        )
        raised = F.transform(
            "windows", lambda x, at: F.struct(F.greatest(x["low"], F.try_element_at("reached", at)).alias("low"), x["high"].alias("high"))
        )
        anchors = (
            anchors.join(reached, F.col("vec_id") == F.col("anchor_id"), "left")
            .withColumn("windows", F.when(F.col("reached").isNull(), F.col("windows")).otherwise(raised))
            .select(*anchors.columns)
        )
    return blocks(rows, sizes[0])


def packed_rows(rows: DataFrame, scale: int) -> DataFrame:
    """Rows that can take part, one for each id, with whole numbers as coordinates."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))

    def pack(batches):
        for batch in batches:
            vectors = pa.array([np.array(x, np.float64).tobytes() for x in batch.column("vector").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), vectors], ["vec_id", "label", "vector"])

    one = F.min(F.struct("label", values.alias("vector"))).alias("row")
    return (
        rows.where(usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
        .groupBy("vec_id")
        .agg(one)
        .select("vec_id", "row.*")
        .mapInArrow(pack, ROWS.format(rows.schema["label"].dataType.simpleString()))
    )


def hard_negatives(
    spark: SparkSession,
    rows: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives for every row whose ``vec_id`` is divisible by ``every``.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``. Coordinates are multiplied
    by ``scale`` and rounded down; a row's score is its inner product with the anchor,
    and equal scores are taken by ``vec_id``. An anchor's positives are its best other
    rows of the same label. For each of them, the best rows of other labels with
    ``least`` to ``most`` percent of the positive's score are returned: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label or vector and those with a coordinate that is null or not
    finite take no part. Of rows with the same id one counts, that with the least
    label and vector. A vector that is shorter than others ends in zeros. Scores are
    exact up to 2^53. Other columns are ignored.
    """
    checkpoint_dir(spark)
    packed = packed_rows(rows, scale).checkpoint()
    chosen = F.col("vec_id") % every == 0
    total, asked = packed.agg(F.count("*"), F.count_if(chosen)).first()
    anyhow = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    anchors = packed.where(chosen).withColumn("windows", anyhow)
    near = search_all(packed, anchors, (total, asked), positives, same_label=True).where(F.col("window") == 0).select("anchor_id", F.col("best").alias("positives")).checkpoint()
    # A positive without a score above zero has no share that a negative could reach, except zero itself.
    score = "-x.order"
    limits = F.expr(
        f"transform(positives, x -> if({score} >= 0, struct(({score} * {least} + 99) div 100 as low, {score} * {most} div 100 as high), struct({HIGHEST}L as low, {LOWEST}L as high)))"
    )
    asking = packed.where(chosen).join(near, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", limits.alias("windows"))
    found = search_all(packed, asking, (total, asked), negatives, same_label=False)
    positive = F.get("positives", F.col("window"))
    return (
        found.join(near, "anchor_id")
        .select("anchor_id", positive.alias("positive"), F.posexplode("best").alias("place", "negative"))
        .select(
            "anchor_id",
            F.col("positive.vec_id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            (-F.col("positive.order")).alias("positive_score"),
            (-F.col("negative.order")).alias("negative_score"),
        )
    )
