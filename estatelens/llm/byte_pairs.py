"""Byte-level BPE encoding and decoding with the ranks of a vocabulary file.

A text is cut where no token can cross, and each distinct part is encoded once
for a task. Parts of similar length lie in one padded matrix, a row for each;
in every round each row merges its leftmost pair of least rank, found in a
hashed table of pairs, and rows that are done leave the matrix.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import mix, text_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between other characters always starts a new match of the pattern.
CERTAIN_CUT = r"(?<=\S)(?= \S)"
MATRIX_CELLS = 1 << 20
CACHED_PARTS = 1 << 20
CACHED_LENGTH = 64
NO_RANK = np.int64(1 << 40)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line.

    By default it is ``byte_bpe_multi_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """The rank of every mergeable pair of tokens, in an open-addressed hash table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pairs, values = np.array(found, np.int64).reshape(-1, 2).T
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.pairs = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int64)
        slot = self.slots(pairs)
        waiting = np.arange(len(pairs))
        while len(waiting):
            free = waiting[self.pairs[slot[waiting]] == -1]
            self.pairs[slot[free]] = pairs[free]
            placed = self.pairs[slot[waiting]] == pairs[waiting]
            self.ranks[slot[waiting[placed]]] = values[waiting[placed]]
            waiting = waiting[~placed]
            slot[waiting] = (slot[waiting] + 1) % len(self.pairs)

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the given pairs, ``NO_RANK`` where two tokens don't merge or one is missing (-1)."""
        pairs = np.where((left < 0) | (right < 0), np.int64(-2), left << 32 | right)
        slot, ranks = self.slots(pairs), np.full(len(pairs), NO_RANK, np.int64)
        waiting = np.flatnonzero(pairs >= 0)
        while len(waiting):
            held = self.pairs[slot[waiting]]
            same = held == pairs[waiting]
            ranks[waiting[same]] = self.ranks[slot[waiting[same]]]
            waiting = waiting[~same & (held != -1)]
            slot[waiting] = (slot[waiting] + 1) % len(self.pairs)
        return ranks


def merge_rows(pieces: list[bytes], byte_ids: np.ndarray, table: PairRanks) -> list[bytes]:
    """Packed token ids of each piece. The pieces should be of similar length."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = int(lengths.max())
    tokens = np.full((len(pieces), width + 1), -1, np.int64)  # the last column stands for "no neighbour"
    tokens[np.arange(width + 1) < lengths[:, None]] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
    after[np.arange(len(pieces)), lengths - 1] = width
    after[:, width] = width
    before = np.tile(np.arange(-1, width), (len(pieces), 1))
    before[:, 0] = width
    ranks = np.full(tokens.shape, NO_RANK, np.int64)
    ranks[:, : width - 1] = table.find(tokens[:, : width - 1].ravel(), tokens[:, 1:width].ravel()).reshape(len(pieces), width - 1)
    final = np.empty_like(tokens)
    left = np.arange(len(pieces))
    while len(left):
        row = np.arange(len(left))
        at = ranks.argmin(axis=1)
        best = ranks[row, at]
        done = best == NO_RANK
        if done.any():
            final[left[done]] = tokens[done]
            left, tokens, ranks, after, before = (x[~done] for x in (left, tokens, ranks, after, before))
            continue
        gone = after[row, at]
        following, leading = after[row, gone], before[row, at]
        tokens[row, at] = best
        tokens[row, gone] = -1
        ranks[row, gone] = NO_RANK
        after[row, at] = following
        before[row, following] = at
        ranks[row, at] = table.find(best, tokens[row, following])
        ranks[row, leading] = table.find(tokens[row, leading], best)
    packed = final[final >= 0].astype("<u4").tobytes()
    ends = 4 * np.cumsum((final >= 0).sum(axis=1))
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class BytePairEncoder:
    """Encodes texts to token ids and back, remembering the parts it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.byte_ids = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        self.table = PairRanks(ranks)
        self.split, self.cut = regex.compile(pattern), re.compile(CERTAIN_CUT)
        self.seen: dict[str, bytes] = {}

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct pieces, merged in matrices of similar length."""
        ordered, found, start = sorted(pieces, key=len), {}, 0
        while start < len(ordered):
            most = 2 * len(ordered[start])
            stop = start + 1
            while stop < len(ordered) and len(ordered[stop]) <= most and (stop - start) * len(ordered[stop]) < MATRIX_CELLS:
                stop += 1
            own = ordered[start:stop]
            found.update(zip(own, merge_rows(own, self.byte_ids, self.table), strict=True))
            start = stop
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.cut.split(text) if text else [] for text in texts]
        if len(self.seen) > CACHED_PARTS:
            self.seen.clear()
        new = {part: [x.encode() for x in self.split.findall(part)] for part in set().union(*cut) - self.seen.keys()}
        ids = self.encode_pieces(set().union(*new.values()))
        self.seen.update((part, b"".join(map(ids.__getitem__, pieces))) for part, pieces in new.items())
        packed = [b"".join(map(self.seen.__getitem__, parts)) for parts in cut]
        for part in new:
            if len(part) > CACHED_LENGTH:
                del self.seen[part]
        return packed


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text, without special tokens.

    Returns ``doc_id`` and ``token_ids``: little-endian unsigned 32-bit integers,
    packed. A null or empty text has no tokens. Other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks, pattern)
        for batch in text_slices(batches):
            ids = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, f"doc_id {kind}, token_ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that each row's packed ``token_ids`` stand for (null: no bytes)."""
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "token_ids"):
            packed = (np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("token_ids").to_pylist())
            texts = pa.array([b"".join(map(tokens.__getitem__, ids)) for ids in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded binary")


def byte_pair_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes.

    ``vocabulary`` names a rank file, see :func:`read_ranks`.
    """
    ranks = read_ranks(vocabulary)
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.expr("cast(length(token_ids) / 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
