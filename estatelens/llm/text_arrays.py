"""Texts of Arrow batches as NumPy arrays: bytes, words and hashes.

All functions work on one slice of rows at a time (:func:`text_slices`), so the
arrays stay small whatever the batch size. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end as last entry."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def ascii_fold() -> np.ndarray:
    """For each byte value, the byte after lower-casing A-Z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    return fold


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that ``in_word`` (256 booleans) marks.

    Runs never cross texts. The third array gives, for each text, the number of
    its first word, with the number of all words as last entry.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones different."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies.

    One pass of running sums over the data serves all spans: the sum of
    ``code[byte] * r**position`` over a span, divided by ``r**start``.
    """
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold is not None:
        codes = codes[fold]
    ratio = 0x9E3779B97F4A7C15
    inverse = pow(ratio, -1, 1 << 64)
    powers = np.full(len(data) + 1, ratio, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:-1], out=sums[1:])
    powers[1:] = inverse
    np.cumprod(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(first * np.uint64(0x9FB21C651E98DF25) + (second ^ (second >> np.uint64(29))))


def byte_rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of the given spans as an Arrow binary array."""
    lengths = ends - starts
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    take = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[take])]
    )
