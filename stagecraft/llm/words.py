"""Words of whole documents as numpy arrays, for operators that run inside Arrow batches.

Texts are never copied into Python strings: words are byte spans of the Arrow
buffer, and Arrow's dictionary encoding gives each distinct word a code. Blocks
of documents bound the memory of a task whatever the length of its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; one longer document is a block of its own.
BLOCK_BYTES = 6 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Keeps the first n bytes of eight.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Bytes of words made of letters, digits and anything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices whose texts hold at most `limit` bytes, one row at least."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(column))[1])
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Workers outlive their tasks; what Arrow keeps would add up.
        pa.default_memory_pool().release_unused()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each document's words start and end among them."""
    inside = np.zeros(len(data) + 1, bool)
    np.take(is_word, data, out=inside[:-1])
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def coded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A code for each span, equal for equal bytes, and the distinct spans by code."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32 if lengths.sum() < 2**31 else np.int64)
    if len(starts) and not np.array_equal(starts[1:], ends[:-1]):
        step = np.zeros(len(data) + 1, np.int8)
        step[starts] = 1
        step[ends] -= 1
        data = data[np.cumsum(step[:-1], dtype=np.int8).view(bool)]
    elif len(starts):
        data = data[starts[0] : ends[-1]]
    kind = pa.binary() if bounds.dtype == np.int32 else pa.large_binary()
    spans = pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    found = spans.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same in every process."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.uint64, padded, 0, (1,))
    at, left = starts, ends - starts
    out, rest = left.astype(np.uint64), np.arange(len(starts))
    while len(rest):
        out[rest] = mixed(out[rest], eights[at] & LOW_BYTES[np.minimum(left, 8)])
        longer = left > 8
        rest, at, left = rest[longer], at[longer] + 8, left[longer] - 8
    return out


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in order."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += right
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
