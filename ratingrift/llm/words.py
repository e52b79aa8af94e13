"""Words of many texts at once, as offsets into one byte buffer that Arrow and NumPy share."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes outside digits, lower-case ASCII letters and the bytes of non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

MIX = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array | pa.ChunkedArray, end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, ``end`` behind each (null: only ``end``), and the texts' offsets in it."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                        *(pa.scalar(x, pa.large_string()) for x in (end, "")))
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array over ``data``, cut at ``offsets``, without a copy."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit keys spread evenly over their range."""
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range start .. start + length - 1, one range behind the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=starts.dtype)


def hashed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start on, the same in every process.

    Eight bytes are read at a time, for all starts together.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    keys = lengths.astype(np.uint64) * MIX
    live, at, left = slice(None), starts, lengths
    while len(at):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
        keys[live] = mixed(keys[live] ^ part)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return keys


def coded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key, equal for equal keys, and where each number first occurs."""
    codes, distinct = pd.factorize(keys)
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return codes.astype(np.int64), first


class Words:
    """The words of a batch of texts.

    ``data`` holds every word with one space behind it, ``starts`` the offset of each word and the
    end, and ``bounds`` each text's first word, so text i has the words bounds[i] .. bounds[i + 1] - 1.
    Equal words have equal ``keys``; different words share one by chance alone, once in 2 ** 64.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False, gaps: np.ndarray = SPACES):
        data, offsets = as_bytes(texts)
        if lower:
            data = LOWER[data]
        gap = gaps[data]
        kept = ~gap
        kept[1:] |= ~gap[:-1]
        self.bounds = np.searchsorted(np.flatnonzero(kept & gap), offsets)
        self.data, gap = data[kept], gap[kept]
        self.data[gap] = 0x20
        self.starts = np.concatenate([[0], np.flatnonzero(gap) + 1])

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def keys(self) -> np.ndarray:
        return hashed(self.data, self.starts[:-1], np.diff(self.starts) - 1)

    def left(self) -> np.ndarray:
        """For each word, how many words of its text begin there or later."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of some words, a space behind each, and their offsets."""
        size = self.starts[at + 1] - self.starts[at]
        return self.data[ranges(self.starts[at], size)], np.append(0, np.cumsum(size))
