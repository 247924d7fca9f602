"""Words of whole texts as numpy arrays, found and hashed without a Python loop.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All operators of this package count words this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The same definition for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20


def word_count(text: Column | str) -> Column:
    """Number of words of a text column; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of some documents, in order.

    ``first[d]`` to ``first[d + 1]`` are the words of document ``d``; word ``w``
    is ``data[starts[w]:ends[w]]`` and ``codes[w]`` its 64-bit hash.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def slices(batch: pa.RecordBatch, text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``limit`` bytes of text together.

    A longer text forms a slice of its own; no text is ever cut.
    """
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0).to_numpy(
        zero_copy_only=False)
    begin, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += int(size)
    if begin < len(sizes):
        yield batch.slice(begin)


class WordReader:
    """Finds and hashes words; ``lower`` treats A-Z as a-z."""

    def __init__(self, lower: bool = False):
        self.lower = lower
        # Keeps the first n bytes of a little-endian 8-byte block.
        self.keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

    def read(self, texts: pa.Array) -> Words:
        texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if self.lower:
            data = data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
        blank = (data == 32) | ((data - np.uint8(9)) < 5)
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:] = blank
        edge[offsets[:-1]] = True
        starts = np.flatnonzero(edge[:-1] & ~blank)
        edge[:-1] = blank
        edge[offsets[1:]] = True
        ends = np.flatnonzero(edge[1:] & ~blank) + 1
        return Words(data, starts, ends, np.searchsorted(starts, offsets),
                     self._hash(data, starts, ends - starts))

    def beginnings(self, words: Words, size: int) -> np.ndarray:
        """The first ``size`` bytes of each word, at most 8, as a number."""
        padded = np.append(words.data, np.zeros(8, dtype=np.uint8))
        blocks = np.ndarray(len(words.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        return blocks[words.starts] & self.keep[np.minimum(words.ends - words.starts, size)]

    def _hash(self, data: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Hash words in blocks of 8 bytes; the few over 64 bytes one by one."""
        padded = np.append(data, np.zeros(8, dtype=np.uint8))
        blocks = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        codes = left.astype(np.uint64)
        codes = mix64(codes ^ (blocks[starts] & self.keep[np.minimum(left, 8)]))
        for block in range(1, 8):
            more = np.flatnonzero(left > 8 * block)
            if not len(more):
                break
            held = blocks[starts[more] + 8 * block] & self.keep[np.minimum(left[more] - 8 * block, 8)]
            codes[more] = mix64(codes[more] * np.uint64(0x9E3779B97F4A7C15) ^ held)
        for word in np.flatnonzero(left > 64):
            codes[word] = xxhash.xxh3_64_intdigest(
                data[starts[word]:starts[word] + left[word]].tobytes())
        return codes
