"""Texts of Arrow batches as flat NumPy arrays, for code that runs inside Spark tasks.

Splitting, lower-casing and hashing work on the UTF-8 bytes of many texts at
once. Every byte from 0x80 up belongs to a word, so characters outside ASCII
are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

# Bytes of text taken into NumPy arrays at a time; a longer single text is taken whole.
SLICE_BYTES = 2 << 20

_ASCII = np.arange(256)
# Words are runs of anything but the six ASCII blanks.
NOT_BLANK = ~((_ASCII == 0x20) | ((_ASCII >= 0x09) & (_ASCII <= 0x0D)))
# Words are runs of ASCII letters and digits and of every character outside ASCII.
ALPHANUMERIC = (
    ((_ASCII >= 0x30) & (_ASCII <= 0x39)) | ((_ASCII >= 0x41) & (_ASCII <= 0x5A)) | ((_ASCII >= 0x61) & (_ASCII <= 0x7A)) | (_ASCII >= 0x80)
)
_LOWER = np.where((_ASCII >= 0x41) & (_ASCII <= 0x5A), _ASCII + 32, _ASCII).astype(np.uint8)


def parts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in pieces of about ``limit`` bytes; at least one piece."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts) or at == 0:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def text_udf(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str):
    """A function of a text column. ``make`` is called once in each task and gives what turns a piece of texts into results.

    Marked as not deterministic so that Spark never evaluates it twice for a
    filter and a column; its results don't vary.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for texts in batches:
            yield pa.concat_arrays([work(part) for part in parts(texts)])

    return F.arrow_udf(run, returns).asNondeterministic()


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts.

    ``data`` holds them one after the other, each followed by one blank;
    word ``i`` is ``data[start[i]:end[i]]``, and text ``j`` has the words
    ``first[j]`` up to ``first[j + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array, of: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """Split texts into runs of the bytes that ``of`` marks, with A-Z lower-cased if ``lower``. NULL has none."""
    blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), none)
    raw, offsets = flat(pc.binary_join_element_wise(texts, none, blank))  # a blank after each text keeps texts apart
    inside = of[raw]
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[:1] = False
    data = np.where(of, _LOWER if lower else _ASCII, 0x20).astype(np.uint8)[raw[inside | closes]]
    end = np.flatnonzero(data == 0x20)
    start = np.concatenate([[0], end[:-1] + 1])[: len(end)]
    return Words(data, start, end, np.searchsorted(np.flatnonzero(closes), offsets))


_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
# The low k bytes of a 64-bit value, k from 0 to 8.
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits mixed; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * _M2
    x = (x ^ (x >> np.uint64(32))) * _M2
    return x ^ (x >> np.uint64(32))


def lanes(data: np.ndarray) -> np.ndarray:
    """For every position of ``data``, the eight bytes from there on as one number; zeros follow the end."""
    return np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def hashes(w: Words) -> np.ndarray:
    """A 64-bit hash of every word, taken eight bytes at a time."""
    at8 = lanes(w.data)
    left = w.end - w.start
    out = left.astype(np.uint64) * _M1
    live, at = np.arange(len(left)), 0
    while len(live):
        out[live] = mixed(out[live] ^ (at8[w.start[live] + at] & LOW_BYTES[np.minimum(left, 8)])) + _M1
        more = left > 8
        live, left, at = live[more], left[more] - 8, at + 8
    return out
