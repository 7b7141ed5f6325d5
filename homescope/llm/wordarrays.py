"""Words of many texts as numpy arrays.

A batch of texts is joined into one UTF-8 buffer; the words in it are found and
hashed with whole-array operations, so the cost is a few nanoseconds a byte
and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

# Odd 64-bit multipliers of the word and sequence hashes.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


# A different 64-bit value for each byte, and powers of the base: low part of the position, then high part.
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 4096


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW = _powers(_BYTE_BASE, _STEP)
# Bytes that are hashed at a time, so that the numbers made from them stay in the processor's cache.
_BLOCK = 1 << 17


@dataclass
class Words:
    """Words of one batch: byte ranges in ``buf``, the text each belongs to, and 64-bit hashes."""

    buf: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    texts: int

    def strings(self, which: np.ndarray) -> list[str]:
        """The words at the positions ``which``."""
        data = self.buf.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)


def chunks(texts: Sequence[str | None], size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``size`` characters each; a longer text stands alone."""
    begin = total = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > begin and total + n > size:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield begin, len(texts)


def text_chunks(column: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, int, list[str | None]]]:
    """(from, to, texts) for ranges of a column with about ``size`` bytes each; only one range at a time is held as strings."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield begin, end, column.slice(begin, end - begin).to_pylist()
        begin = end


def split_words(texts: Sequence[str | None], lower: bool = True, kinds: np.ndarray | None = None) -> Words:
    """The words of ``texts``; null texts have none. ``lower`` folds the letters A to Z.

    With ``kinds``, a number for each byte, words are also cut between bytes of the kinds 1 and 2.
    """
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    buf = np.frombuffer(b" ".join([b"", *raw, b""]), dtype=np.uint8)
    if lower:
        buf = _LOWER[buf]
    inside = _IS_WORD[buf]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    # The buffer begins and ends with a separator, so edges come in pairs.
    start, end = edges[0::2], edges[1::2]
    if kinds is not None:
        kind = kinds[buf]
        cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    first = np.cumsum([1, *(len(r) + 1 for r in raw)])
    text = np.searchsorted(first, start, side="right") - 1
    return Words(buf, start, end, text, hash_ranges(buf, start, end), len(raw))


def hash_ranges(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes start[i] .. end[i] - 1, which must not be empty."""
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    total = np.cumsum(end - start)
    cuts = np.unique(np.searchsorted(total, np.arange(_BLOCK, total[-1], _BLOCK)) + 1)
    return np.concatenate([_hash_block(buf, a, b) for a, b in zip(np.split(start, cuts), np.split(end, cuts)) if len(a)])


def _hash_block(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    offset = np.cumsum(length) - length
    where = np.repeat(start - offset, length) + np.arange(int(length.sum()))
    place = where - np.repeat(start, length)
    value = _BYTE_VALUE[buf[where]]
    longest = int(length.max())
    if longest > _STEP:
        high = _powers(int(_LOW[-1]) * _BYTE_BASE % 2**64, longest // _STEP + 1)
        value = value * high[place // _STEP]
        place %= _STEP
    return mix(np.add.reduceat(value * _LOW[place], offset))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``size`` words; a text with fewer words gives its whole sequence as one."""
    n = len(words.hash)
    if not n:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    counts = words.counts()
    first = np.cumsum(counts) - counts
    base = _powers(_WORD_BASE, size)
    full = np.flatnonzero(words.text[: max(0, n - size + 1)] == words.text[size - 1:])
    run = np.zeros(len(full), dtype=np.uint64)
    for k in range(size):
        run += words.hash[full + k] * base[size - 1 - k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        there = counts[short] > k
        whole[there] = whole[there] * np.uint64(_WORD_BASE) + words.hash[first[short[there]] + k]
    # The length goes into the hash of a short sequence, so it never equals a full run's by construction.
    whole = mix(whole + counts[short].astype(np.uint64))
    return np.concatenate([words.text[full], short]), np.concatenate([mix(run), whole])
