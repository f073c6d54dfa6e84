"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

Text operators that compare documents by their words share these kernels. A
batch of texts is one byte buffer; words are found and hashed for the whole
buffer at once, with no Python work per word. Letters A-Z are lower-cased
first, every other byte is taken as it is.

Hashes are 64 bits wide. Two different words or shingles share a hash with a
chance of about 5e-20 per pair, so comparing hash sets compares the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Longer words are hashed by the standard library, one at a time.
LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_ORDER = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

# Words separated by ASCII white space, and words of letters and digits, where
# every byte of a non-ASCII character counts as a letter.
NOT_SPACE = bytes(b not in (32, 9, 10, 11, 12, 13) for b in range(256))
ALPHANUMERIC = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``letters`` within one text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.frombuffer(data.tobytes().translate(letters), bool)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and add the eight spare bytes that ``hash_spans`` reads past the end."""
    return np.frombuffer(data.tobytes().translate(_LOWER) + bytes(8), np.uint8)


def hash_spans(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span of a buffer made by ``lower_ascii``."""
    eight = np.ndarray((len(lowered) - 7,), "<u8", lowered, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    which, at = None, starts
    while len(at):
        value = eight[at]
        value &= _KEEP[np.minimum(left, 8)]
        if which is None:
            out = mix(out ^ value)
        else:
            out[which] = mix(out[which] ^ value)
        more = np.flatnonzero((left > 8) & (left < LONG_WORD) if which is None else left > 8)
        which = more if which is None else which[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        digest = hashlib.blake2b(lowered[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def hash_words(column: pa.Array, letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin."""
    data, offsets = text_buffer(column)
    starts, ends = find_words(data, offsets, letters)
    return hash_spans(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets, "left")


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        # The multiplier keeps the order of the words in the hash.
        total += words[i:len(words) - n + 1 + i] * _ORDER[i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct shingle hashes over white-space words."""
    words, at = hash_words(column, NOT_SPACE)
    for i in range(len(column)):
        yield distinct(shingles(words[at[i]:at[i + 1]], size))
