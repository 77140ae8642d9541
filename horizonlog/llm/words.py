"""Vectorised word splitting and hashing over Arrow text batches.

A word is a maximal run of bytes that are not ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return); letters A-Z are hashed
as a-z. A whole batch of texts is split and hashed with a fixed number of
NumPy passes, so no Python object is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACES = b" \t\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False

# Masks that keep the first k bytes of a little-endian 8-byte chunk.
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
# Words longer than this many bytes are hashed one by one.
_LONG_WORD = 64

# Odd constants of the 64-bit finaliser of MurmurHash3, and the golden ratio.
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(33)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers; the argument is not changed."""
    x = x ^ (x >> _SHIFT)
    x *= _MIX_1
    x ^= x >> _SHIFT
    x *= _MIX_2
    x ^= x >> _SHIFT
    return x


@dataclass
class WordBatch:
    """Words of many texts: ``hashes[bounds[i]:bounds[i + 1]]`` are text i's."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, back to back, and each text's bounds; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
        else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array) -> WordBatch:
    """Split every text into words and hash each lower-cased word to 64 bits."""
    raw, offsets = text_bytes(texts)
    starts, lengths, bounds = word_spans(raw, offsets)
    lower = np.zeros(len(raw) + 8, dtype=np.uint8)
    np.take(_LOWER, raw, out=lower[:len(raw)])
    return WordBatch(hash_spans(lower, starts, lengths), bounds)


def word_spans(raw: np.ndarray, offsets: np.ndarray):
    """First byte and length of every word, and the bounds of each text's words."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.take(_IS_WORD, raw, out=inside[:-1])
    starts_word = inside[:-1].copy()
    starts_word[1:] &= ~inside[:-2]
    ends_word = inside[:-1] & ~inside[1:]
    # a text's first byte starts a word even right after another text's word
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_word[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_word[last] = inside[last]
    starts = np.flatnonzero(starts_word)
    lengths = np.flatnonzero(ends_word) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash ``data[start:start + length]`` of every span, 8 bytes at a time.

    ``data`` ends with 8 spare bytes.
    """
    chunks = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))
    hashes = mix((chunks[starts] & _KEEP[np.minimum(lengths, 8)])
                 + lengths.astype(np.uint64) * _GOLDEN)
    rest = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD))
    done = 8
    while len(rest):
        chunk = chunks[starts[rest] + done] & _KEEP[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _GOLDEN + chunk)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]].tobytes())
    return hashes


def window_hashes(words: WordBatch, size: int) -> WordBatch:
    """Hash every run of ``size`` words; a text with fewer words is one run."""
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n_windows)])
    if not len(hashes):
        return WordBatch(np.zeros(0, np.uint64), out_bounds)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        runs += padded[k:k + len(hashes)]
        runs *= _MIX_1
        runs ^= runs >> _SHIFT
    runs = mix(runs)
    # windows that stay inside their text
    text_of = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(hashes)) - bounds[text_of]
    whole = runs[position + size <= counts[text_of]] if len(counts) else runs[:0]
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    long_text = counts >= size
    out[np.repeat(long_text, n_windows)] = whole
    for i in np.flatnonzero((counts > 0) & ~long_text):
        few = hashes[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = xxhash.xxh64_intdigest(few.tobytes())
    return WordBatch(out, out_bounds)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, runs back to back."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])


def text_slices(texts: pa.Array, max_bytes: int = 8 << 20):
    """Row ranges ``(first, last)`` whose texts stay near ``max_bytes`` together.

    One text longer than that is a range of its own, so working memory follows
    the longest text and not the number of rows in a batch.
    """
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last
