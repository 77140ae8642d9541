"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Words separated by ASCII white space never share a token in a tokenizer that
drops white space, so every distinct word is encoded once per worker and the
ids of a text are put together from its words with NumPy.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from horizonlog.llm.words import gather_runs, hash_spans, text_bytes, word_spans

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The text rules of word-level BPE vocabularies whose words end in "</w>":
# how text is normalised and how a word is cut before merges apply.
_WORD_NORMALIZER = ("NFC", "Replace", "Lowercase")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte classes of plain text: white space, Latin-1 letters, digits, symbols. The
# pattern above cuts plain words into letter runs, single digits and symbol runs.
_SPACE, _LETTER, _DIGIT, _SYMBOL, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[33:127] = _SYMBOL
_CLASS[48:58] = _DIGIT
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[ord("'")] = _OTHER           # contractions have rules of their own
_LATIN_LEAD = 0xC3                  # first UTF-8 byte of U+00C0 to U+00FF
_NOT_LETTERS = (0x97, 0xB7)         # second bytes of the signs for times and divide

# Slots of the word cache (a power of two); half of them are filled at most.
_SLOTS = 1 << 22


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the default file in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _visible_bytes() -> dict[int, str]:
    """Byte-level BPE's printable stand-in for every byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes Arrow arrays of texts; keeps the ids of words it has seen."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(content)
        normalizer = spec.get("normalizer") or {}
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = tuple(x["type"] for x in normalizer.get("normalizers", [])) \
            == _WORD_NORMALIZER and cuts[0].get("pattern") == {"Regex": _WORD_PATTERN} \
            and cuts[0].get("behavior") == "Removed" and spec.get("post_processor") is None
        self.model = self.tokenizer.model
        self.visible = _visible_bytes()
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros(_SLOTS, np.int32)
        # entry 0 stands for an empty slot
        self.keys = np.zeros(1, np.uint64)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and each text's bounds; NULL is empty."""
        if not self.by_word:
            found = self.tokenizer.encode_batch(
                [t or "" for t in texts.to_pylist()], add_special_tokens=False)
            bounds = np.concatenate([[0], np.cumsum([len(e.ids) for e in found])])
            return np.array([i for e in found for i in e.ids], dtype=self.dtype), \
                bounds.astype(np.int64)
        text, starts, lengths, bounds, whole = _plain_runs(*text_bytes(texts))
        entry = self._entries(text, hash_spans(text, starts, lengths), starts, lengths, whole)
        n_ids = self.lengths[entry]
        ids = self.ids[gather_runs(self.starts[entry], n_ids)]
        return ids, np.concatenate([[0], np.cumsum(n_ids)])[bounds]

    def _entries(self, text, hashes, starts, lengths, whole) -> np.ndarray:
        """Cache entry of every span; unseen spans are encoded first."""
        if len(self.keys) > _SLOTS // 2:
            self._forget()
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        entry = self.slots[slot]
        rest = np.flatnonzero(self.keys[entry] != hashes)
        second = (hashes[rest] >> np.uint64(40)).astype(np.int64) & (_SLOTS - 1)
        entry[rest] = self.slots[second]
        rest = rest[self.keys[entry[rest]] != hashes[rest]]
        if not len(rest):
            return entry
        new, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
        first = rest[first]
        ids = self._encode_spans(text, starts[first], lengths[first], whole[first])
        n_ids = np.fromiter(map(len, ids), np.int64, len(ids))
        number = len(self.keys) + np.arange(len(new))
        self.keys = np.concatenate([self.keys, new])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(n_ids) - n_ids])
        self.lengths = np.concatenate([self.lengths, n_ids])
        self.ids = np.concatenate([self.ids, np.fromiter(
            itertools.chain.from_iterable(ids), self.dtype, int(n_ids.sum()))])
        for at in (slot[first], (new >> np.uint64(40)).astype(np.int64) & (_SLOTS - 1)):
            free = self.slots[at] == 0
            self.slots[at[free]] = number[free]
        entry[rest] = number[which]
        return entry

    def _encode_spans(self, text, starts, lengths, whole) -> list[list[int]]:
        data, merge = text.tobytes(), self.model.tokenize
        out = []
        for start, length, is_word in zip(starts.tolist(), lengths.tolist(), whole.tolist()):
            span = data[start:start + length]
            if is_word:
                out.append(self.tokenizer.encode(span.decode("utf-8", "replace"),
                                                 add_special_tokens=False).ids)
            else:
                shown = span.decode() if span.isascii() else "".join(map(self.visible.get, span))
                out.append([t.id for t in merge(shown)])
        return out


def _plain_runs(raw: np.ndarray, offsets: np.ndarray):
    """Cut texts into spans that are encoded on their own.

    Plain words become lower-case letter runs, single digits and symbol runs;
    a word with any other character stays one span with its case kept.
    Returns the text to read spans from (8 spare bytes at its end), first byte
    and length of every span, each text's span bounds, and which spans are
    whole words.
    """
    text = np.concatenate([raw, np.zeros(8, np.uint8)])
    kind = _CLASS[raw]
    upper = (raw >= 65) & (raw <= 90)
    lead = np.flatnonzero(raw[:-1] == _LATIN_LEAD)
    after = raw[lead + 1]
    lead = lead[~np.isin(after, _NOT_LETTERS)]
    kind[lead] = kind[lead + 1] = _LETTER
    lead = lead[(raw[lead + 1] < 0x9F)]
    upper[lead + 1] = True
    special = np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|")))
    kind[special] = _OTHER
    text[:len(raw)][upper] += 32
    begins = np.ones(len(raw), dtype=bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    begins &= kind != _SPACE
    odd = np.flatnonzero(kind == _OTHER)
    words = np.zeros(0, np.int64)
    if len(odd):
        word_starts, word_lengths, _ = word_spans(raw, offsets)
        words = np.unique(np.searchsorted(word_starts, odd, side="right") - 1)
        words, word_lengths = word_starts[words], word_lengths[words]
        inside = gather_runs(words, word_lengths)
        text[inside] = raw[inside]
        begins[inside] = False
        begins[words] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(raw))
    # a span ends at white space, at the next span or at the end of its text
    blank = np.append(np.flatnonzero(kind == _SPACE), len(raw))
    ends = np.minimum(ends, blank[np.searchsorted(blank, starts)])
    whole = np.zeros(len(starts), dtype=bool)
    whole[np.searchsorted(starts, words)] = True
    return text, starts, ends - starts, np.searchsorted(starts, offsets), whole


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker process and file."""
    return TokenEncoder(path)
