"""Find stretches of a text that repeat themselves back to back, and collapse them.

A run is a stretch of words with a period of q words (words q apart are equal)
that is at least four periods long and can't be made longer on either side.
Loops in generated text, stuck templates and rows of filler look like this.

The search uses a suffix array with its inverse (ISA) and the lengths of common
prefixes (LCP). Two neighbouring parts of an LCP interval of depth d hold suffixes
that agree in d words and no more. So if suffix i lies in one part and i + d or i - d
in the other, a word sequence of length d stands there twice in a row, and the
repetition ends with it. It is enough to test the suffixes of the smaller part,
so the work is n log n for any text. Each such square is then turned to the
left as far as the period holds, which gives the run; squares of one run merge.

Only stretches where every three-word window occurs three times or more can hold
a run. The suffix array is built for those alone, for many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from horizonlog.llm.words import gather_runs, hash_spans, mix, text_bytes, text_slices, word_spans

# Periods in a run at least, and words at least.
LEAST_PERIODS, LEAST_WORDS = 4, 6

_SLICE_BYTES = 4 << 20
# Suffixes tested at once.
_TESTS = 2_000_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def find_word_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are split
    at ASCII white space and compared exactly. Returns per row ``doc_id``;
    ``runs``, an array of (start, length, period) in words, by start and period; and
    ``collapsed``: the words joined by single spaces, but of each run only its
    first period, as far as no other run drops that too. A NULL text and one
    without words give no runs and an empty text.
    """
    def find(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text"), _SLICE_BYTES):
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *_runs_and_texts(rows.column("text"))],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
              "collapsed string")


def _runs_and_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    raw, offsets = text_bytes(texts)
    starts, lengths, bounds = word_spans(raw, offsets)
    words = hash_spans(np.concatenate([raw, np.zeros(8, np.uint8)]), starts, lengths)
    first, size, period = word_runs(words, bounds)
    text = np.searchsorted(bounds, first, side="right") - 1
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(first - bounds[text]), pa.array(size), pa.array(period)],
        names=["start", "length", "period"]))
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + size, -1)
    keep = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    return runs, _joined(raw, starts[keep], lengths[keep], np.searchsorted(keep, bounds))


def _joined(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
            ) -> pa.Array:
    """Texts of the given words, joined by spaces; text i has words from ``bounds[i]`` on."""
    is_last = np.zeros(len(starts) + 1, dtype=bool)
    is_last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    is_last = is_last[:-1]
    # every word but a text's last takes the white space after it along
    ends = starts + lengths + ~is_last
    edge = np.zeros(len(raw) + 1, dtype=np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    data = raw.copy()
    data[(starts + lengths)[~is_last]] = 32
    data = data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
    size = np.concatenate([[0], np.cumsum(ends - starts)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(size), pa.py_buffer(data))


def word_runs(words: np.ndarray, bounds: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs, by first word and period.

    ``words`` are the hashed words of many texts; text i's are those from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    first, length = repetitive_stretches(words, bounds)
    none = np.zeros(0, dtype=np.int64)
    if not len(first):
        return none, none, none
    # stretches back to back, each followed by a word that occurs nowhere else
    ends = np.cumsum(length + 1)
    place = gather_runs(first, length + 1)
    _, symbols = np.unique(words[np.minimum(place, len(words) - 1)], return_inverse=True)
    symbols[ends - 1] = len(place) + np.arange(len(ends))
    index = SuffixIndex(symbols, int(length.max()))
    square, period = index.branching_squares()
    start = square - index.common_before(square, square + period)
    length = square + 2 * period - start
    fits = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[fits], length[fits], period[fits]
    # the same stretch also shows with multiples of its period
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = place[start[new]], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repetitive_stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of all stretches that may hold runs.

    In a run, every window of three words occurs three times or more.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(words) < LEAST_WORDS:
        return none, none
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    windows = mix(words[:-2] + _GOLDEN * (text[:-2] + np.uint64(1)))
    windows = mix(windows * _GOLDEN + words[1:-1])
    windows = mix(windows * _GOLDEN + words[2:])
    inside = np.flatnonzero(text[:-2] == text[2:])
    order = inside[np.argsort(windows[inside])]
    thrice = np.flatnonzero(windows[order[2:]] == windows[order[:-2]])
    often = np.zeros(len(words) + 1, dtype=np.int8)
    for i in range(3):
        often[order[thrice + i]] = 1
    edges = np.diff(often, prepend=np.int8(0))
    first = np.flatnonzero(edges == 1)
    length = np.flatnonzero(edges == -1) - first + 2
    long = length >= LEAST_WORDS
    return first[long], length[long]


class SuffixIndex:
    """Suffix array of a sequence, its inverse, and common lengths of any two suffixes.

    ``ranks[k]`` orders all windows of 2 ** k symbols, so equal ranks are equal
    windows. The last symbol occurs once.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        n = len(symbols)
        rank = np.unique(symbols, return_inverse=True)[1]
        self.ranks = [rank.astype(np.int32)]
        width = 1
        while width <= longest and rank.max() < n - 1:
            after = np.zeros(n, dtype=np.int64)
            after[:-width] = rank[width:] + 1
            rank = np.unique(rank.astype(np.int64) * (n + 1) + after, return_inverse=True)[1]
            self.ranks.append(rank.astype(np.int32))
            width *= 2
        self.isa = rank
        self.order = np.empty(n, dtype=np.int64)
        self.order[rank] = np.arange(n)
        self.lcp = self._common_after(self.order[:-1], self.order[1:])

    def _common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols two different suffixes have in common."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before two places are the same; ``a`` lies before ``b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, width = self.ranks[k], 1 << k
            left = a - length - width
            same = (left >= 0) & (rank[left] == rank[b - length - width])
            length += same.astype(np.int64) << k
        return length

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and half length of all squares whose repetition ends with them."""
        before, after = _smaller_neighbours(self.lcp)
        split = np.flatnonzero(self.lcp > 0)
        before, after = before[split], after[split]
        # suffixes before + 1 to split lie on one side, split + 1 to after on the other
        is_left = split - before <= after - split
        first = np.where(is_left, before + 1, split + 1)
        count = np.where(is_left, split - before, after - split)
        low = np.where(is_left, split + 1, before + 1)
        high = np.where(is_left, after, split)
        depth = self.lcp[split]
        starts, periods = [], []
        ends = np.cumsum(count)
        i = 0
        while i < len(split):
            done = ends[i] - count[i]
            j = max(int(np.searchsorted(ends, done + _TESTS, side="right")), i + 1)
            part = np.repeat(np.arange(i, j), count[i:j])
            suffix = self.order[gather_runs(first[i:j], count[i:j])]
            for step in (depth[part], -depth[part]):
                other = suffix + step
                real = (other >= 0) & (other < len(self.isa))
                rank = self.isa[np.where(real, other, 0)]
                hit = real & (low[part] <= rank) & (rank <= high[part])
                starts.append(np.minimum(suffix, other)[hit])
                periods.append(depth[part][hit])
            i = j
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(periods)


def _smaller_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per place: the last one before it with no larger value, and the next with a smaller one."""
    held = values.tolist()
    before, after = [-1] * len(held), [len(held)] * len(held)
    open_places: list[int] = []
    for place, value in enumerate(held):
        while open_places and held[open_places[-1]] > value:
            after[open_places.pop()] = place
        if open_places:
            before[place] = open_places[-1]
        open_places.append(place)
    return np.array(before, dtype=np.int64), np.array(after, dtype=np.int64)
