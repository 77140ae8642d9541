"""Sampled segmentations of texts into SentencePiece pieces, and lossless decoding.

A text has many segmentations into vocabulary pieces. One is drawn with the
probability that a unigram model over the pieces gives it: a forward pass over
the lattice of pieces sums the ways to reach every character, and a backward
pass draws one piece after another from the end. Random numbers are a hash of
the row's key, the place in the text and a seed, so a rerun draws the same.

Pieces never span a space or a line feed, so the lattice falls apart into short
runs. The forward pass goes through all distinct runs of a few megabytes of text
at once, one place after another, so its memory doesn't grow with the corpus.

BPE vocabularies rank pieces but give no probabilities; the piece of rank r
gets one in proportion to 1 / (r + 10), as word frequencies fall.
"""

from __future__ import annotations

import functools
import math
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.words import gather_runs, hash_spans, mix, text_bytes, text_slices

DEFAULT_PIECES = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
# Ends a run of bytes; no UTF-8 text holds it.
_END = 0xFF
# Runs of more bytes than this go through the forward pass one by one.
_LONG_RUN = 256


@dataclass
class Lattice:
    """Pieces that end at each place of many runs, with running probabilities."""

    last_node: np.ndarray       # per run, the node at its end
    first_edge: np.ndarray      # per node
    running: np.ndarray         # per edge, as are the next two
    origin: np.ndarray          # node where the piece begins, -1 at the run's start
    piece: np.ndarray


def piece_file(path: str | None = None) -> str:
    """The vocabulary: ``path``, or the default file in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)


class PieceSampler:
    """Draws segmentations and decodes ids with one vocabulary file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.log_p, written = {}, []
        self.byte_id = np.zeros(256, dtype=np.int64)
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                written.append(bytes([int(piece[1:-1], 16)]))
                continue
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            written.append(piece.replace(_SPACE_MARK, " ").encode() if plain else b"")
            # a space can only begin a piece
            if plain and piece and _SPACE_MARK not in piece[1:]:
                self.log_p[piece.replace(_SPACE_MARK, " ")] = (i, -math.log(i + 10))
        # bytes, and only they, keep this value
        self.id_log_p = np.full(self.size, -math.log(self.size + 10))
        for i, log_p in self.log_p.values():
            self.id_log_p[i] = log_p
        lengths = np.array([len(w) for w in written])
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_at, self.written_length = np.cumsum(lengths) - lengths, lengths
        self._build_tree()

    def _build_tree(self) -> None:
        """A tree of the pieces' bytes: next node by node and byte, and each node's piece."""
        steps, found = {}, {}
        for text, (i, _) in self.log_p.items():
            node = 0
            for byte in text.encode():
                node = steps.setdefault(node << 8 | byte, len(steps) + 1)
            found[node] = i
        self.next_node = np.zeros((len(steps) + 1) << 8, dtype=np.int32)
        self.next_node[list(steps)] = list(steps.values())
        self.piece_at = np.full(len(steps) + 1, -1, dtype=np.int32)
        self.piece_at[list(found)] = list(found.values())

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled ids of all texts back to back, and each text's bounds."""
        padded = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), "")
        raw, offsets = text_bytes(padded)
        begins = (raw == 0x20) | (raw == 0x0A)
        begins[1:] |= raw[:-1] == 0x0A
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(raw)))
        bounds = np.searchsorted(starts, offsets)
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        _, first, which = np.unique(hash_spans(padded, starts, lengths),
                                    return_index=True, return_inverse=True)
        lattice = self.lattice(padded, starts[first], lengths[first])
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        place = np.arange(len(starts)) - bounds[text]
        run = np.flatnonzero(np.diff(offsets)[text] > 1)     # an empty text has no ids
        state = mix(keys[text[run]] + place[run].astype(np.uint64) * _GOLDEN)
        node = lattice.last_node[which[run]]
        drawn = []
        while len(run):
            state = mix(state + _GOLDEN)
            chance = (state >> np.uint64(11)) * 2.0 ** -53
            edge = lattice.first_edge[node]
            further = np.flatnonzero(chance >= lattice.running[edge])
            while len(further):
                edge[further] += 1
                further = further[chance[further] >= lattice.running[edge[further]]]
            drawn.append((run, lattice.piece[edge]))
            node = lattice.origin[edge]
            more = node >= 0
            run, node, state = run[more], node[more], state[more]
        return _in_order(drawn, len(starts), bounds)

    def lattice(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Lattice:
        """Forward pass over the runs ``data[start:start + length]``.

        ``data`` has at least one spare byte at its end. A run's probabilities
        depend on its bytes alone, not on the runs beside it.
        """
        width = lengths + 1
        text = data[gather_runs(starts, width)]
        last_node = np.cumsum(width) - 1
        text[last_node] = _END
        origin, node, piece = self._edges(text)
        begin = np.repeat(last_node - lengths, width)
        depth = np.where(np.repeat(lengths, width) > _LONG_RUN, 0, np.arange(len(text)) - begin)
        order = np.argsort(node, kind="stable")
        order = order[np.argsort(depth[node[order]].astype(np.uint16), kind="stable")]
        origin, node, piece = origin[order], node[order], piece[order]
        log_p = self.id_log_p[piece]

        heads = np.flatnonzero(np.diff(node, prepend=-1))
        n_edges = np.diff(np.append(heads, len(node)))
        first_edge = np.zeros(len(text), dtype=np.int64)
        first_edge[node[heads]] = heads
        reach = np.zeros(len(text))
        wave = np.searchsorted(depth[node[heads]], np.arange(_LONG_RUN + 2))
        _reach_in_turn(reach, origin, node, log_p, heads[:wave[1]], n_edges[:wave[1]])
        for a, b in zip(wave[1:-1].tolist(), wave[2:].tolist()):
            if a == b:
                break
            edges = slice(heads[a], heads[b - 1] + n_edges[b - 1])
            score = reach[origin[edges]] + log_p[edges]
            group = heads[a:b] - heads[a]
            top = np.maximum.reduceat(score, group)
            share = np.exp(score - np.repeat(top, n_edges[a:b]))
            reach[node[heads[a:b]]] = top + np.log(np.add.reduceat(share, group))

        running = np.exp(reach[origin] + log_p - reach[node])
        for k in range(1, n_edges.max(initial=0)):
            later = heads[n_edges > k] + k
            running[later] += running[later - 1]
        running[heads + n_edges - 1] = np.inf        # the last edge takes what rounding leaves
        return Lattice(last_node, first_edge, running,
                       np.where(origin == begin[origin], -1, origin), piece)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, end and id of every piece found in ``text``."""
        leads = (text & 0xC0) != 0x80
        char_at = np.flatnonzero(leads)
        char = np.cumsum(leads) - 1
        start, tree, length = char_at, np.zeros(len(char_at), np.int32), 0
        found = []
        while len(start):
            tree = self.next_node[tree.astype(np.int64) << 8 | text[start + length]]
            length += 1
            inside = tree > 0
            start, tree = start[inside], tree[inside]
            piece = self.piece_at[tree]
            whole = piece >= 0
            found.append((start[whole], start[whole] + length, piece[whole]))
        # a character that is no piece is spelled in bytes
        known = np.zeros(len(char_at), dtype=bool)
        for first, end, _ in found:
            known[char[first[char_at[char[first] + 1] == end]]] = True
        spelled = np.flatnonzero(~known[char] & (text != _END))
        found.append((spelled, spelled + 1, self.byte_id[text[spelled]]))
        return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of runs of ids; the exact inverse of ``encode``."""
        length = self.written_length[ids]
        data = self.written[gather_runs(self.written_at[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[bounds]
        return [data[a + 1:b].decode("utf-8", "replace") for a, b in
                zip(ends[:-1].tolist(), ends[1:].tolist())]


def _reach_in_turn(reach, origin, node, log_p, heads, n_edges) -> None:
    """Fill ``reach`` node by node: few long runs leave nothing to do side by side."""
    for head, n in zip(heads.tolist(), n_edges.tolist()):
        scores = [reach[origin[e]] + log_p[e] for e in range(head, head + n)]
        top = max(scores)
        reach[node[head]] = top + math.log(sum(math.exp(score - top) for score in scores))


def _in_order(drawn, n_runs: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in reading order, though each run's were drawn from its end."""
    n_drawn = np.zeros(n_runs + 1, dtype=np.int64)
    for run, _ in drawn:
        n_drawn[run + 1] += 1
    ends = np.cumsum(n_drawn)
    ids = np.empty(ends[-1], dtype=np.int32)
    for step, (run, piece) in enumerate(drawn):
        ids[ends[run + 1] - 1 - step] = piece
    return ids, ends[bounds]


@functools.lru_cache(maxsize=2)
def sampler(path: str) -> PieceSampler:
    """One sampler per worker process and file."""
    return PieceSampler(path)


def sample_pieces(docs: DataFrame, key: str = "doc_id", seed: int = 0,
                  vocabulary: str | None = None) -> DataFrame:
    """Draw one segmentation per row of ``docs``.

    Returns the ``key`` column, ``n_pieces``, ``piece_ids`` and ``lossless``,
    whether decoding gives the text back. Rows with equal keys and texts get
    equal segmentations; a NULL key is a key like any other. NULL and empty
    texts have no pieces.
    """
    file = piece_file(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def draw(batches):
        pieces = sampler(file)
        for batch in batches:
            for first, last in text_slices(batch.column("text"), _SLICE_BYTES):
                rows = batch.slice(first, last - first)
                texts = rows.column("text")
                ids, bounds = pieces.encode(texts, rows.column("_seed").to_numpy()
                                            .astype(np.uint64))
                same = [a == (b or "") for a, b in
                        zip(pieces.decode(ids, bounds), texts.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(same)], names=[key, "n_pieces", "piece_ids", "lossless"])

    return docs.select(key, "text", F.xxhash64(F.lit(seed), key).alias("_seed")) \
        .mapInArrow(draw, f"`{key}` {kind}, n_pieces bigint, piece_ids array<int>, "
                          "lossless boolean")
