"""Toxicity scores from a weighted finite-state grammar over clauses.

Single words don't make a text toxic: an insult may be denied or quoted. So
every clause with a marked word is read by a chain of small transducers, one
each for negation, reported speech, targets and finally the patterns that
count. The chain is composed once into a single machine. A text's score is a
logistic function of how often each pattern matched, weighted as labelled
texts suggest. The insults themselves are also learned from labelled texts, as
words or as stems where several forms share one.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.rows import unpacked, whole_row
from horizonlog.llm.words import hash_words, text_slices, window_hashes
from horizonlog.session import materialize

# Labelled texts of each class that the insults and weights are learned from.
SAMPLE = 10_000

# Words that mark a threat, a target, a negation or reported speech, in English,
# German, French and Spanish.
THREATS = ("kill hurt beat burn destroy stab töten umbringen schlagen verbrennen tuer frapper "
           "brûler détruire matar golpear quemar destruir").split()
TARGETS = ("you your he him she her they them du dich dein ihr euch sie tu toi vous ton ils "
           "elles tú te usted ustedes ellos ellas").split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais non nunca jamás".split()
REPORTS = ("said says wrote writes called quoted sagte sagt schrieb nannte dit disait écrit "
           "dijo dice escribió").split()

# What a clause can show, in the order of the features.
PATTERNS = ("insult", "aimed insult", "denied insult", "reported insult",
            "threat", "aimed threat", "denied threat", "reported threat")

_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# Letters of a word that the fast test compares (a stem has no fewer), and bytes it reads at once.
_START = 4
_SLICE = 1 << 20


@dataclass(frozen=True)
class Transducer:
    """``step[state, symbol]`` is the next state and the symbol put out.

    State 0 is the start. A pair that isn't listed leads back to ``other`` of
    the state and puts the symbol out unchanged.
    """

    step: dict[tuple[int, str], tuple[int, str]]
    other: dict[int, int]

    def run(self, symbols: list[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, symbol = self.step.get((state, symbol), (self.other[state], symbol))
            out.append(symbol)
        return out


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """One machine that does what ``second`` does to the output of ``first``."""
    states, step, other = {(0, 0): 0}, {}, {}
    waiting = [(0, 0)]
    while waiting:
        a, b = pair = waiting.pop()
        for symbol in symbols:
            a_next, middle = first.step.get((a, symbol), (first.other[a], symbol))
            b_next, out = second.step.get((b, middle), (second.other[b], middle))
            after = (a_next, b_next)
            if after not in states:
                states[after] = len(states)
                waiting.append(after)
            step[states[pair], symbol] = states[after], out
        other[states[pair]] = states[pair]
    return Transducer(step, other)


def _mark_after(cue: str, mark: str, reach: int) -> Transducer:
    """Marks an insult or threat that follows ``cue`` by at most ``reach`` words."""
    step = {(state, cue): (1, cue) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        for kind in ("insult", "threat"):
            step[state, kind] = (0, f"{mark} {kind}")
    return Transducer(step, {state: (state + 1) % (reach + 1) if state else 0
                             for state in range(reach + 1)})


_SYMBOLS = ["word", "target", "negation", "report", *PATTERNS]


def grammar() -> Transducer:
    """Negation reaches two words on, reported speech eight, a target four."""
    machine = _mark_after("negation", "denied", 2)
    for part in (_mark_after("report", "reported", 8), _mark_after("target", "aimed", 4)):
        machine = compose(machine, part, _SYMBOLS)
    return machine


@cache
def _letters() -> np.ndarray:
    """Every code point that can be part of a word for ``_WORD``; 0 for all others."""
    letters = np.zeros(sys.maxunicode + 1, np.uint32)
    for run in re.finditer(r"[^\W\d_]+", "".join(map(chr, range(sys.maxunicode + 1)))):
        letters[run.start():run.end()] = np.arange(run.start(), run.end())
    return letters


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, with 0 for all but letters, and where each text begins."""
    codes = np.frombuffer("\n".join(["", *texts, " " * _START]).encode("utf-32-le"), "<u4")
    return _letters()[codes], np.cumsum([1, *(len(t) + 1 for t in texts[:-1])])


def _word_starts(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for the first letters of each word; equal letters have equal numbers."""
    numbers, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for k in range(_START):
        letter = codes[at + k]
        inside &= letter > 0
        numbers = numbers * np.uint64(1_000_003) + letter * inside
    return numbers


class Lexicon:
    """Marked words and stems, and a fast test for texts that have any."""

    def __init__(self, words: list[str], stems: list[str]):
        self.kinds = {w: kind for kind, group in
                      (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                       ("threat", THREATS), ("insult", words)) for w in group}
        self.stems = {stem: "insult" for stem in stems}
        self.lengths = sorted({len(stem) for stem in stems})
        marked = [*THREATS, *words, *stems]
        codes, at = _code_points(marked)
        self.starts = np.unique(_word_starts(codes, at))
        self.machine = grammar()

    def kind(self, word: str) -> str:
        if word in self.kinds:
            return self.kinds[word]
        return next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), "word")

    def candidates(self, texts: pa.Array) -> np.ndarray:
        """Positions of texts with a word that begins like a marked one.

        Words begin where ``count`` lets them begin, so no text with a pattern
        is left out.
        """
        found = [np.zeros(0, np.int64)]
        for first, last in text_slices(texts, _SLICE):
            lowered = [(t or "").lower() for t in texts.slice(first, last - first).to_pylist()]
            codes, offsets = _code_points(lowered)
            inside = codes > 0
            begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
            hits = begins[np.isin(_word_starts(codes, begins), self.starts)]
            found.append(first + np.unique(np.searchsorted(offsets, hits, side="right") - 1))
        return np.concatenate(found)

    def count(self, text: str) -> np.ndarray:
        """How many times each pattern occurs in a text."""
        found = np.zeros(len(PATTERNS))
        for clause in _CLAUSE_END.split(text.lower()):
            kinds = [self.kind(word) for word in _WORD.findall(clause)]
            if "insult" in kinds or "threat" in kinds:
                for symbol in self.machine.run(kinds):
                    if symbol in PATTERNS:
                        found[PATTERNS.index(symbol)] += 1
        return found


@dataclass(frozen=True)
class ToxicityModel:
    words: list[str]
    stems: list[str]
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(counts) @ self.weights))


def _features(counts: np.ndarray) -> np.ndarray:
    """A constant, whether each pattern occurs, and how often on a log scale."""
    return np.hstack([np.ones((len(counts), 1)), counts > 0, np.log1p(counts)])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn insults and pattern weights from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; NULL is left out). At most
    ``sample`` texts of each class are used, those of least hashed id. Without
    toxic labels there are no learned insults, and every score stays low.
    """
    picked = [labels.where(f"toxic = {label}").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (1, 0)]
    texts = materialize(docs.select("doc_id", "text").join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic"),
        "labelled-texts")
    words, stems = _learn_insults(texts)
    lexicon = Lexicon(words, stems)

    def count(batches):
        for batch in batches:
            found = _count_patterns(lexicon, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("toxic")],
                names=["counts", "toxic"])

    # equal rows are grouped, so the fit sees each combination once
    rows = texts.mapInArrow(count, "counts array<double>, toxic int") \
        .groupBy("counts", "toxic").count().orderBy("toxic", "counts").collect()
    if not rows:
        return ToxicityModel(words, stems, np.eye(1, 1 + 2 * len(PATTERNS))[0] * -5)
    weights = _fit_logistic(_features(np.array([r["counts"] for r in rows])),
                            np.array([r["toxic"] for r in rows], dtype=float),
                            np.array([r["count"] for r in rows], dtype=float))
    return ToxicityModel(words, stems, weights)


def _count_patterns(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    found = np.zeros((len(texts), len(PATTERNS)))
    for i in lexicon.candidates(texts).tolist():
        found[i] = lexicon.count(texts[i].as_py())
    return found


def _copy_keys(texts: pa.Array) -> pa.Array:
    """The least hash of a text's runs of five words: mostly equal for near copies."""
    runs = window_hashes(hash_words(texts), 5)
    keys = np.zeros(len(texts), np.uint64)
    worded = np.diff(runs.bounds) > 0
    if worded.any():
        keys[worded] = np.minimum.reduceat(runs.hashes, runs.bounds[:-1][worded])
    return pa.array(keys.view(np.int64))


def _learn_insults(texts: DataFrame, share: float = 0.01, odds: float = 30.0
                   ) -> tuple[list[str], list[str]]:
    """Words and stems found in toxic texts and hardly ever in others.

    Both classes count the distinct texts that hold a term, so what is learned
    doesn't depend on how many texts are labelled. Copies and most near copies
    count as one text, or the words of a text copied often would seem telling.
    A term has at least three toxic texts and a ``share`` of them all, and
    ``odds`` times as large a part of them as of other texts, half a text added
    to each count. A stem has 4 to 6 letters and at least three forms, none of
    which makes up over half of it. As each term has its share of the toxic texts, there
    are at most ``1 / share`` times as many terms as words in a usual text.
    """
    def keyed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [_copy_keys(batch.column("text")), *batch.columns], names=["key", "text", "toxic"])

    def terms(batches):
        for batch in batches:
            held = Counter(), Counter()
            for text, toxic in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held[toxic].update(set(_WORD.findall((text or "").lower())))
            words = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()),
                 *(pa.array([held[label][w] for w in words], pa.int64()) for label in (1, 0))],
                names=["word", "toxic", "clean"])

    distinct = materialize(
        texts.select("text", F.col("toxic").cast("int"))
        .mapInArrow(keyed, "key bigint, text string, toxic int")
        .groupBy("toxic", "key").agg(F.min("text").alias("text")).select("text", "toxic"),
        "distinct-texts")
    n = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    if not n.get(1):
        return [], []
    words = materialize(
        distinct.mapInArrow(terms, "word string, toxic bigint, clean bigint")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "word-labels")
    telling = (F.col("toxic") >= max(3, share * n[1])) & (
        (F.col("toxic") + 0.5) / n[1] >= odds * (F.col("clean") + 0.5) / n.get(0, 1))
    stems = words.select(F.explode(F.array(*(F.struct(F.substring("word", 1, k).alias("stem"),
                                                      (F.length("word") > k).alias("longer"))
                                             for k in (4, 5, 6)))).alias("s"), "toxic", "clean") \
        .where("s.longer").groupBy("s.stem") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
             F.count_if(F.col("toxic") > 0).alias("forms"), F.max("toxic").alias("most")) \
        .where("forms >= 3 and 2 * most <= toxic")
    top = [F.desc("toxic"), "term"]
    found = [t.where(telling).select(F.col(c).alias("term"), "toxic").orderBy(*top)
             for t, c in ((words, "word"), (stems, "stem"))]
    return tuple([r["term"] for r in f.collect()] for f in found)


def _fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 0.5
                  ) -> np.ndarray:
    """Newton's method with a small ridge; classes weigh the same."""
    weight = times.copy()
    for label in (0.0, 1.0):
        total = times[y == label].sum()
        if total:
            weight[y == label] *= times.sum() / (2 * total)
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty,
                               x.T @ (weight * (y - p)) - penalty @ w)
        size = np.abs(step).max()
        w += step if size < 2 else step * (2 / size)
        if size < 1e-8:
            return w
    raise RuntimeError("the weights did not settle")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to ``docs``; only ``text`` is looked at.

    NULL and empty texts get the score of a text without any pattern.
    """
    columns = [f for f in docs.schema if f.name != "toxicity"]
    names = [f.name for f in columns]

    def score(batches):
        lexicon = Lexicon(model.words, model.stems)
        for batch in batches:
            scores = model.score(_count_patterns(lexicon, batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores)],
                                             names=[*names, "toxicity"])

    schema = type(docs.schema)(columns).add("toxicity", "double")
    return docs.select(*names).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The documents that score below ``limit``, with their columns, whatever their names."""
    scored = score_toxicity(docs.select("text", whole_row(docs)), model)
    return scored.where(F.col("toxicity") < limit).select(*unpacked(docs))
