"""Text quality from a linear-chain conditional random field over lines.

Every line is described by the shares of its characters and words that tend to
mark junk (capitals, symbols, separators, digits, repeated words) and by the
same figures of the lines before and after it. The chain labels lines good or
bad; a document's quality is the mean probability of a good line, weighted by
line length and calibrated on labelled documents. The model is some thirty
numbers, so it is fitted on the driver from a bounded sample and sent with the
function that scores whole texts where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.blocks import text_blocks
from rillet.session import bound_text_batches
from rillet.sources.tables import read_table

GOOD_FROM = 0.3
# Bounds of the training sample: documents, and bytes of a document's text.
TRAIN_DOCUMENTS = 3000
TRAIN_BYTES = 20_000
FITTING_STEPS = 300
_BLOCK_BYTES = 1 << 20

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!", b"|",
            b"#$%&*@^~=+<>\\/{}[]_`", b".,;:?")
_BLANKS = b" \t\n\v\f\r"


def line_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a block, the lines' byte lengths and each text's number of lines."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, side="right") - 1
    counts = np.bincount(text, minlength=len(offsets) - 1) + 1
    last = np.cumsum(counts) - 1
    ends = np.empty(last[-1] + 1, dtype=np.int64)
    inner = np.ones(len(ends), dtype=bool)
    inner[last] = False
    ends[inner], ends[last] = breaks, offsets[1:]
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[last - counts + 1] = offsets[:-1]

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, dtype=np.int32)
        np.cumsum(flags, dtype=np.int32, out=total[1:])
        return (total[ends] - total[starts]).astype(np.float64)

    upper, lower, digits, calls, bars, symbols, stops = (
        per_line(np.isin(np.arange(256), list(chars))[data]) for chars in _CLASSES)
    blank = np.isin(np.arange(256), list(_BLANKS))[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:] = blank if len(data) else True
    first = np.flatnonzero(~blank & edge[:-1])
    edge[:-1], edge[-1] = blank, True
    final = np.flatnonzero(~blank & edge[1:])
    same = np.zeros(len(data), dtype=bool)
    if len(first) > 1:
        same[first[1:]] = ((data[first[1:]] | 32) == (data[first[:-1]] | 32)) & (data[final[1:]] == data[final[:-1]]) \
            & (np.diff(final) == np.diff(first))
    starts_word = np.zeros(len(data), dtype=bool)
    starts_word[first] = True
    words, lengths = np.maximum(per_line(starts_word), 1), ends - starts
    solid = np.maximum(lengths - per_line(blank), 1)
    own = np.stack([upper / np.maximum(upper + lower, 1), digits / solid, np.minimum(calls / words, 1),
                    np.minimum(bars / words, 1), np.minimum(symbols / words, 2), np.minimum(stops / words, 1),
                    per_line(same) / words, np.minimum(solid / words / 10, 2), np.log1p(lengths) / 8], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[last - counts + 1], after[last] = 0, 0
    alone = np.zeros((len(own), 2))
    alone[last - counts + 1, 0] = alone[last, 1] = 1
    return np.hstack([own, before, after, alone, np.ones((len(own), 1))]), lengths, counts


def marginals(good: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``good`` holds each line's score for being good over bad, ``moves`` the 2 x 2
    scores of neighbouring labels. Returns each line's probability of being good
    and the expected number of each label pair.
    """
    node = np.exp(np.stack([np.minimum(-good, 0), np.minimum(good, 0)], axis=1))
    step = np.exp(moves)
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], -counts[order]
    forward, backward = node.copy(), np.ones_like(node)
    forward /= forward.sum(axis=1, keepdims=True)
    longest = int(counts.max())
    for t in range(1, longest):
        rows = starts[:np.searchsorted(sizes, -t)] + t
        value = (forward[rows - 1] @ step) * node[rows]
        forward[rows] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        rows = starts[:np.searchsorted(sizes, -t)] + t
        value = (node[rows] * backward[rows]) @ step.T
        backward[rows - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(node), dtype=bool)
    inner[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (node[at] * backward[at])[:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Line weights, label moves, and the slope and intercept that turn a mean into a probability."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        means = [self._means(*line_table(data, offsets)) for data, offsets in text_blocks(texts, _BLOCK_BYTES)]
        return 1 / (1 + np.exp(-self.slope * np.concatenate([np.zeros(0), *means]) - self.intercept))

    def _means(self, lines: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        good, _ = marginals(lines @ self.weights, counts, self.moves)
        return _weighted(good, lengths, counts)


def _weighted(good: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts, weight = np.cumsum(counts) - counts, lengths + 1.0
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def _ascend(gradient, size: int, steps: int = FITTING_STEPS, rate: float = 0.1) -> np.ndarray:
    """Maximise by gradient steps scaled by their running mean square (Adam)."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at = at + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return at


def fit_quality(texts: list[str | None], labels: list[int]) -> QualityModel:
    """Fit the chain on labelled documents.

    Lines first take their document's label. Lines of bad documents that the
    fitted chain finds good are then relabelled, and the chain is fitted again.
    Without any labelled document every text scores one half.
    """
    label = np.array(labels, dtype=np.float64)
    if not len(label):
        return QualityModel(np.zeros(30), np.zeros((2, 2)), 0.0, 0.0)
    tables = [line_table(data, offsets) for data, offsets in text_blocks(pa.array(texts, pa.string()))]
    lines, lengths, counts = (np.concatenate([t[i] for t in tables]) for i in range(3))
    chain = np.repeat(np.arange(len(counts)), counts)
    inner, width = np.flatnonzero(np.diff(chain) == 0) + 1, lines.shape[1]
    y = label[chain]
    for _ in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[inner - 1].astype(int), y[inner].astype(int)), 1)

        def gradient(at: np.ndarray) -> np.ndarray:
            good, pairs = marginals(lines @ at[:width], counts, at[width:].reshape(2, 2))
            return np.concatenate([lines.T @ (y - good), (seen - pairs).ravel()]) / len(y) - 1e-4 * at

        fitted = _ascend(gradient, width + 4)
        good, _ = marginals(lines @ fitted[:width], counts, fitted[width:].reshape(2, 2))
        y = np.where(label[chain] == 1, 1.0, good > 0.5)
    means = _weighted(good, lengths, counts)

    def calibration(at: np.ndarray) -> np.ndarray:
        miss = label - 1 / (1 + np.exp(-at[0] * means - at[1]))
        return np.array([(miss * means).mean(), miss.mean()]) - 1e-4 * at

    slope, intercept = _ascend(calibration, 2, 1000)
    return QualityModel(fitted[:width], fitted[width:].reshape(2, 2), float(slope), float(intercept))


def held_out(doc_id: str) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on at most ``TRAIN_DOCUMENTS`` labelled documents of at most ``TRAIN_BYTES``, picked by a hash of the id."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    sample = (known.select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality"))
              .orderBy(F.xxhash64("_labelled"), "_labelled", "_quality").limit(TRAIN_DOCUMENTS))
    rows = (docs.filter(F.coalesce(F.octet_length(text), F.lit(0)) <= TRAIN_BYTES)
            .join(F.broadcast(sample), F.col(doc_id) == F.col("_labelled"))
            .select("_labelled", F.col(text).alias("_text"), "_quality")
            .orderBy(F.xxhash64("_labelled"), "_labelled", "_text").limit(TRAIN_DOCUMENTS).collect())
    return fit_quality([r["_text"] for r in rows], [r["_quality"] for r in rows])


def quality_score(model: QualityModel, text: str) -> Column:
    """Probability that a whole text is good; a null text scores as an empty one."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def scored_documents(spark, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document of the corpus."""
    bound_text_batches(spark)
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        quality_score(train_quality(docs, labels), "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
