"""Phrases whose words stand together more often than apart, counted in tiles of frequency-ranked ids.

Words are counted first; the frequent ones are ranked by frequency. A pair of
neighbouring ranks is a cell of a large table cut into square tiles. Tiles that many
pairs of a slice of text fall into, those of frequent words, are counted in a dense array;
the pairs of all others are sorted. Frequent pairs are ranked again, and two that overlap
in all but one word are a pair of the next length. Phrases of up to five words
take four such passes over the text, each of which sends only counted pairs.

Tasks get at most ``MAX_RANKED`` ids per length. What is frequent beyond these is not
ranked but counted all the same, together with the rare rest that can then no
longer be told apart from it. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.shingles import mix, span_hashes
from rillet.session import cut_lineage
from rillet.sources.tables import read_table

LONGEST, LEAST_COUNT, BEST = 5, 100, 2000
MAX_RANKED = 1 << 20
# Bytes of text that are split and counted together; a tile's side, and the pairs that make it a dense one.
SLICE_BYTES = 2_000_000
TILE_BITS, DENSE_PAIRS = 9, 1 << 15

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BETWEEN_WORDS = re.compile(b"[ \t" + re.escape(_BREAKS) + b"]")
_KIND = np.zeros(256, dtype=np.uint8)  # 0 inside a word, 1 blank, 2 end of a piece
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2


class Words(NamedTuple):
    """Words of a slice of text: their ids, the piece each is in, and how many the slice before already had."""

    ids: np.ndarray
    pieces: np.ndarray
    seen: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Ranks(NamedTuple):
    """Ids in sorted order with their ranks by frequency; ``whole`` if every other id is rare."""

    ids: np.ndarray
    ranks: np.ndarray
    whole: bool

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of every id (-1: rare) and the name of every rank: itself, or the id of one given to an unranked id at the end."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        ranks = np.where(self.ids[at] == ids, self.ranks[at], -1)
        named = np.arange(len(self.ids), dtype=np.uint64)
        if not self.whole:
            others, number = np.unique(ids[ranks < 0], return_inverse=True)
            ranks[ranks < 0] = len(named) + number
            named = np.concatenate([named, others])
        return ranks, named


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase that two phrases make which overlap in all but one word."""
    return mix(mix(left) + right)


def split_words(texts: Iterable[str], lang: str, longest: int) -> Iterator[Words]:
    """The words of ``texts`` slice by slice; a slice repeats the last ``longest - 1`` words of the one before."""
    data = b"\n".join([text.encode() for text in texts])
    salt = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
    ids, pieces = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    start = breaks = 0
    while start < len(data):
        cut = _BETWEEN_WORDS.search(data, start + SLICE_BYTES)
        stop = cut.start() if cut else len(data)
        part = np.frombuffer(data, dtype=np.uint8, count=stop - start, offset=start)
        kind = _KIND[part]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        ended = np.flatnonzero(kind == 2)
        seen = min(len(ids), longest - 1)
        ids = np.concatenate([ids[len(ids) - seen:], mix(span_hashes(part, starts, ends) + salt)])
        pieces = np.concatenate([pieces[len(pieces) - seen:], breaks + np.searchsorted(ended, starts)])
        yield Words(ids, pieces, seen, part, starts, ends)
        start, breaks = stop, breaks + len(ended)


def count_cells(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and their counts, dense tiles by ``bincount`` and the rest by sorting."""
    across = int(second.max(initial=0) >> TILE_BITS) + 1
    tiles = (first >> TILE_BITS) * across + (second >> TILE_BITS)
    side = (1 << TILE_BITS) - 1
    sparse = np.ones(len(tiles), dtype=bool)
    found = []
    numbers, sizes = np.unique(tiles, return_counts=True)
    for tile in numbers[sizes >= DENSE_PAIRS].tolist():
        inside = tiles == tile
        sparse &= ~inside
        counts = np.bincount((first[inside] & side) << TILE_BITS | (second[inside] & side))
        cells = np.flatnonzero(counts)
        found.append(((tile // across << TILE_BITS) + (cells >> TILE_BITS),
                      (tile % across << TILE_BITS) + (cells & side), counts[cells]))
    cells, counts = np.unique(first[sparse] << 32 | second[sparse], return_counts=True)
    found.append((cells >> 32, cells & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def count_pairs(words: Words, tables: list[Ranks]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, right, count`` of the phrases one word longer than those of the last of ``tables``.

    Ranked parts are named by their rank, which takes far less room in a shuffle than their id.
    """
    ids, usable = words.ids, np.ones(len(words.ids), dtype=bool)
    for extra, table in enumerate(tables):
        if extra:
            usable = usable[:-1] & usable[1:] & (words.pieces[extra:] == words.pieces[:-extra])
            ids = joined(ids[:-1], ids[1:])
        ranks = np.full(len(ids), -1)
        ranks[usable], named = table.of(ids[usable])
        usable = ranks >= 0
    length = len(tables) + 1
    places = np.flatnonzero(usable[:-1] & usable[1:] & (words.pieces[length - 1:] == words.pieces[:1 - length]))
    places = places[places + length > words.seen]
    first, second, counts = count_cells(ranks[places], ranks[places + 1])
    return named[first], named[second], counts


def _by_lang(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for words in split_words((t.as_py() for t in texts), lang, longest):
                yield lang, words


def _signed(ids: np.ndarray) -> pa.Array:
    return pa.array(ids.view(np.int64))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, id, count`` per slice of text, and the number of all its words with a null word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for lang, words in _by_lang(batches, 1):
        ids, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
        # Every other element of this array is a word, the ones between are gaps.
        borders = np.stack([words.starts, words.ends], axis=1).ravel().astype(np.int32)
        spans = pa.StringArray.from_buffers(max(len(borders) - 1, 0), pa.py_buffer(borders), pa.py_buffer(lower[words.data]))
        texts = pa.concat_arrays([spans.take(pa.array(2 * first)), pa.nulls(1, pa.string())])
        yield pa.record_batch([pa.array([lang] * len(texts), pa.string()), texts, _signed(np.append(ids, np.uint64(0))),
                               pa.array(np.append(counts, len(words.ids)))], ["lang", "word", "id", "count"])


@F.arrow_udf(T.LongType())
def _joined(left: pa.Array, right: pa.Array) -> pa.Array:
    return _signed(joined(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)))


def _ranked(table: DataFrame, most: int) -> tuple[DataFrame, Ranks]:
    """``table`` with ``name``, the rank of its ``most`` frequent rows and the id of others, and the ranks for tasks."""
    best = [F.desc("count"), F.asc("id")]
    top = table.select("id", "count").orderBy(*best).limit(most)
    place = F.row_number().over(Window.orderBy(*best)) - 1  # at most ``most`` rows
    top = cut_lineage(top.select("id", place.cast("bigint").alias("place")))
    ids = top.orderBy("place").select("id").toArrow()["id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    named = table.join(top, "id", "left").withColumn("name", F.coalesce("place", "id")).drop("place")
    return named, Ranks(ids[order], order, table.count() <= most)


def lowest_cut() -> Column:
    """``score, k, l, r`` of the way to cut a phrase in two that scores lowest, the first of equals."""
    return F.expr("""array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        (1000 * cast(count AS decimal(19, 0)) * cast(n AS decimal(15, 0)))
            div (cast(heads[k - 1] AS decimal(19, 0)) * cast(tails[size(tails) - k - 1] AS decimal(19, 0))) AS score,
        k AS k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r)))""")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", *, longest: int = LONGEST,
                 least: int = LEAST_COUNT, best: int = BEST, max_ranked: int = MAX_RANKED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language by score.

    Phrases of 2 to ``longest`` words that occur ``a >= least`` times count. ``n`` is the number of
    words in the language. Of all ways to cut a phrase in two, the one with the lowest
    ``floor(1000 * a * n / (l * r))`` scores it, where the parts occur ``l`` and ``r`` times. A phrase
    that never stands outside one longer phrase is left to that one. Words end at blanks and tabs;
    phrases do not reach over punctuation or line ends. A null language is ``und``, null texts hold
    no words, and repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = (texts.mapInArrow(_word_counts, "lang string, word string, id bigint, count bigint")
               .groupBy("lang", "word", "id").agg(F.sum("count").alias("count")))
    counted = cut_lineage(counted.filter((F.col("count") >= least) | F.col("word").isNull()))
    totals = counted.filter("word IS NULL").select("lang", F.col("count").alias("n"))
    here = F.array("count")
    # ``heads`` and ``tails`` hold how often the first and the last 1, 2, ... words of a phrase occur.
    shorter = counted.filter("word IS NOT NULL").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"),
                                                        "count", here.alias("heads"), here.alias("tails"))
    tables: list[Ranks] = []
    levels: list[DataFrame] = []

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_lang(batches, longest):
            if len(words.ids) > len(tables):
                left, right, counts = count_pairs(words, tables)
                yield pa.record_batch([_signed(left), _signed(right), pa.array(counts)], ["left", "right", "count"])

    while len(levels) < longest - 1:
        named, ranks = _ranked(shorter, max_ranked)
        tables.append(ranks)
        if not len(tables[-1].ids):
            break
        pairs = (texts.mapInArrow(pair_counts, "left bigint, right bigint, count bigint")
                 .groupBy("left", "right").agg(F.sum("count").alias("count")).filter(F.col("count") >= least))
        left = named.select(F.col("name").alias("left"), F.col("id").alias("left_id"), "lang", "phrase", "heads")
        right = named.select(F.col("name").alias("right"), F.col("id").alias("right_id"), "last", "tails")
        shorter = cut_lineage(
            pairs.join(left, "left").join(right, "right")
            .select(_joined("left_id", "right_id").alias("id"), "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "count",
                    F.concat("heads", here).alias("heads"), F.concat("tails", here).alias("tails"), "left_id", "right_id"))
        levels.append(shorter)

    kept = []
    for phrases, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            inside = (longer.select(F.explode(F.array("left_id", "right_id")).alias("id"), F.col("count").alias("within"))
                      .groupBy("id").agg(F.max("within").alias("within")))
            phrases = phrases.join(inside, "id", "left").filter("within IS NULL OR within < count")
        kept.append(phrases.select("lang", "phrase", "count", "heads", "tails"))
    if not kept:
        kept = [shorter.select("lang", "phrase", "count", "heads", "tails").limit(0)]
    phrases = kept[0]
    for more in kept[1:]:
        phrases = phrases.union(more)
    scored = phrases.join(F.broadcast(totals), "lang").withColumn("cut", lowest_cut())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("count"), "phrase"))
    return (scored.withColumn("rank", place).filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    return collocations(read_table(spark, base_dir, "documents"))
