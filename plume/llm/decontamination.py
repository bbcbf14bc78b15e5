"""Finds benchmark passages inside training documents, words replaced here and there included.

Every text is hashed under a few spaced seeds: masks over a run of words that
ignore some positions; letter case never counts. A copy with replaced words still agrees with the original
under some mask. Where a document's hash meets one of a benchmark item, the two
texts are compared word by word around the meeting point.

The benchmark is held by every task in blocks of bounded size. A large benchmark
has more blocks and as many passes over the documents, never a larger block, so
documents are not shuffled and a passage in very many documents is no hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from plume.llm.words import Words, groups, mix, text_groups, words

#: Masks over neighbouring words; those at 0 may differ.
SEEDS = ["11111011", "1101100111", "1110010111", "11010101011"]
#: For items under ENOUGH_WORDS: wherever 30 percent of 8 to 20 words are replaced, one of these still fits.
SHORT_SEEDS = ["10111", "1100101", "1010011", "10100011"]
#: An item counts as leaked from this share of its words on, or from so many words.
SHARE, ENOUGH_WORDS = 0.7, 50
#: Items with fewer words are no evidence, as their words meet by chance: the default of ``least_words``.
LEAST_WORDS = 8
#: Matching words count where at least NEAR_MATCHES of the WINDOW words around them match too,
#: or that share of those the item has there, and wherever they are SHARE of the item.
WINDOW, NEAR_MATCHES = 9, 5
#: Words of benchmark text in a block; about 30 MB of hashes.
BLOCK_WORDS = 400_000
_FILTER_BITS = 24


def seed_hashes(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each seed, the hashes of all its places inside one text and the numbers of their first words."""
    left = np.repeat(found.firsts[1:], found.counts)
    for number, seed in enumerate(SEEDS + SHORT_SEEDS):
        at = np.arange(len(found.hashes))
        at = at[at + len(seed) <= left]
        rolled = np.full(len(at), number + 1, np.uint64)
        for k, used in enumerate(seed):
            if used == "1":
                rolled *= np.uint64(0x9E3779B97F4A7C15)
                rolled += found.hashes[at + k]
        yield mix(rolled), at


class Block:
    """Some benchmark items with the places of their seed hashes."""

    def __init__(self, ids: pa.Array, texts: pa.Array, least_words: int = LEAST_WORDS):
        self.ids, self.found = ids, words(pc.utf8_lower(texts), lower=False)
        own = self.found.text_of
        kept = []
        for number, (hashes, places) in enumerate(seed_hashes(self.found)):
            size = self.found.counts[own[places]]
            used = (size >= least_words) & ((number < len(SEEDS)) | (size < ENOUGH_WORDS))
            kept.append((hashes[used], places[used]))
        hashes, places = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]
        self.found.data = self.found.starts = self.found.ends = None
        filled = np.zeros(1 << _FILTER_BITS, bool)
        filled[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.filter = np.packbits(filled)
        self.own = own

    def _possible(self, docs: Words, met: np.ndarray) -> np.ndarray:
        """The rows of ``met`` (text, item, shift) without short items that match too few words in all."""
        size = self.found.counts[met[:, 1]]
        short = size < ENOUGH_WORDS
        rows, size = met[short], size[short]
        if not len(rows):
            return met
        first = np.cumsum(size) - size
        within = np.arange(size.sum()) - np.repeat(first, size)
        at = np.repeat(rows[:, 2], size) + within
        inside = (at >= np.repeat(docs.firsts[rows[:, 0]], size)) & (at < np.repeat(docs.firsts[rows[:, 0] + 1], size))
        wanted = self.found.hashes[np.repeat(self.found.firsts[rows[:, 1]], size) + within]
        same = np.add.reduceat(inside & (docs.hashes[np.where(inside, at, 0)] == wanted), first, dtype=np.int64)
        # Rows are sorted, so those of one text and item are neighbours.
        starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        total = np.repeat(np.add.reduceat(same, starts), np.diff(np.append(starts, len(rows))))
        keep = ~short
        keep[short] = total >= SHARE * size
        return met[keep]

    def leaks(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """(text number, item number, matched words) for every item found in a text."""
        docs = words(pc.utf8_lower(column), lower=False)
        filled = np.unpackbits(self.filter).view(bool)
        seen = [np.zeros((0, 3), np.int64)]
        for hashes, at in seed_hashes(docs):
            maybe = filled[hashes >> np.uint64(64 - _FILTER_BITS)]
            hashes, at = hashes[maybe], at[maybe]
            low, high = (np.searchsorted(self.hashes, hashes, side=s) for s in ("left", "right"))
            many = high - low
            place = self.places[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
            at = np.repeat(at, many)
            text = np.searchsorted(docs.firsts, at, side="right") - 1
            item = self.own[place]
            shift = at - (place - self.found.firsts[item])
            seen.append(np.stack([text, item, shift], axis=1))
        rows = np.concatenate(seen)
        rows = rows[np.lexsort(rows.T[::-1])]
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]]
        met = defaultdict(list)
        for t, i, s in self._possible(docs, rows).tolist():
            met[t, i].append(s)
        out = []
        for (t, i), shifts in met.items():
            wanted = self.found.hashes[self.found.firsts[i] : self.found.firsts[i + 1]]
            matched = np.zeros(len(wanted), bool)
            near = np.convolve(np.ones(len(wanted), np.int64), np.ones(WINDOW, np.int64))[WINDOW // 2 :][: len(wanted)]
            for s in shifts:
                low, high = max(docs.firsts[t], s), min(docs.firsts[t + 1], s + len(wanted))
                same = np.zeros(len(wanted), np.int64)
                same[low - s : high - s] = docs.hashes[low:high] == wanted[low - s : high - s]
                dense = np.convolve(same, np.ones(WINDOW, np.int64))[WINDOW // 2 :][: len(wanted)] * WINDOW >= NEAR_MATCHES * near
                matched |= (dense | (same.sum() >= SHARE * len(wanted))) & (same > 0)
            if matched.sum() >= min(SHARE * len(wanted), ENOUGH_WORDS):
                out.append((t, i, int(matched.sum())))
        return sorted(out)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, least_words: int) -> list[Broadcast]:
    """The benchmark in blocks; the driver holds one at a time."""
    shortest = min(map(len, SHORT_SEEDS))
    if least_words < shortest:
        raise ValueError(f"items are searched from {shortest} words on, so least_words cannot be {least_words}")
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // (5 * BLOCK_WORDS)
    number = F.pmod(F.xxhash64("id", "text"), F.lit(count))
    blocks = []
    for k in range(count):
        block = items.where(number == k).toArrow().combine_chunks()
        if block.num_rows:
            texts = block["text"].combine_chunks()
            blocks.append(benchmark.sparkSession.sparkContext.broadcast(Block(block["id"].combine_chunks(), texts, least_words)))
    return blocks


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each document and benchmark item found in it: (doc_id, item_id, matched_words, item_words).

    Null or empty texts hold nothing and are never found, nor are items of fewer
    than ``least_words`` words, which can be 5 at least. Repeated documents and
    items give repeated rows. Other columns are ignored, whatever their names.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, matched_words long, item_words long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item_id_col, item_text_col, least_words):

        def scan(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in groups(batches):
                found = np.array(block.value.leaks(batch.column("text")), np.int64).reshape(-1, 3)
                yield pa.record_batch({
                    "doc_id": batch.column("id").take(pa.array(found[:, 0])),
                    "item_id": block.value.ids.take(pa.array(found[:, 1])),
                    "matched_words": pa.array(found[:, 2]),
                    "item_words": pa.array(block.value.found.counts[found[:, 1]]),
                })

        out = out.union(texts.mapInArrow(scan, schema))
    return out


def _clean(block: Broadcast) -> Callable[..., Column]:
    """Whether a text holds no item of the block."""

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_groups(columns):
            clean = np.ones(len(texts), bool)
            clean[[t for t, _, _ in block.value.leaks(texts)]] = False
            yield pa.array(clean)

    return F.arrow_udf(scan, "boolean")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more, with all their columns."""
    for block in _blocks(benchmark, item_id_col, item_text_col, least_words):
        # As a function of the text alone, it leaves all other columns in Spark.
        docs = docs.where(_clean(block)(text_col))
    return docs
