"""An interpolated modified Kneser-Ney language model over three words in a row.

Spark first counts the words and numbers them, frequent ones first, so that what
follows is small. Then each task counts the triples of its own text, so that frequent
triples cross the network once per task, and hands each hash range of their first two
words to the task that merges it. Pairs and single words, to which the model falls
back, count the different words before them and are merged in the same way. Merged
ranges are stored as hash arrays in a folder that all machines mount. Scoring tasks
map those files into memory and read only the pages they touch, so the model may be
larger than a machine's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.words import groups, mix, words
from plume.session import new_scratch_dir

END = mix(np.array([2], np.uint64))[0]
#: Numbers that stand for no learned word, and for what is before a text; learned words have those from FIRST on.
UNSEEN, BEGIN, FIRST = 0, 1, 2
#: Texts looked up together: more than elsewhere, as each group reads from every range.
LOOK_UP_BYTES = 4 << 20
#: Text bytes per hash range, and the fewest ranges.
RANGE_BYTES, LEAST_RANGES = 32 << 20, 64
#: Words that a task counts before it hands the counts on.
CHUNK_WORDS = 2_000_000
#: Counts are stored in one byte; those from here on stand in arrays of their own.
FREQUENT = 255

#: For each word its hash and count. For each triple its words' numbers and its count; for each pair its words and how
#: many different words precede it; for each word how many words precede it, and over the pairs it begins the sum of
#: what precedes them, and how many have one, two and more.
SINGLE = {"word": np.uint64, "count": np.int64}
TRIPLE = {"first": np.uint64, "second": np.uint64, "third": np.uint64, "count": np.int64}
PAIR = {"first": np.uint64, "second": np.uint64, "before": np.int64}
WORD = {"word": np.uint64, **dict.fromkeys(("before", "total", "once", "twice", "more"), np.int64)}

Table = dict[str, np.ndarray]


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _summed(keys: np.ndarray, table: Table, sums: list[str]) -> tuple[np.ndarray, Table]:
    """Distinct keys, ascending, with one row for each: the ``sums`` added up, the rest from any row."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if not len(at):
        return keys, table
    return keys[at], {c: (np.add.reduceat(v[order], at, dtype=v.dtype) if c in sums else v[order[at]])
                      for c, v in table.items()}


def _packed(keys: np.ndarray, table: Table, ranges: int, tally: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each hash range in use, its columns packed as bytes. ``tally`` stands in the first row.

    Rows sorted by their first column take least space: of that the steps are kept.
    """
    part = (keys // np.uint64(2**64 // ranges + 1)).astype(np.min_scalar_type(ranges))  # small numbers sort faster
    order = np.argsort(part, kind="stable")
    parts, at = np.unique(part[order], return_index=True)
    ends = np.append(at[1:], len(order))
    blobs = []
    for a, b in zip(at, ends):
        steps, *rest = (v[order[a:b]] for v in table.values())
        columns = [np.diff(steps, prepend=steps.dtype.type(0)), *rest]
        # All first bytes, then all second ones and so on: most are zeros.
        planes = np.concatenate([np.ascontiguousarray(v).view(np.uint8).reshape(-1, 8).T for v in columns])
        blobs.append(int(b - a).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True))
    tallies = np.zeros((len(parts), 8), np.int64)
    if tally is not None and len(parts):
        tallies[0] = tally
    return pa.record_batch({"part": pa.array(parts.astype(np.int64)), "rows": pa.array(blobs, pa.binary()),
                            "tally": pa.FixedSizeListArray.from_arrays(tallies.ravel(), 8).cast(pa.list_(pa.int64()))})


_PACKED = "part long, rows binary, tally array<long>"


def _unpacked(blobs: pa.ChunkedArray, kinds: dict[str, type]) -> Table:
    columns = {c: [] for c in kinds}
    for blob in blobs:
        data = blob.as_buffer()
        size = int.from_bytes(data[:8], "little")
        planes = np.frombuffer(pa.decompress(data[8:], 8 * size * len(kinds), "zstd"), np.uint8).reshape(len(kinds), 8, size)
        for k, (c, kind) in enumerate(kinds.items()):
            values = np.ascontiguousarray(planes[k].T).view(kind).ravel()
            columns[c].append(values if k else np.cumsum(values, dtype=kind))
    return {c: np.concatenate(v) for c, v in columns.items()}


def _store(folder: str, name: str, part: int, table: Table) -> None:
    """Write one range's arrays; a repeated task replaces them with the same."""
    for column, values in table.items():
        path = f"{folder}/{name}-{part}-{column}.npy"
        draft = f"{path}.{uuid.uuid4().hex}"
        with open(draft, "wb") as file:
            np.save(file, values)
        os.replace(draft, path)


def _store_hashed(folder: str, name: str, part: int, keys: np.ndarray, table: Table) -> None:
    """Store rows by the low halves of their keys, in small buckets by the bits above, with each bucket's place.

    Besides its range and bucket a key has 32 bits, so about one in a billion is taken for another.
    """
    bits = (len(keys) // 8).bit_length()
    bucket = (keys >> np.uint64(32)) & np.uint64(2**bits - 1)
    low = keys.astype(np.uint32)
    order = np.argsort((bucket << np.uint64(32)) + low)
    places = np.searchsorted(bucket[order], np.arange(2**bits + 1, dtype=np.uint64)).astype(np.uint32)
    _store(folder, name, part, {"places": places, "key": low[order]} | {c: v[order] for c, v in table.items()})


def _store_counts(folder: str, name: str, part: int, keys: np.ndarray, table: Table) -> None:
    """Store counts in one byte each, and rows with a frequent one once more in full."""
    often = np.any([v >= FREQUENT for v in table.values()], axis=0)
    _store_hashed(folder, name, part, keys, {c: np.minimum(v, FREQUENT).astype(np.uint8) for c, v in table.items()})
    _store_hashed(folder, f"frequent-{name}", part, keys[often], {c: v[often] for c, v in table.items()})


def _spread(counts: np.ndarray) -> Table:
    """What a context sums up over the words that follow it."""
    return {"total": counts, "once": (counts == 1).astype(np.int64), "twice": (counts == 2).astype(np.int64),
            "more": (counts > 2).astype(np.int64)}


def _tally(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after each text, and the text of each."""
    found = words(batch.column("text"))
    return np.insert(found.hashes, found.firsts[1:], END), np.repeat(np.arange(len(found.counts)), found.counts + 1)


def _before(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """What stands before each token in its text."""
    before = np.roll(tokens, 1)
    before[np.diff(text, prepend=-1) > 0] = BEGIN
    return before


def _discounts(tally: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of one, two, and three or more, from how many counts are 1 to 4."""
    one, two, three, four = (max(int(t), 1) for t in tally)
    y = one / (one + 2 * two)
    return np.clip([1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0.1, [0.95, 1.9, 2.9])


@dataclass
class WordModel:
    """Where the arrays are, with the totals that scoring needs."""

    folder: str
    ranges: int
    tokens: int
    vocabulary: int
    pairs: int
    discounts: list[np.ndarray]  # of triples, pairs and words
    lower_tally: np.ndarray  # words preceded by one, by two, and by more different words

    def __post_init__(self):
        self._open = {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _mapped(self, name: str, part: int, column: str) -> np.ndarray:
        key = name, part, column
        if key not in self._open:
            path = f"{self.folder}/{name}-{part}-{column}.npy"
            # An empty range has no file.
            self._open[key] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self._open[key]

    def _place(self, name: str, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the range has the keys, and which of them it has."""
        stored = self._mapped(name, part, "key")
        if not len(stored):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        if stored.dtype == keys.dtype:
            at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
            return at, stored[at] == keys
        places = self._mapped(name, part, "places")
        bucket = (keys >> np.uint64(32)) & np.uint64(len(places) - 2)
        low, end = places[bucket].astype(np.int64), places[bucket + np.uint64(1)].astype(np.int64)
        keys, high, last = keys.astype(np.uint32), end, len(stored) - 1
        while (low < high).any():
            middle = (low + high) // 2
            after = (low < high) & (stored[np.minimum(middle, last)] < keys)
            low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
        at = np.minimum(low, last)
        return at, (low < end) & (stored[at] == keys)

    def _look_up(self, name: str, keys: np.ndarray, columns: list[str], ranged: np.ndarray | None = None) -> list[np.ndarray]:
        """Columns of the rows with the given keys, 0 where there is none. ``ranged`` are the hashes whose ranges hold them."""
        out = [np.zeros(len(keys), np.float64) for _ in columns]
        ranged = keys if ranged is None else ranged
        order = np.argsort(ranged)
        cuts = np.searchsorted(ranged[order] // np.uint64(2**64 // self.ranges + 1), np.arange(self.ranges + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[part] : cuts[part + 1]]
            at, hit = self._place(name, part, keys[rows])
            rows, at = rows[hit], at[hit]
            for o, c in zip(out, columns):
                o[rows] = self._mapped(name, part, c)[at]
        return out

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers, and how often each was counted."""
        number, count = self._look_up("vocabulary", hashes, ["number", "count"])
        return number.astype(np.uint64), count

    def _counts(self, name: str, keys: np.ndarray, columns: list[str], ranged: np.ndarray | None = None) -> list[np.ndarray]:
        """What ``_store_counts`` stored."""
        found = self._look_up(name, keys, columns, ranged)
        often = np.any([v == FREQUENT for v in found], axis=0)
        ranged = None if ranged is None else ranged[often]
        for values, full in zip(found, self._look_up(f"frequent-{name}", keys[often], columns, ranged)):
            values[often] = full
        return found

    def score(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """For each text: tokens, known tokens, and log10 probabilities by the base and by the model."""
        tokens, text = _tokens(batch)
        tokens, back = np.unique(tokens, return_inverse=True)
        number, count = self.number(tokens)
        third, count = number[back], count[back]
        second = _before(third, text)
        first = _before(second, text)
        spread = ["total", "once", "twice", "more"]
        of_word = self._counts("words", mix(np.append(number, np.uint64(BEGIN))), ["before", *spread])
        before = of_word[0][back]
        back = np.roll(back, 1)
        back[second == BEGIN] = len(number)
        after_one = [v[back] for v in of_word[1:]]
        context = _pair_hash(first, second)
        (pair,) = self._counts("pairs", _pair_hash(second, third), ["before"])
        (triple,) = self._counts("triples", _pair_hash(context, third), ["count"], context)
        after_two = self._counts("contexts", context, spread)
        # A known pair that is no stored context was followed by one word, once.
        single = (after_two[0] == 0) & (np.roll(pair, 1) > 0) & (second != BEGIN)
        after_two[0][single] = after_two[1][single] = 1

        def rest(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
            return np.maximum(counts - np.append(0, discounts)[np.minimum(counts, 3).astype(int)], 0)

        def interpolated(counts: np.ndarray, after: list[np.ndarray], discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
            total, *kinds = after
            seen = np.maximum(total, 1)
            return rest(counts, discounts) / seen + np.where(total > 0, np.stack(kinds, axis=1) @ discounts / seen, 1.0) * lower

        of_triples, of_pairs, of_words = self.discounts
        pairs = max(self.pairs, 1)
        spare = (self.lower_tally @ of_words) / pairs if self.pairs else 1.0
        model = rest(before, of_words) / pairs + spare / (self.vocabulary + 1)
        model = interpolated(pair, after_one, of_pairs, model)
        model = np.log10(interpolated(triple, after_two, of_triples, model))
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        size = batch.num_rows
        return {"n_tokens": np.bincount(text, minlength=size), "n_known": np.bincount(text[count > 0], minlength=size),
                "base_score": np.bincount(text, base, size), "score": np.bincount(text, model, size)}


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> WordModel:
    """Count all texts of ``docs`` into a model under ``folder``, a path that every machine mounts.

    Without ``folder`` the model goes to the shared scratch folder. A null text
    counts as an empty one, which has an end and no word.
    """
    folder = folder or new_scratch_dir(docs.sparkSession, "word-model")
    folder = folder.removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"the model is mapped into memory and needs a mounted folder, not {folder}")
    os.makedirs(folder, exist_ok=True)
    docs = docs.select(F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, size // RANGE_BYTES)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _packed(found, {"word": found, "count": counts.astype(np.int64)}, ranges)

        for batch in groups(batches):
            held.append(_tokens(batch)[0])
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                yield flush()
                size = 0
        if held:
            yield flush()

    def number_words(key: tuple, table: pa.Table) -> pa.Table:
        found, part = _unpacked(table["rows"], SINGLE), key[0].as_py()
        found, table = _summed(found["word"], found, ["count"])
        rank = np.empty(len(found), np.int64)
        rank[np.argsort(-table["count"], kind="stable")] = np.arange(len(found))
        number, count = FIRST + rank * ranges + part, table["count"]
        # Words are told apart by all bits of their hashes.
        _store(folder, "vocabulary", part, {"key": found} | {
            c: v.astype(np.min_scalar_type(v.max())) for c, v in (("number", number), ("count", count))})
        return pa.table({"tokens": [int(count.sum())], "words": [len(found)]})

    numbered = docs.mapInArrow(count_words, _PACKED).groupBy("part").applyInArrow(number_words, "tokens long, words long")
    tokens, known = (x or 0 for x in numbered.agg(F.sum("tokens"), F.sum("words")).first())
    vocabulary = WordModel(folder, ranges, tokens, known, 0, [], np.zeros(3))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            first, second, third = (np.concatenate(x) for x in zip(*held))
            held.clear()
            table = {"first": first, "second": second, "third": third, "count": np.ones(len(third), np.int64)}
            _, table = _summed(_pair_hash(_pair_hash(first, second), third), table, ["count"])
            order = np.argsort((table["first"] << np.uint64(32)) + table["second"])
            table = {c: v[order] for c, v in table.items()}
            return _packed(_pair_hash(table["first"], table["second"]), table, ranges)

        for batch in groups(batches, size=LOOK_UP_BYTES):
            tokens, text = _tokens(batch)
            tokens, back = np.unique(tokens, return_inverse=True)
            third = vocabulary.number(tokens)[0][back]
            second = _before(third, text)
            held.append((_before(second, text), second, third))
            size += len(third)
            if size >= CHUNK_WORDS:
                yield flush()
                size = 0
        if held:
            yield flush()

    def merge_triples(key: tuple, table: pa.Table) -> pa.Table:
        triples, part = _unpacked(table["rows"], TRIPLE), key[0].as_py()
        context = _pair_hash(triples["first"], triples["second"])
        keys, triples = _summed(_pair_hash(context, triples["third"]), triples, ["count"])
        counts = triples["count"]
        _store_counts(folder, "triples", part, keys, {"count": counts})
        spread = _spread(counts)
        context, after = _summed(_pair_hash(triples["first"], triples["second"]), spread | {"second": triples["second"]}, list(spread))
        # Most contexts have one triple that occurs once; that they are known as pairs says so.
        kept = (after["total"] > 1) | (after.pop("second") == BEGIN)
        _store_counts(folder, "contexts", part, context[kept], {c: v[kept] for c, v in after.items()})
        # Nothing but beginnings precedes the first word of a text, so its texts count.
        before = np.where(triples["second"] == BEGIN, counts, 1).astype(np.int64)
        pairs = {"first": triples["second"], "second": triples["third"], "before": before}
        _, pairs = _summed(_pair_hash(pairs["first"], pairs["second"]), pairs, ["before"])
        order = np.argsort((pairs["first"] << np.uint64(32)) + pairs["second"])
        pairs = {c: v[order] for c, v in pairs.items()}
        tally = np.append(_tally(counts), np.zeros(4, np.int64))
        return pa.Table.from_batches([_packed(_pair_hash(pairs["first"], pairs["second"]), pairs, ranges, tally)])

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        pairs = _unpacked(table["rows"], PAIR)
        keys, pairs = _summed(_pair_hash(pairs["first"], pairs["second"]), pairs, ["before"])
        before = pairs["before"]
        _store_counts(folder, "pairs", key[0].as_py(), keys, {"before": before})
        one, none = np.ones(len(keys), np.int64), np.zeros(len(keys), np.int64)
        ahead = {"word": pairs["first"], "before": none, **_spread(before)}
        behind = {"word": pairs["second"], "before": one, **dict.fromkeys(list(WORD)[2:], none)}
        both = {c: np.concatenate([ahead[c], behind[c]]) for c in WORD}
        _, both = _summed(both["word"], both, list(WORD)[1:])
        tally = np.sum(table["tally"].to_pylist(), axis=0) + np.append(np.zeros(4, np.int64), _tally(before))
        return pa.Table.from_batches([_packed(mix(both["word"]), both, ranges, tally)])

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        found = _unpacked(table["rows"], WORD)
        word, sums = _summed(found["word"], found, list(WORD)[1:])
        _store_counts(folder, "words", key[0].as_py(), mix(word), {c: sums[c] for c in list(WORD)[1:]})
        return pa.table({"pairs": [int(sums["before"].sum())],
                         "tally": [[*_tally(sums["before"]).tolist(), *np.sum(table["tally"].to_pylist(), axis=0).tolist()]]})

    merged = (docs.mapInArrow(count, _PACKED).groupBy("part").applyInArrow(merge_triples, _PACKED)
              .groupBy("part").applyInArrow(merge_pairs, _PACKED)
              .groupBy("part").applyInArrow(merge_words, "pairs long, tally array<long>"))
    sums = [F.sum("pairs"), *(F.sum(F.col("tally")[k]) for k in range(12))]
    pairs, *tally = (x or 0 for x in merged.agg(*sums).first())
    of_words, of_triples, of_pairs = tally[:4], tally[4:8], tally[8:]
    return WordModel(folder, ranges, tokens, known, pairs, [_discounts(t) for t in (of_triples, of_pairs, of_words)],
                     np.array([of_words[0], of_words[1], known - of_words[0] - of_words[1]]))


def score(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text with its end: ``base_score``
    by single words with one added to each count, ``score`` by the model. Null
    and empty texts have one token, the end. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, size=LOOK_UP_BYTES):
            found = model.score(batch)
            yield pa.record_batch({"id": batch.column("id"), **{c: pa.array(v) for c, v in found.items()}})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(read, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
