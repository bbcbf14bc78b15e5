"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded
sample of labelled text. It reads whole texts in windows of bytes, gives every
byte a probability for each language, and a document the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.words import LOWER, text_bytes, text_groups

#: Passages of each language to learn from, and their length in characters.
SAMPLES, SAMPLE_CHARS = 512, 400
WINDOW, HIDDEN = 64, 8
STEPS, BATCH, RATE = 400, 128, 0.02
#: Windows read at once; their states fit a core's cache.
READ = 2048
UNKNOWN = "und"


class _Reader:
    """One direction: a gated recurrent unit whose input weights are a row for each byte.

    Weights stand in threes: update gate, reset gate, new state.
    """

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.1, (3, 256, HIDDEN)).astype(np.float32)
        self.hidden = rng.normal(0, 0.3, (3, HIDDEN, HIDDEN)).astype(np.float32)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (time, window, hidden), for codes given as (time, window)."""
        states = np.empty((*codes.shape, HIDDEN), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for t, code in enumerate(codes.astype(np.intp)):
            z, r, n = (table.take(code, axis=0, mode="clip") for table in self.inputs)
            for gate, weights in zip((z, r), self.hidden):
                gate += h @ weights
                gate *= 0.5  # the logistic function by way of tanh
                np.tanh(gate, out=gate)
                gate *= 0.5
                gate += 0.5
            u = h @ self.hidden[2]
            n += r * u
            np.tanh(n, out=n)
            if keep is not None:
                keep.append((h, z, r, n, u))
            h = np.subtract(h, n, out=states[t])
            h *= z
            h += n
        return states

    def learn(self, codes: np.ndarray, kept: list, given: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs and hidden, from those of the states."""
        back = np.zeros_like(given[0])
        inner = np.empty((3, *given.shape), np.float32)
        d_hidden = np.zeros_like(self.hidden)
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, n, u = kept[t]
            back = back + given[t]
            d_n = back * (1 - z) * (1 - n * n)
            inner[0, t], inner[1, t], inner[2, t] = back * (h - n) * z * (1 - z), d_n * u * r * (1 - r), d_n
            through = np.stack([inner[0, t], inner[1, t], d_n * r])
            d_hidden += h.T @ through
            back = back * z + (through @ self.hidden.transpose(0, 2, 1)).sum(axis=0)
        flat = inner.reshape(3, -1, HIDDEN)
        d_inputs = [[np.bincount(codes.ravel(), gate[:, k], 256) for k in range(HIDDEN)] for gate in flat]
        return [np.array(d_inputs, np.float32).transpose(0, 2, 1), d_hidden]


class ByteLanguageModel:
    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [_Reader(rng), _Reader(rng)]
        self.out = rng.normal(0, 0.3, (2, len(languages), HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def _read(self, codes: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States of both directions, and each byte's probabilities as (time, language, window)."""
        ahead, behind = (r.run(c, k) for r, c, k in zip(self.readers, (codes, codes[::-1]), keep))
        behind = behind[::-1]
        found = self.out[0] @ ahead.transpose(0, 2, 1)
        found += self.out[1] @ behind.transpose(0, 2, 1)
        found += self.bias
        found -= found.max(axis=1, keepdims=True)
        np.exp(found, out=found)
        found /= found.sum(axis=1, keepdims=True)
        return ahead, behind, found

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 11) -> ByteLanguageModel:
        """Backpropagation through time over random windows, as many of each language, with Adam."""
        rng = np.random.default_rng(seed)
        coded = [LOWER[np.frombuffer((t + " ").encode(), np.uint8)] for t in texts]
        coded = [np.tile(c, 1 + WINDOW // len(c)) for c in coded]
        of = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        params = [p for r in self.readers for p in (r.inputs, r.hidden)] + [self.out, self.bias]
        means, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
        for step in range(1, STEPS + 1):
            target = np.arange(BATCH) % len(of) if len(of) <= BATCH else rng.integers(len(of), size=BATCH)
            picked = [coded[rng.choice(of[k])] for k in target]
            starts = [rng.integers(len(c) - WINDOW + 1) for c in picked]
            codes = np.stack([c[s : s + WINDOW] for c, s in zip(picked, starts)], axis=1)
            kept = ([], [])
            ahead, behind, error = self._read(codes, kept)
            error[:, target, np.arange(BATCH)] -= 1
            error /= WINDOW * BATCH
            d_out = np.stack([(error @ states).sum(axis=0) for states in (ahead, behind)])
            given = [error.transpose(0, 2, 1) @ weights for weights in self.out]
            gradients = [*self.readers[0].learn(codes, kept[0], given[0]),
                         *self.readers[1].learn(codes[::-1], kept[1], given[1][::-1]),
                         d_out, error.sum(axis=(0, 2))[:, None]]
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for p, g, m, s in zip(params, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, column: pa.Array) -> np.ndarray:
        """Mean probability of each language over all bytes of each text, as (text, language)."""
        data, places = text_bytes(column)
        sizes = np.diff(places)
        count = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), count)
        starts = places[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        lengths = np.minimum(WINDOW, places[text + 1] - starts)
        padded = np.concatenate([LOWER[data], np.full(WINDOW, 0x20, np.uint8)])
        total = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for k in range(0, len(text), READ):
            size = lengths[k : k + READ]
            inside = steps < size
            codes = np.where(inside, padded[starts[k : k + READ] + steps], np.uint8(0x20))
            found = self._read(codes)[2]
            found *= inside[:, None]
            np.add.at(total, text[k : k + READ], found.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def training_sample(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Up to SAMPLES passages (lang, passage) of each language, picked by hash from all documents."""
    key = F.xxhash64(text_col)
    start = 1 + F.pmod(F.shiftright(key, 20), F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(1))).cast("int")
    passage = F.struct(key.alias("key"), F.col(text_col).substr(start, F.lit(SAMPLE_CHARS)).alias("passage"))
    return (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .groupBy(F.col(lang_col).alias("lang"), F.pmod(key, F.lit(SAMPLES)).alias("part"))
            .agg(F.min(passage).alias("least")).select("lang", "least.passage"))


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> ByteLanguageModel:
    """A model of the languages in ``labelled``; rows without a language or a letter teach nothing."""
    sample = training_sample(labelled, lang_col, text_col).toPandas().sort_values(["lang", "passage"])
    languages = sorted(sample["lang"].unique())
    model = ByteLanguageModel(languages)
    if len(languages) > 1:
        model.fit(list(sample["passage"]), np.searchsorted(languages, sample["lang"]))
    return model


def identify(docs: DataFrame, model: ByteLanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the text's bytes.

    A null text, one without a letter, and any text under a model that has
    learned no language get ``und`` and 0. Only the text is read for a
    prediction. Existing columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_groups(columns):
            found = shared.value.predict(texts)
            names = pa.array(shared.value.languages, pa.string()).take(pa.array(found.argmax(axis=1)))
            yield pa.StructArray.from_arrays([names, pa.array(np.minimum(found.max(axis=1), 1.0))], ["lang", "score"])

    # As a function of the text alone, it leaves all other columns in Spark; called deterministic, it may run twice.
    best = F.arrow_udf(read, "lang string, score double").asNondeterministic()
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.struct(*kept).alias("row"), lettered.alias("lettered"), best(text_col).alias("best"))
    return found.select("row.*", F.when(F.col("lettered"), F.col("best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("best.score")).otherwise(0.0).alias("score"))
