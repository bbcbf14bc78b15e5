"""Quality rules on repetition: how much of a text lies in n-grams and lines that it has said before.

Word windows of several lengths are hashed in numpy over whole texts. Marking
the windows that repeat gives the words they cover, and so the share of a text's
characters inside repeated n-grams, each character counted once per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plume.llm.words import SPACE, Words, mix, segment_hashes, text_groups, window_hashes, words

#: Largest share of a text's characters inside n-grams that occurred earlier in it, by n.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of characters in lines, that repeat an earlier line.
MAX_DUPLICATE_LINES, MAX_DUPLICATE_LINE_CHARS = 0.30, 0.20
#: Repeats that any text may have besides, so that one line said twice does not refuse a short text.
FREE_LINES, FREE_CHARS = 1, 50
#: Largest number of symbols per word.
MAX_SYMBOLS = 0.1
#: A text under this many words, or with over this percentage of its words in repeated 3-word windows, is refused.
MIN_WORDS, MAX_REPEAT_WORDS = 50, 50

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
SIGNALS = COUNTS + [f"repeated_chars_{n}" for n in MAX_REPEATED]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, both = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    both[order[1:]] = same
    both[order[:-1]] |= same
    return later, both


def _covered(found: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Which words lie inside one of the n-word windows that start at ``at``."""
    edge = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n, -1)
    return np.cumsum(edge[:-1]) > 0


def signals(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in SIGNALS for each text."""
    found = words(column, lower=False)
    texts = len(column)
    own = found.text_of
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))

    def per_text(places: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(places, weights, minlength=texts).astype(np.int64)

    letters = np.concatenate([[0], np.cumsum(((found.data & 0xC0) != 0x80) & ~SPACE[found.data])])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[found.data])])
    chars = letters[found.ends] - letters[found.starts]
    out = {
        "n_words": found.counts,
        "word_chars": np.diff(letters[found.text_starts]),
        "n_symbols": np.diff(symbols[found.text_starts]),
    }

    breaks = np.flatnonzero(found.data == ord("\n"))
    starts = np.sort(np.concatenate([found.text_starts[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([found.text_starts[1:], breaks]))
    filled = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends = starts[filled], ends[filled]
    lines = np.searchsorted(found.text_starts, starts, side="right") - 1
    later, _ = _repeats(segment_hashes(found.data, starts, ends) ^ salt[lines])
    out["n_lines"] = per_text(lines)
    out["n_dup_lines"] = per_text(lines[later])
    out["dup_line_chars"] = per_text(lines[later], (letters[ends] - letters[starts])[later])

    last = np.repeat(found.firsts[1:], found.counts)
    at = np.arange(len(own))
    for n in (3, *MAX_REPEATED):
        # A longer window repeats only where its first words do.
        at = at[at + n <= last[at]]
        later, both = _repeats(window_hashes(found, at, n) ^ salt[own[at]])
        if n == 3:
            out["n_repeat_words"] = per_text(own[_covered(found, at[both], n)])
        else:
            inside = _covered(found, at[later], n)
            out[f"repeated_chars_{n}"] = per_text(own[inside], chars[inside])
        at = at[both]
    return out


def quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``quality`` of whole-text counts (see SIGNALS) and two verdicts.

    ``base_failed``: fewer than 50 words, or over half of the words in 3-word
    windows that occur twice or more. ``kept``: the text passes that and every
    limit on repeated n-grams, repeated lines and symbols. A null text counts as empty and is
    not kept. An existing column named ``quality`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]

    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_groups(columns):
            found = signals(texts)
            yield pa.StructArray.from_arrays([pa.array(found[s], pa.int64()) for s in SIGNALS], SIGNALS)

    # As a function of the text alone, it leaves all other columns in Spark; called deterministic, it may run twice.
    measured = F.arrow_udf(measure, StructType([StructField(s, LongType()) for s in SIGNALS])).asNondeterministic()
    found = docs.select(F.struct(*kept).alias("row"), measured(text_col).alias("quality"))
    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_WORDS * q.n_words)
    repeats = (q.n_dup_lines > MAX_DUPLICATE_LINES * q.n_lines + FREE_LINES) | (
        q.dup_line_chars > MAX_DUPLICATE_LINE_CHARS * q.word_chars + FREE_CHARS)
    for n, share in MAX_REPEATED.items():
        repeats = repeats | (q[f"repeated_chars_{n}"] > share * q.word_chars + FREE_CHARS)
    verdict = q.withField("base_failed", failed).withField(
        "kept", ~failed & ~repeats & (q.n_symbols <= MAX_SYMBOLS * q.n_words))
    return found.select("row.*", verdict.alias("quality"))
