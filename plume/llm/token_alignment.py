"""How the tokens of two tokenizers overlap in each text, and how often they do so in all texts.

Both tokenizers cut the same bytes. A token of one is linked with each token of the
other that shares bytes with it. Counting the linked pairs of a whole corpus takes
more room than a task has, so it runs outside of memory:

1. Tasks read texts in runs of bounded size. A run's links are dealt to parts by their
   second token and stored, compressed, in the order of that token.
2. For each part, the pair counts of all runs are merged by a heap. The pairs of one
   second token follow each other, so its most frequent partner is known as soon as
   they end, and each run gets its pairs' counts back in its own order.
3. Each run adds up the counts over the links of its documents.

Between the tasks move a run's different pairs, not its links, so a pair that stands
in every document is counted once for each run.
"""

from __future__ import annotations

import json
import os
import re
import secrets
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from plume.llm.words import groups as text_groups
from plume.session import new_scratch_dir

#: Links in a run; one longer text may have more.
RUN_LINKS = 2_000_000
#: Text bytes for each part of the pair counts, and the fewest parts.
PART_BYTES, LEAST_PARTS = 128 << 20, 16
#: Texts that are encoded together.
TEXTS = 64


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts may hold runs of white space that the fast encoder cannot split.
FAST_CHARS = 50_000


class ByteTokenizer:
    """A byte-level BPE tokenizer from its JSON text, with each token's bytes."""

    def __init__(self, json_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(json_text)
        self.model.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.model.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(letters[c] for c in token)
        self.fast = self._fast_encoder(json.loads(json_text))

    def _fast_encoder(self, config: dict):
        """An encoder with the same results, if the tokens are numbered in the order of their merges."""
        from tiktoken import Encoding

        split, model = config["pre_tokenizer"] or {}, config["model"]
        merged = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        plain = (config["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"])
        if not plain or [model["vocab"].get("".join(pair)) for pair in merged] != list(range(256, 256 + len(merged))):
            return None
        ranks = {token: number for number, token in enumerate(self.bytes[: 256 + len(merged)])}
        return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(" " + t) if self.fast and len(t) < FAST_CHARS
                else self.model.encode(" " + t, add_special_tokens=False).ids for t in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer from its model file's content. It sets a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        single = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in pieces]
        self.bytes = [bytes([int(s[1], 16)]) if s else p.replace("▁", " ").encode() for s, p in zip(single, pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of one length and type each, as one compressed run."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(a.tobytes() for a in arrays))


#: What follows a token in the list of groups: one of its own tokenizer, the group's other side, a group, a text.
MARKS = ",|;\n"


class Overlaps:
    """The tokens of some texts by both tokenizers, ``a`` and ``b``, and how they overlap.

    The bytes of all texts count on, so each token has its own end among them. ``ends`` are
    the places where texts end.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, ends: np.ndarray):
        self.a, self.b, self.ends = a, b, ends
        with_b = np.searchsorted(ends_b, ends_a)  # the token of b in which each token of a ends
        both = ends_b[with_b] == ends_a
        alone = np.ones(len(b), bool)
        alone[with_b[both]] = False
        rest = np.flatnonzero(alone)
        # Between two neighbouring ends lies one token of each side: one link.
        self.links = np.concatenate([np.arange(len(a)), np.searchsorted(ends_a, ends_b[rest])]), np.concatenate([with_b, rest])
        self.group_a, self.group_b = np.cumsum(both) - both, np.cumsum(~alone) - ~alone
        self.group_ends = ends_a[both]

    def text(self, names: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``. ``names`` has a row for each token and a column for each mark."""
        sizes_a, sizes_b = np.bincount(self.group_a), np.bincount(self.group_b)
        at_a = np.arange(len(self.a)) + (np.cumsum(sizes_b) - sizes_b)[self.group_a]
        at_b = np.arange(len(self.b)) + np.cumsum(sizes_a)[self.group_b]
        tokens, marks = np.empty((2, len(self.a) + len(self.b)), np.int64)
        tokens[at_a], tokens[at_b] = self.a, self.b
        marks[:] = 0
        marks[np.cumsum(sizes_a + sizes_b) - sizes_b - 1] = 1
        marks[np.cumsum(sizes_a + sizes_b) - 1] = np.where(np.isin(self.group_ends, self.ends), 3, 2)
        written = names[tokens, marks].view(np.uint8)
        return written[written != 0].tobytes().decode().split("\n")[:-1]


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, groups: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts of tokens, groups and links, what the links' corpus-wide counts say, and the groups.

    ``n_a`` and ``n_b`` count the tokens of the byte-level tokenizer (a JSON file)
    and of the piece model (its model file), which both read the text after a
    space. Where tokens of both end, a group ends; ``groups`` lists their tokens as
    ``a1,a2|b1;a3|b2``, or holds what the ``groups`` expression makes of that text.
    ``n_links`` counts overlapping tokens, ``n_best`` those of them that no other
    partner of the second token exceeds in the corpus, and ``count_sum`` adds up
    their counts in the corpus. Texts that are null, empty or not restored by the
    tokens' bytes have no tokens, zeros and no groups. Repeated rows each count.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_scratch_dir(spark, "token-alignment")
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = max(LEAST_PARTS, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    kind = docs.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text its counts and groups, and for each run and part a row of its links."""
        sides = ByteTokenizer(models.value[0]), PieceTokenizer(models.value[1])
        lengths = [np.array([len(t) for t in side.bytes]) for side in sides]
        names = np.array([[f"{n}{mark}".encode() for mark in MARKS] for n in range(max(map(len, lengths)))])
        # A second token's radix code: its part, of ``width`` tokens, and its place there.
        codes = np.arange(len(lengths[1]))
        width = -(-len(codes) // parts)
        codes = codes % parts * width + codes // parts
        number, place, held, size = secrets.randbits(62), 0, [], 0

        def flush() -> pa.RecordBatch:
            pairs, places = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(pairs, kind="stable")
            pairs, places = pairs[order], places[order]
            part = (pairs >> 24) // width
            rows = {"part": [], "pairs": [], "links": []}
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            for start, end in zip(cuts[:-1], cuts[1:]):
                firsts = np.flatnonzero(np.diff(pairs[start:end], prepend=-1))
                rows["part"].append(int(part[start]))
                rows["pairs"].append(_packed(pairs[start:end][firsts], np.diff(firsts, append=end - start)))
                rows["links"].append(_packed(places[start:end]))
            return pa.record_batch({"run": pa.array([number] * len(cuts[1:]), pa.int64()), "part": pa.array(rows["part"], pa.int64()),
                                    "pairs": pa.array(rows["pairs"], pa.binary()), "links": pa.array(rows["links"], pa.binary())})

        def read(rows: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal place, size
            texts = [t or "" for t in rows.column("text").to_pylist()]
            counts = np.zeros((4, len(texts)), np.int64)
            groups, kept, tokens, ends = [""] * len(texts), [], ([], []), []
            for k, (text, *ids) in enumerate(zip(texts, *(side.encode(texts) for side in sides))):
                whole = (" " + text).encode()
                if text and all(b"".join(map(side.bytes.__getitem__, i)) == whole for side, i in zip(sides, ids)):
                    kept.append(k)
                    ends.append(len(whole))
                    for side, i in zip(tokens, ids):
                        side.append(np.array(i))
            if kept:
                a, b = map(np.concatenate, tokens)
                ends = np.cumsum(ends)
                found = Overlaps(a, b, lengths[0][a].cumsum(), lengths[1][b].cumsum(), ends)
                of_a = np.repeat(np.array(kept), [len(i) for i in tokens[0]])
                link_a, link_b = found.links
                held.append(((codes[b[link_b]] << 24) | a[link_a], (place + of_a[link_a]).astype(np.uint32)))
                size += len(link_a)
                counts[:, kept] = ([len(i) for i in tokens[0]], [len(i) for i in tokens[1]],
                                   np.diff(np.searchsorted(found.group_ends, ends, side="right"), prepend=0),
                                   np.bincount(of_a[link_a], minlength=len(texts))[kept])
                for k, text in zip(kept, found.text(names)):
                    groups[k] = text
            places = np.arange(place, place := place + len(texts))
            return pa.record_batch({"run": pa.array([number] * len(texts), pa.int64()), "place": places, "id": rows.column("id"),
                                    **{c: pa.array(v) for c, v in zip(("n_a", "n_b", "n_groups", "n_links"), counts)},
                                    "groups": pa.array(groups, pa.string())})

        def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
            names = batch.schema.names
            return pa.record_batch([batch.column(f.name) if f.name in names else pa.nulls(batch.num_rows, f.type) for f in schema],
                                   schema=schema)

        schema = None
        for group in text_groups(batches):
            schema = schema or pa.schema([("run", pa.int64()), ("place", pa.int64()), ("id", group.column("id").type), *(
                (c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                ("part", pa.int64()), ("pairs", pa.binary()), ("links", pa.binary())])
            for start in range(0, group.num_rows, TEXTS):
                yield filled(read(group.slice(start, TEXTS)))
                if size >= RUN_LINKS:
                    yield filled(flush())
                    number, place, size = secrets.randbits(62), 0, 0
                    held.clear()
        if held:
            yield filled(flush())

    docs.mapInArrow(encode, f"run long, place long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                            "part long, pairs binary, links binary").withColumn(
        "groups", F.col("groups") if groups is None else groups).write.parquet(f"{run}/runs")
    rows = spark.read.parquet(f"{run}/runs")
    runs = rows.where("part is not null")

    def count(table: pa.Table) -> pa.Table:
        """Merge one part's pair counts of all runs; each run gets ``2 * count + is best`` for its pairs, in order."""

        def entries(number: int, blob: pa.Scalar) -> Iterator[tuple[int, int, int]]:
            pairs, counts = np.frombuffer(zstandard.decompress(blob.as_buffer()), np.int64).reshape(2, -1)
            for k in range(0, len(pairs), 4096):
                yield from zip(pairs[k : k + 4096].tolist(), repeat(number), counts[k : k + 4096].tolist())

        back = [array("q") for _ in range(table.num_rows)]
        merged = merge(*(entries(number, blob) for number, blob in enumerate(table["pairs"])))
        for _, same_token in groupby(merged, lambda entry: entry[0] >> 24):
            found = []
            for _, same_pair in groupby(same_token, itemgetter(0)):
                _, numbers, counts = zip(*same_pair)
                found.append((sum(counts), numbers))
            most = max(found)[0]
            for total, numbers in found:
                for number in numbers:
                    back[number].append(2 * total + (total == most))
        return pa.table({"run": table["run"], "part": table["part"],
                         "totals": pa.array([_packed(np.array(b)) for b in back], pa.binary())})

    def add_up(links: pa.Table, totals: pa.Table) -> pa.Table:
        """The counts of one run's pairs, added up over the links of each of its documents."""
        totals = dict(zip(totals["part"].to_pylist(), totals["totals"]))
        sums = np.zeros((2, 0), np.int64)
        for part, pairs, places in zip(links["part"].to_pylist(), links["pairs"], links["links"]):
            places = np.frombuffer(zstandard.decompress(places.as_buffer()), np.uint32)
            _, counts = np.frombuffer(zstandard.decompress(pairs.as_buffer()), np.int64).reshape(2, -1)
            values = np.repeat(np.frombuffer(zstandard.decompress(totals[part].as_buffer()), np.int64), counts)
            if (longer := int(places.max()) + 1 - sums.shape[1]) > 0:
                sums = np.pad(sums, ((0, 0), (0, longer)))
            np.add.at(sums[0], places, values >> 1)
            np.add.at(sums[1], places, values & 1)
        places = np.flatnonzero(sums[0])
        return pa.table({"run": pa.array([links["run"][0].as_py()] * len(places), pa.int64()), "place": places,
                         "count_sum": sums[0][places], "n_best": sums[1][places]})

    counted = runs.select("run", "part", "pairs").groupBy("part").applyInArrow(count, "run long, part long, totals binary")
    sums = runs.select("run", "part", "pairs", "links").groupBy("run").cogroup(counted.groupBy("run")).applyInArrow(
        add_up, "run long, place long, count_sum long, n_best long")
    found = rows.where("part is null").join(sums, ["run", "place"], "left")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups")
