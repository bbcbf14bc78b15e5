"""Exact copies, the Merkle manifest and token overlaps against plain Python. All texts are made up."""

import os
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plume.llm import exact_copies, merkle, token_alignment

SCHEMA = "doc_id long, text string, lang string, id long, row long, hash long, size long, part long"


def rows_of(texts, langs=("en", "de", None)):
    return [(k, t, langs[k % len(langs)], 1, 2, 3, 4, 5) for k, t in enumerate(texts)]


def brute_force_copies(rows):
    folded = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    groups = {}
    for place, (row, text) in enumerate(zip(rows, folded)):
        groups.setdefault(text, []).append((row[0] is None, row[0] or 0, place))
    first = {t: min(g) for t, g in groups.items()}
    return Counter((r[0], None if first[t][0] else first[t][1], len(groups[t]), place == first[t][2],
                    sha256(t.encode()).hexdigest()) for place, (r, t) in enumerate(zip(rows, folded)))


TEXTS = [None, "", " ", "\n\t ", "a b", "a  b", "a\nb", " a b", "a b ", "A b", "a b", "x" * 300_000, "x" * 300_000 + "y", *["copy"] * 40]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(text, 1, 1)])
def test_exact_copies_match_brute_force(spark, content_hash):
    rows = rows_of(TEXTS)
    rows += [rows[20], rows[20], (None, "copy", None, 1, 2, 3, 4, 5), (None, "alone", None, 1, 2, 3, 4, 5)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = Counter(map(tuple, exact_copies.exact_copies(docs, content_hash=content_hash).collect()))
    assert got == brute_force_copies(rows)


def test_no_documents_have_no_copies_and_no_manifest(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_copies(none).collect() == []
    leaves = none.withColumn("leaf", merkle.leaf_hash(F.col("text")))
    assert merkle.manifest(leaves, "doc_id", "lang", "leaf").collect() == []


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root over ``nodes`` and for each its siblings, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % fanout
            siblings[k] += [n for j, n in enumerate(nodes[start : start + fanout], start) if j != place]
        nodes = [digest(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, block, langs", [(2, 4096, 3), (2, 4, 3), (3, 9, 1), (2, 4, 23)])
def test_manifest_matches_plain_python(spark, monkeypatch, fanout, block, langs):
    monkeypatch.setattr(merkle, "BLOCK", block)
    names = [None, "", "/", *(f"l{k}" for k in range(20))][:langs]
    rows = [(k, f"text {k}" if k % 5 else None, names[k * k % langs], 1, 2, 3, 4, 5) for k in range(60)]
    docs = spark.createDataFrame(rows + rows[7:9], SCHEMA).withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("text")))
    changed = docs.withColumn("claim", F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")))

    trees = {}
    for doc_id, text, lang, *_ in sorted(rows + rows[7:9], key=lambda r: r[0]):
        parts = (str(doc_id), text)
        leaf = digest(*("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))
        trees.setdefault(lang, []).append((doc_id, leaf))
    order = sorted(trees, key=lambda t: (t is not None, t or ""))
    own = {t: climb([leaf for _, leaf in trees[t]], fanout) for t in order}
    root, above = climb([own[t][0] for t in order], fanout)
    want = Counter()
    for lang, higher in zip(order, above):
        for (doc_id, leaf), siblings in zip(trees[lang], own[lang][1]):
            want[doc_id, leaf, own[lang][0], root, tuple(siblings + higher), doc_id % 7 != 0] += 1

    found = merkle.manifest(changed, "doc_id", "lang", "leaf", "claim", fanout).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(r.siblings), r.folded_root == r.root) for r in found) == want


def test_folding_gives_the_root_of_the_changed_tree():
    leaves = [digest(str(k)).encode() for k in range(11)]
    changed = [*leaves[:6], b"changed", *leaves[7:]]
    folded, place = b"changed", 6
    for level in merkle.grow(leaves, 3):
        place, slot = divmod(place, 3)
        folded = level[place].fold(slot, folded)
    assert folded == merkle.grow(changed, 3)[-1][0].digest


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("needs TOKENIZER_DIR")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_token_overlaps_match_brute_force(spark, monkeypatch, tokenizers):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", 200)  # several runs
    monkeypatch.setattr(token_alignment, "TEXTS", 3)
    texts = [None, "", " ", "The cat sat on the mat.", "the the the cat", "Zażółć gęślą jaźń 😀 <|endoftext|> <s> <0x41>", "a▁b",
             "new\nlines\t and   runs  ", "x" * 5000, "Ünïcödé wörds überall", *["The cat sat again and again."] * 12]
    docs = spark.createDataFrame(rows_of(texts) + rows_of(texts)[3:5], SCHEMA)

    first = token_alignment.ByteTokenizer(open(tokenizers[0], encoding="utf-8").read())
    second = token_alignment.PieceTokenizer(open(tokenizers[1], "rb").read())
    encoded, counts = [], Counter()
    for row in docs.collect():
        whole, sides = (" " + (row.text or "")).encode(), []
        for side in (first, second):
            at, spans = 0, []
            for token in side.encode([row.text or ""])[0] if row.text else ():
                spans.append((token, at, at := at + len(side.bytes[token])))
            sides.append(spans if b"".join(side.bytes[t] for t, *_ in spans) == whole else None)
        if None in sides:
            sides = [[], []]
        links = [(a, b) for a, a0, a1 in sides[0] for b, b0, b1 in sides[1] if a0 < b1 and b0 < a1]
        counts.update(links)
        ends = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = ";".join("|".join(",".join(str(t) for t, s, e in spans if low <= s and e <= high) for spans in sides)
                          for low, high in zip([0, *ends], ends))
        encoded.append((row.doc_id, len(sides[0]), len(sides[1]), len(ends), links, groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = Counter((i, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
                   for i, a, b, g, links, groups in encoded)
    got = Counter(map(tuple, token_alignment.align(docs, *tokenizers).collect()))
    assert got == want
    assert token_alignment.align(docs.limit(0), *tokenizers).collect() == []
    assert sum(n > 1 for n in counts.values()) > 5 and any(row[1] == 0 and row[0] == 6 for row in got)
