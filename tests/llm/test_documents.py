"""Document operators against brute force and on odd rows. All texts are made up."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from plume.llm import decontamination, language, mixing, near_duplicates, ngram_model, repetition

SCHEMA = "doc_id long, text string, lang string, source string, id long, node long, quality long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed, size, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(size))


def edited(base, seed, edits):
    words, rng = base.split(" "), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1, 120)
    texts = [None, "", " \n\t", "One", "one", "two words", base, base, base.upper()]
    texts += [edited(base, k, 1 + k % 4) for k in range(40)] + [text(100 + k, 80) for k in range(20)]
    texts += [text(7, 30_000), "a " * 5000, "\n".join([text(9, 8)] * 30)]
    rows = [(k, t, "x", f"s{k % 3}" if k % 7 else None, 1, 2, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:7] + [(None, base, None, None, 1, 2, 3)], SCHEMA)


def brute_force_groups(docs, n, percent):
    rows = [(r.doc_id, WORD.findall((r.text or "").lower())) for r in docs.collect()]
    sets = [{tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            union = len(sets[a] | sets[b])
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return Counter((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group))


def test_near_duplicates_match_brute_force(docs):
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, 3, 90).collect())) == brute_force_groups(docs, 3, 90)


def test_loose_copies_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = text(1, 120)
    rows = [(k, edited(base, k, 1 + k % 4)) for k in range(150)] + [(200 + k, text(k, 60)) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folders = []
    scratch = near_duplicates.new_scratch_dir
    monkeypatch.setattr(near_duplicates, "new_scratch_dir", lambda *a: folders.append(scratch(*a)) or folders[-1])
    monkeypatch.setattr(near_duplicates, "remove_scratch_dir", lambda *a: None)  # to look at the steps
    want = brute_force_groups(docs, 5, 80)
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, 5, 80).collect())) == want
    assert spark.read.parquet(f"{folders[0]}/blocks").count() > 0


def test_one_of_each_group_stays(docs):
    left = near_duplicates.one_of_each(docs, 3, 90)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert max(ids.values()) == 1 and {0, 1, 2, 3, 5, 6} <= set(ids) and not {4, 7, 8, None} & set(ids)


def test_repetition_counts_match_brute_force(docs):
    for row in repetition.quality_signals(docs).collect():
        body, found = row.text or "", row.quality
        words = WORD.findall(body)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in range(3)}
        lines = [x for x in body.split("\n") if WORD.search(x)]
        assert found.n_words == len(words) and found.word_chars == sum(map(len, words))
        assert found.n_repeat_words == len(inside) and found.n_dup_lines == len(lines) - len(set(lines))
        assert found.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (found.base_failed and found.kept)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [(k, text(500 + k, 25)) for k in range(20)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "a short item")], "item_id long, text string")
    rows = [(k, f"{text(k, 60)} {edited(t, k, k % 3).upper()} {text(900 + k, 60)}") for k, t in items]
    clean = [(100 + k, text(700 + k, 200)) for k in range(20)] + [(200, None), (201, ""), (202, "a short item")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k, _ in items}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {k for k, _ in clean}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_are_found_at_just_over_the_share(spark):
    items, docs, rng = [], [], random.Random(3)
    for k in range(260):
        size = 8 + k % 13
        words = text(3000 + k, size).split(" ")
        items.append((k, " ".join(words)))
        for at in rng.sample(range(size), 3 * size // 10):
            words[at] = f"new{at}"
        docs.append((k, f"{text(k, 30)} {' '.join(words)} {text(900 + k, 30)}"))
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k, _ in items}


def test_least_length_of_items_is_the_callers(spark):
    benchmark = spark.createDataFrame([(5, text(1, 5)), (7, text(2, 7)), (9, text(3, 9))], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"{text(50 + k, 20)} {text(k, 3 + 2 * k)} {text(70 + k, 20)}") for k in (1, 2, 3)],
                                 "doc_id long, text string")
    for least, want in ((5, {5, 7, 9}), (7, {7, 9}), (8, {9})):
        found = decontamination.benchmark_leaks(docs, benchmark, least_words=least).collect()
        assert {r.item_id for r in found} == want
    with pytest.raises(ValueError):
        decontamination.benchmark_leaks(docs, benchmark, least_words=4)


def test_mix_comes_near_its_targets_and_repeats(docs, spark):
    rows = [(k, text(k, 5 + k % 20), f"s{k % 5}" if k % 11 else None) for k in range(1500)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.fair_mix(many).toPandas()
    by = plan.groupby("source", dropna=False).agg({"source_size": "first", "target": "first", "taken": "sum", "size": "sum"})
    assert (by["source_size"] == by["size"]).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-3
    assert ((by["taken"] - by["target"]).abs() <= 30 + 0.01 * by["target"]).all()
    assert (plan["taken"] <= 3 * plan["size"]).all() and (by["target"] <= 3 * by["size"] + 1e-6).all()
    again = mixing.fair_mix(many.repartition(3)).toPandas()
    assert plan.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mixing.fair_mix(docs).count() == docs.count()


def test_documents_of_the_mix_have_their_copies_without_a_shuffle_of_texts(docs, spark, capsys):
    rows = [(k if k % 50 else None, text(k, k % 25), f"s{k % 5}" if k % 11 else None) for k in range(3000)]
    many = spark.createDataFrame(rows + rows[:40], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than one row for each document
    try:
        mixed = mixing.mixed(many)
        mixed.explain()
        found = Counter((r.doc_id, r.source, len(WORD.findall(r.text)), r.copies) for r in mixed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    plan = mixing.fair_mix(many).where("taken > 0").collect()
    assert found == Counter((r.doc_id, r.source, r.size, r.taken // r.size) for r in plan)
    assert {copies for *_, copies in found} == {1, 2, 3}
    assert mixing.mixed(docs, repeats=1, seed=5).count() == mixing.fair_mix(docs, repeats=1, seed=5).where("taken > 0").count()


def test_word_model_is_a_distribution_and_beats_single_words(spark, scratch):
    vocabulary = ["a", "b", "c", "d"]
    texts = [" ".join(vocabulary[(k + j) % 4] for j in range(3 + k % 5)) for k in range(40)]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), folder=f"{scratch}/model")
    probe = spark.createDataFrame([(k, f"a {w}".strip()) for k, w in enumerate([*vocabulary, "unseen", ""])]
                                  + [(9, None), (10, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_model.score(probe, model).collect()}
    # After "a", the chance of each next word and of the end adds up to 1 with that of an unseen word.
    first = {r.doc_id: r.score for r in ngram_model.score(probe.selectExpr("doc_id", "'a' AS text"), model).collect()}
    assert found[9].n_tokens == 1 and found[9].n_known == 1 and found[4].n_known == 2
    assert found[10].score > found[10].base_score and first[0] == pytest.approx(found[5].score)
    total = sum(len(t.split()) + 1 for t in texts)
    assert {r.train_tokens for r in found.values()} == {total}


def test_model_matches_counts_by_hand(spark, scratch):
    texts = [text(k % 50, 3 + k % 9, "ab") for k in range(400)] + ["p x q", "r x s"] * 300
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), folder=f"{scratch}/three-words")
    sequences = [["<", "<", *t.split(), ">"] for t in texts]
    triples = Counter(x for s in sequences for x in zip(s, s[1:], s[2:]))
    pairs, singles = Counter(), Counter()
    for (_, b, c), n in triples.items():
        pairs[b, c] += n if b == "<" else 1
    for _, c in pairs:
        singles[(c,)] += 1

    def chance(gram, levels=(singles, pairs, triples)):
        if not gram:
            return 1 / (len(singles) + 1)
        counts = levels[len(gram) - 1]
        tally = Counter(counts.values())
        off = [0, *ngram_model._discounts([tally[k] for k in range(1, 5)])]
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = counts[gram]
        return (max(n - off[min(n, 3)], 0) + sum(off[min(m, 3)] for m in after) * chance(gram[1:])) / sum(after)

    probes = [texts[3], "p x q", "p x s", "new x q", "", "a new b"]
    rows = spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string")
    found = [r.score for r in sorted(ngram_model.score(rows, model).collect())]
    for probe, score in zip(probes, found):
        s = ["<", "<", *probe.split(), ">"]
        assert score == pytest.approx(sum(math.log10(chance(g)) for g in zip(s, s[1:], s[2:])))
    assert found[1] > found[2] + 1


def test_counts_of_a_large_corpus_do_not_wrap(scratch):
    many = 3_000_000_000
    keys = np.array([7, 7, 9], np.uint64)
    for kinds in (ngram_model.TRIPLE, ngram_model.PAIR, ngram_model.WORD):
        counts = [c for c, kind in kinds.items() if kind is np.int64]
        rows = {c: np.array([many, many, 1], np.int64) if c in counts else keys for c in kinds}
        packed = ngram_model._packed(keys, rows, 64).column("rows")
        found, table = ngram_model._summed(keys, ngram_model._unpacked(packed, kinds), counts)
        assert found.tolist() == [7, 9] and len(counts) > 0 and all(table[c].tolist() == [2 * many, 1] for c in counts)
    ngram_model._store_counts(scratch, "pairs", 0, found, {"before": table["before"]})
    model = ngram_model.WordModel(scratch, 64, 0, 0, 0, [], np.zeros(3))
    assert model._counts("pairs", np.array([9, 7, 8], np.uint64), ["before"])[0].tolist() == [1, 2 * many, 0]


def test_stored_and_exchanged_counts_are_small(scratch):
    rng = np.random.default_rng(5)
    size = 50_000
    keys = np.unique(ngram_model.mix(np.arange(1, size + 1, dtype=np.uint64))) >> np.uint64(6)  # those of the first range
    counts = rng.geometric(0.05, size) * rng.choice([1, 40], size)
    ngram_model._store_counts(scratch, "pairs", 0, keys, {"before": counts})
    model = ngram_model.WordModel(scratch, 64, 0, 0, 0, [], np.zeros(3))
    assert model._counts("pairs", keys[::-1], ["before"])[0].tolist() == counts[::-1].tolist()
    assert not model._counts("pairs", keys + np.uint64(1), ["before"])[0].any()
    assert sum(f.stat().st_size for f in Path(scratch).glob("pairs-*")) < 7 * size

    rows = {c: np.minimum(rng.zipf(1.3, size), 10**6).astype(kind) for c, kind in ngram_model.TRIPLE.items()}
    rows["first"].sort()
    packed = ngram_model._packed(keys, rows, 64).column("rows")
    assert sum(len(b.as_py()) for b in packed) < 8 * size
    assert all((v == rows[c]).all() for c, v in ngram_model._unpacked(packed, ngram_model.TRIPLE).items())


def test_language_of_held_out_texts(spark):
    kinds = {"xa": "abcdefgh", "xb": "ijklmnop", "xc": "aeiouxyz"}
    rows = [(k, text(k, 60, letters), lang) for lang, letters in kinds.items() for k in range(60)]
    labelled = spark.createDataFrame(rows + [(0, None, "xa"), (1, "123", "xb"), (2, "abc", None)], "doc_id long, text string, lang string")
    model = language.train(labelled)
    probe = spark.createDataFrame([(1000 + k, text(1000 + k, 40, letters), lang) for lang, letters in kinds.items()
                                   for k in range(20)], "doc_id long, text string, score string")
    found = language.identify(probe.withColumnRenamed("score", "truth"), model).collect()
    assert sum(r.lang_pred == r.truth for r in found) >= 0.95 * len(found)
    odd = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert repetition.quality_signals(none).count() == 0
    assert language.identify(none, language.train(none)).count() == 0
    assert ngram_model.score(none, ngram_model.train(none)).count() == 0
