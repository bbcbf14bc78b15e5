"""All stages of the corpus pipeline on small tables. All texts are made up."""

import random

import pytest

import corpus_pipeline

#: Names that operators use themselves, and one with a dot.
EXTRA = ["score", "quality", "_text", "_key", "_id", "_size", "id", "row", "copies_", "a.b"]


def prose(seed, size=80, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(size))


def stages(spark, docs, base, scratch):
    """The documents after each stage, written and read again."""
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        yield name, docs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    item = prose(1000, 40)
    texts = [prose(k) for k in range(60)]
    texts += [texts[3], texts[4] + " end", f"{prose(70)} {item} {prose(71)}", None, "", "too short", "same " * 200]
    rows = [(k, t, "xa" if k % 2 else None, f"s{k % 3}" if k % 5 else None, *[f"{c} {k}" for c in EXTRA]) for k, t in enumerate(texts)]
    columns = ", ".join(f"`{c}` string" for c in ["text", "lang", "source", *EXTRA])
    docs = spark.createDataFrame(rows + rows[7:8], f"doc_id long, {columns}")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def test_each_stage_drops_its_own_and_keeps_all_columns(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, found in stages(spark, docs, tables, scratch):
        assert found.columns[: len(docs.columns)] == docs.columns
        rows = found.collect()
        left[name] = sorted(r.doc_id for r in rows)
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in EXTRA)
    clean = list(range(60))
    assert left["language"] == sorted([*clean, 7, 60, 61, 62, 65, 66])
    assert left["quality"] == sorted([*clean, 7, 60, 61, 62])
    assert left["near duplicates"] == [*clean, 62]
    assert left["decontamination"] == clean
    assert set(left["mix"]) <= set(clean) and len(left["mix"]) == len(set(left["mix"])) > 20


def test_an_empty_table_passes_all_stages(spark, tables, scratch):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, found in stages(spark, none, tables, scratch):
        assert found.columns[: len(none.columns)] == none.columns and found.count() == 0


def test_run_gives_the_last_stage(spark, tables):
    assert "copies" in corpus_pipeline.run(spark, tables).columns


def test_only_texts_leave_spark(spark, tables, capsys):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("language", "quality", "decontamination"):
            stage(spark, docs, tables).explain()
            plan = capsys.readouterr().out
            assert "ArrowEvalPython" in plan and "MapInArrow" not in plan
